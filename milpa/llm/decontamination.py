"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, quantities and names turn into typed placeholders. Windows of template
words are hashed and joined with those of the benchmark. A second set of windows keeps names as words, for
copies in which case or line breaks hide the names. Windows that match along one alignment of a
document with a question must also agree on their slots: what the question calls by one value, the
document must call by one value too. Windows that hold a slot where it doesn't are left out, unless they
repeat the question word for word. A question counts as leaked once enough of its windows match so.
Questions too short or too full of numbers for such windows are found where a document has all their tokens
in a row, and those of a few words only where they are a whole line or a whole document.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm.keys import document_key, with_further_columns
from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

WINDOW = 8
# Matching windows that make a leak; a question with fewer telling windows must match in all of those.
MIN_WINDOWS = 5
# A window with fewer plain words than this could match any list of numbers or names.
MIN_PLAIN_WORDS = 5
# A question without windows and with fewer tokens than this could stand in any text.
MIN_TOKENS = 5
# Hashes of benchmark windows sent to every executor, at about fifty bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

# Put before names, so that they can be told apart once the text is in lower case.
NAME_MARK = ""
# A capitalised word within a sentence. It is a name wherever the text has it, unless it occurs in lower case too.
NAME_START = r"(?<=[\p{Ll}\p{Nd},;] )(?=\p{Lu}\p{Ll})"
UNITS = ("%|°c|°f|km/h|mph|km|cm|mm|m|miles?|feet|ft|inches|kg|mg|g|pounds?|lbs?|oz|tons?|ml|l|liters?|litres?|"
         "hours?|h|minutes?|min|seconds?|s|days?|weeks?|months?|years?|dollars?|euros?|cents?|usd|eur|percent")
NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"
TOKEN = rf"[$€£]?{NUMBER}(?:[ -]?(?iu:{UNITS})(?![\p{{L}}\p{{Nd}}]))?|{NAME_MARK}?[\p{{L}}\p{{M}}]+"


def _with_tokens(texts: DataFrame) -> DataFrame:
    """``texts`` with ``marked``: words, numbers and quantities (a number with its unit), in lower case, names marked.

    ``tokens`` are the same without marks.
    """
    marked = F.regexp_replace("text", NAME_START, NAME_MARK)
    names = F.transform(F.filter("raw", lambda t: t.startswith(NAME_MARK)), lambda t: F.lower(_unmarked(t)))

    def token(t: Column) -> Column:
        low = F.lower(t)
        return F.when((t != low) & F.array_contains("names", low), F.concat(F.lit(NAME_MARK), low)).otherwise(low)

    # Using ``names`` twice keeps Spark from working them out for every token.
    return (texts.withColumn("raw", F.regexp_extract_all(marked, F.lit(TOKEN), F.lit(0))).drop("text")
            .withColumn("names", F.array_except(names, "raw"))
            .withColumn("marked", F.when(F.size("names") > 0, F.transform("raw", token))
                        .otherwise(F.transform("raw", F.lower))).drop("raw", "names")
            .withColumn("tokens", F.transform("marked", _unmarked)))


def _unmarked(token: Column) -> Column:
    return F.translate(token, NAME_MARK, "")


def _template_word(token: Column) -> Column:
    """A plain word as it is; <name>, <number> or <quantity> for the rest. Signs and digits sort before ':'."""
    return (F.when(token.startswith(NAME_MARK), "<name>")
            .when((token >= ":") & ~token.startswith("£") & ~token.startswith("€"), token)
            .when(F.substring(token, -1, 1).between("0", "9") & token.between("0", ":"), "<number>")
            .otherwise("<quantity>"))


def _hashes(words: str, length: int) -> Column:
    """The hash of ``length`` words from each place on; at the end of the text, of those that are left.

    Using ``words`` both for the starts and in the slices keeps Spark from working it out for every window.
    """
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def _windows(texts: DataFrame, lengths: Iterable[int] = ()) -> DataFrame:
    """``texts`` with ``tokens`` and ``windows``, hashes of WINDOW words from each place on.

    First those of template words, then, if the text has names, those with names as words, then runs of the tokens
    themselves in each of ``lengths``; the place is the position modulo the number of tokens. Explode ``windows``
    with its outer form, which puts no filter on their number below all this.
    """
    none = F.array().cast("array<bigint>")
    return (_with_tokens(texts)
            .withColumn("words", F.transform("marked", lambda t: F.xxhash64(_template_word(t))))
            .withColumn("named", F.when(F.exists("marked", lambda t: t.startswith(NAME_MARK)), F.transform(
                "tokens", lambda t: F.xxhash64(_template_word(t)))).otherwise(none))
            .withColumn("exact", F.transform("tokens", lambda t: F.xxhash64(t)))
            .withColumn("windows", F.concat(_hashes("words", WINDOW), _hashes("named", WINDOW),
                                            *[_hashes("exact", length) for length in lengths]))
            .drop("words", "named", "exact"))


def _short_items(benchmark: DataFrame) -> DataFrame:
    """``item_id`` and ``words`` of the items that count only as a line or document of their own."""
    tokens = F.transform(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)), F.lower)
    return (benchmark.select("item_id", tokens.alias("tokens")).where("item_id IS NOT NULL")
            .where(F.size("tokens").between(1, MIN_TOKENS - 1)).select("item_id", F.array_join("tokens", " ").alias("words"))
            .distinct())


def _standing_alone(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``item_id`` where a whole line of a text, or all of it, has the words of an item."""
    def words(part: Column) -> Column:
        return F.array_join(F.transform(F.slice(F.regexp_extract_all(part, F.lit(TOKEN), F.lit(0)), 1, MIN_TOKENS), F.lower), " ")

    lines = F.array_distinct(F.transform(F.concat(F.split("text", r"[\r\n]+"), F.array("text")), words))
    return texts.select("key", "doc_id", F.explode(lines).alias("words")).join(items, "words").drop("words").distinct()


def _place(position: str) -> Column:
    return F.col(position) % F.size("tokens")


def _found(length: Column | int) -> Column:
    """``length`` tokens from ``place`` on.

    Without a lambda, so that Spark compiles it together with the join, and no window carries a copy of its text.
    """
    return F.slice("tokens", F.col("place") + 1, length)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of ``benchmark(item_id, text)``: hash, place, tokens, and how many their item has.

    ``telling`` windows have enough plain words besides names. The item is found when all of these match, which
    ``needed`` counts, or MIN_WINDOWS of any. In an item without them, names count as plain words. An item without
    any window has a single row with all its tokens, and the hash of the first ``exact`` of them.
    """
    found = _windows(benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct())
    plain = F.size(F.filter(F.slice("marked", F.col("place") + 1, WINDOW), lambda t: _template_word(t) == t))
    words = F.size(F.filter("asked", lambda t: _template_word(t) == t))
    window = (found.select("item_id", "marked", "tokens", F.posexplode_outer("windows").alias("position", "window"))
              .withColumn("place", _place("position")).withColumn("asked", _found(WINDOW))
              .where(F.size("asked") == WINDOW).withColumn("telling", plain >= MIN_PLAIN_WORDS)
              .where(F.col("telling") | (F.col("position") >= F.size("tokens")) & (words >= MIN_PLAIN_WORDS))
              .select("window", "item_id", F.col("place").alias("item_place"), "asked", "telling").distinct())
    sizes = window.groupBy("item_id").agg(
        F.count_distinct("item_place").alias("item_windows"),
        F.count_distinct(F.when(F.col("telling"), F.col("item_place"))).alias("needed"))
    windows = (window.join(sizes, "item_id").withColumn("telling", F.col("telling") | (F.col("needed") == 0))
               .withColumn("needed", F.when(F.col("needed") == 0, F.col("item_windows")).otherwise(F.col("needed")))
               .withColumn("exact", F.lit(None).cast("int")))
    one = F.lit(1).cast("long")
    whole = (found.where(F.size("tokens") >= MIN_TOKENS).join(sizes, "item_id", "left_anti")
             .select("item_id", F.col("tokens").alias("asked"))
             .withColumn("exact", F.least(F.size("asked"), F.lit(WINDOW)))
             .select(F.xxhash64(F.transform(F.slice("asked", 1, F.col("exact")), lambda t: F.xxhash64(t))).alias("window"),
                     "item_id", F.lit(0).alias("item_place"), "asked", F.lit(True).alias("telling"),
                     one.alias("item_windows"), one.alias("needed"), "exact"))
    return windows.unionByName(whole)


def _clashing(slots: Column, changed: Column) -> Column:
    """The values of a question for which a document has several; one of these at least is among ``changed``."""
    return F.transform(F.filter(slots, lambda s: F.exists(
        changed, lambda c: (c["asked"] == s["asked"]) & (c["found"] != s["found"]))), lambda s: s["asked"])


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items each document contains: ``doc_id``, ``item_id`` and figures, a row for each pair.

    ``windows`` of the item's ``item_windows`` windows match, and ``altered`` says that some slot has another
    value than in the benchmark. ``key`` is the document's :func:`~milpa.llm.keys.document_key`. Case, line
    breaks and punctuation don't matter. Null texts contain nothing; items without an id or without a word or
    number are never found. An item without windows is found wherever all its tokens stand in a row; one of fewer
    than MIN_TOKENS only where they are a whole line or the whole text. Repeated items and documents count
    once. Only ``doc_id``, ``text`` and ``item_id`` are read.
    """
    wanted = stored(benchmark_windows(benchmark), "decontamination")
    texts = documents.select("doc_id", "text", document_key().alias("key"))
    lengths = sorted(r.exact for r in wanted.where("exact IS NOT NULL").select("exact").distinct().collect())
    hashes = wanted.select("window").distinct()
    size, longest = wanted.agg(F.count_distinct("window"), F.max(F.size("asked"))).first()
    seen = (_windows(texts, lengths).select("key", "doc_id", "tokens", F.posexplode_outer("windows").alias("position", "window"))
            .join(F.broadcast(hashes) if size <= BROADCAST_WINDOWS else hashes, "window", "left_semi")
            .withColumn("place", _place("position"))
            .select("key", "doc_id", "window", "place", _found(longest or 1).alias("near")))
    item = ["key", "doc_id", "item_id", "item_windows", "needed", "exact"]
    hits = seen.join(wanted, "window").select(
        *item, "item_place", "telling", (F.col("place") - F.col("item_place")).alias("shift"),
        F.arrays_zip("asked", F.slice("near", F.lit(1), F.size("asked")).alias("found")).alias("slots"))
    # An alignment has each window of the item once at most, so its slots are few.
    aligned = (hits.groupBy(*item, "shift")
               .agg(F.collect_set(F.struct("item_place", "telling", "slots")).alias("hits"))
               .withColumn("slots", F.array_distinct(F.flatten("hits.slots")))
               .withColumn("changed", F.filter("slots", lambda s: s["asked"] != s["found"]))
               .withColumn("clashing", _clashing(F.col("slots"), F.col("changed"))))
    agreeing = F.filter("hits", lambda h: F.isnull("exact") & ~F.arrays_overlap(h["slots"]["asked"], F.col("clashing"))
                        | F.forall(h["slots"], lambda s: s["asked"] == s["found"]))
    found = (aligned.withColumn("altered", F.size("changed") > 0)
             .select("*", F.explode(agreeing).alias("hit"))
             .groupBy(*item)
             .agg(F.count_distinct("hit.item_place").alias("windows"), F.bool_or("altered").alias("altered"),
                  F.count_distinct(F.when(F.col("hit.telling"), F.col("hit.item_place"))).alias("told"))
             .where((F.col("windows") >= MIN_WINDOWS) | (F.col("told") >= F.col("needed"))).drop("needed", "exact", "told"))
    short = stored(_short_items(benchmark), "decontamination")
    if short.isEmpty():
        return found
    one = F.lit(1).cast("long")
    return found.unionByName(_standing_alone(texts, short).withColumns(
        {"item_windows": one, "windows": one, "altered": F.lit(False)}))


@with_further_columns
def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with all their columns; null and empty texts stay."""
    leaked = stored(leaked_items(documents, benchmark).select(F.col("key").alias("_leaked")).distinct(), "decontamination")
    return documents.join(leaked, document_key() == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document, with the number of windows that match."""
    found = leaked_items(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "windows", "item_windows", "altered")
