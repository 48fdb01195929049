"""Secrets in texts: assignments and keys by their form, and weaker candidates by their company.

A long run of letters and digits may be a secret or nothing at all, and a host name alone is no leak. But
credentials come in parts: an access identifier, the secret that belongs to it, and the endpoint they open.
So weaker candidates are only reported when their complements stand near: a bare secret needs an access
identifier within SCOPE characters, an endpoint needs an identifier or an assigned secret there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored

ASSIGN, ACCESS, HEX, SECRET, ENDPOINT = "assign", "access", "hex", "secret", "endpoint"

# An assigned value needs 6 characters; shorter ones are matched first and dropped after, so that nothing
# inside them is taken up again.
ASSIGNED = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
MIN_ASSIGNED = 6
# Runs of these can't hold a shorter match that starts later, so the least length is part of the form.
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
# With a capital in it, as keys in base 64 have, and hexadecimal digests don't. A name and '=' may stand before it.
BARE_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*+[A-Z])[A-Za-z0-9+/]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])"
ADDRESS = r"(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s\"'<>]+"

# Kinds in the order in which spans that start together are listed.
PATTERNS = {ASSIGN: ASSIGNED, ACCESS: ACCESS_ID, HEX: HEX_RUN, SECRET: BARE_SECRET, ENDPOINT: ADDRESS}
BASE = (ASSIGN, ACCESS, HEX)
# What a weaker candidate needs beside it.
COMPLEMENTS = {SECRET: (ACCESS,), ENDPOINT: (ACCESS, ASSIGN)}

# How far apart, in characters, the parts of a credential may start.
SCOPE = 400


def _matches(text: Column, kind: str) -> Column:
    """For every match of a kind: the characters before it since the last match, its own, and whether it counts."""
    pattern = PATTERNS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == ASSIGN else 0)).alias("value"))
    lengths = F.transform(F.filter(found, lambda m: m["match"].isNotNull()), lambda m: F.struct(
        F.length(m["before"]).alias("before"), F.length(m["match"]).alias("length"),
        (F.length(m["value"]) >= MIN_ASSIGNED).alias("counts")))
    return F.when(text.rlike(pattern), lengths)


def _spans(found: DataFrame) -> DataFrame:
    """``row``, ``kind``, ``start`` and ``end`` of each match; a running sum turns lengths into places."""
    kinds = F.explode(F.create_map(*[x for kind in PATTERNS for x in (F.lit(kind), F.col(kind))]))
    each = (found.select("row", kinds.alias("kind", "matches"))
            .select("row", "kind", F.posexplode("matches").alias("number", "match"))
            .select("row", "kind", "number", "match.*"))
    along = Window.partitionBy("row", "kind").orderBy("number")
    return (each.withColumn("end", F.sum(F.col("before") + F.col("length")).over(along)).where("counts")
            .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _linked(spans: DataFrame) -> DataFrame:
    """The weaker candidates among ``spans`` that have a complement within SCOPE characters.

    Texts are divided into cells as long as the scope. Of the complements in a cell only the first and the
    last matter to a candidate in this cell or the next ones, so a crowded text makes no more rows than cells.
    """
    cell = F.floor(F.col("start") / SCOPE)
    wanted = F.array(*[F.struct(F.lit(part).alias("part"), F.lit(kind).alias("kind"))
                       for kind, parts in COMPLEMENTS.items() for part in parts])
    parts = (spans.where(F.col("kind").isin(*BASE)).withColumnRenamed("kind", "part")
             .select("row", "part", cell.alias("home"), "start", F.explode(wanted).alias("need"))
             .where("part = need.part").groupBy("row", F.col("need.kind").alias("kind"), "home")
             .agg(F.min("start").alias("first"), F.max("start").alias("last"))
             .withColumn("cell", F.explode(F.sequence(F.col("home") - 1, F.col("home") + 1))))
    weak = spans.where(F.col("kind").isin(*COMPLEMENTS)).withColumn("cell", cell).alias("weak")
    near = (F.abs(F.col("start") - F.col("first")) <= SCOPE) | (F.abs(F.col("start") - F.col("last")) <= SCOPE)
    same = [F.col(f"weak.{c}") == F.col(f"parts.{c}") for c in ("row", "kind", "cell")]
    return weak.join(parts.alias("parts"), [*same, near], "left_semi").select("row", "kind", "start", "end")


def found_secrets(documents: DataFrame) -> DataFrame:
    """The secrets in each row of ``documents(doc_id, text)``: ``doc_id`` and ``spans``, an array.

    A span has ``kind``, ``start`` and ``end``, in characters, the end exclusive. Spans are sorted by start,
    then in the order of PATTERNS; those of different kinds may overlap. A null text has none. Repeated rows
    are searched each for itself, and an empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(documents.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                    *[_matches(text, kind).alias(kind) for kind in PATTERNS]), "secrets")
    spans = stored(_spans(found), "secrets")
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    sure = spans.where(F.col("kind").isin(*BASE)).unionByName(_linked(spans))
    listed = F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind")))
    return (found.select("doc_id", "row").join(sure.groupBy("row").agg(listed.alias("spans")), "row", "left")
            .select("doc_id", F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(
                s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: how many of each basic kind, a digest of those, and every span as text."""
    found = found_secrets(read_corpus(spark, root, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
