"""The language of a text, told by which language's sample compresses it best.

For each language a sample of labelled texts becomes a raw-content dictionary of the zstandard compressor. A
text is encoded once with every dictionary: the words and endings it shares with a sample cost a short reference
there and plain bytes elsewhere. Only words count, in lower case. The dictionary with the smallest output names
the language, and a text that two languages encode almost equally well is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from milpa.llm.keys import with_further_columns
from milpa.llm.storage import read_corpus

UNDETERMINED = "und"
# The sample of a language: so many different texts at most, and so many characters from the start of each.
SAMPLE_TEXTS = 256
SAMPLE_TEXT_CHARS = 10_000
LEVEL = 3
# Texts are encoded in blocks, so that long ones lean on the dictionary throughout and not on themselves.
BLOCK_BYTES = 4096
# Bytes that the best dictionary must save against the next best, as a share of the latter's output.
MIN_MARGIN = 0.01
WORDS = re.compile(r"[^\W\d_]+")

PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("rejected", T.BooleanType())])


def plain_words(text: str) -> str:
    """The words of ``text`` in lower case, without the digits and signs that all languages share."""
    return " ".join(WORDS.findall(text.lower()))


def language_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Sample texts of each language in ``labelled(lang, text)``, joined, by language.

    Takes the ``texts`` different texts with the smallest hashes of every language, so copies count once
    and reruns agree. This is all that reaches Spark's driver: at most ``texts`` texts of
    ``SAMPLE_TEXT_CHARS`` characters for each language; longer ones are shortened to that. Rows without a language or text are left out.
    """
    usable = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .where("text != ''").select("lang", F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("text"))
              .withColumn("hash", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (usable.select("lang", "hash").distinct()
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts).drop("rank"))
    rows = (usable.join(F.broadcast(chosen), ["lang", "hash"])  # at most ``texts`` rows a language
            .groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(map(plain_words, found)).encode() for lang, found in samples.items()}


class Classifier:
    """Encodes texts with one prepared dictionary per language."""

    def __init__(self, samples: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.encoders = {}
        for lang, sample in sorted(samples.items()):
            dictionary = ZstdCompressionDict(sample, dict_type=DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.encoders[lang] = ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                                 write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, margin from 0 to 1, and whether the margin is too narrow to trust."""
        if not self.encoders or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = plain_words(text).encode()
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(encoder.compress(block)) for block in blocks), lang)
                       for lang, encoder in self.encoders.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin, margin < self.min_margin


def language_predictor(samples: dict[str, bytes], min_margin: float = MIN_MARGIN):
    """A column function from a text to ``lang_pred``, ``score`` and ``rejected``."""
    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(samples, min_margin)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(text) for text in texts], columns=PREDICTION.names)

    return predict


def identify_languages(documents: DataFrame, labelled: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
    """``documents`` with a column ``language``: its ``lang_pred``, ``score`` and ``rejected``.

    Learns from ``labelled(lang, text)`` and looks at nothing but ``text`` in ``documents``. A null text,
    one without a letter, and any text when nothing was learned get the language ``und``, score 0, and are
    rejected. Equal sizes go to the language first in the alphabet, with score 0. A lone language is
    always chosen, with score 1. A column ``language`` in ``documents`` is replaced; others stay.
    """
    predict = language_predictor(language_samples(labelled), min_margin)
    return documents.withColumn("language", predict("text"))


@with_further_columns
def with_known_language(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose language can be told, with all their columns; learns from their own labels.

    Null texts, texts without a letter and those that are like no known language are dropped.
    """
    predict = language_predictor(language_samples(documents))
    return documents.where(~predict("text")["rejected"])


def held_out() -> Column:
    """Whether a document, by its id, belongs to the third that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    documents = read_corpus(spark, root, "documents")
    found = identify_languages(documents.select("doc_id", "text"), documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "language.*")
