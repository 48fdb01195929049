"""Language identification: accuracy on documents it has not learned from, and odd texts."""

import pytest

from milpa.llm.language_id import SAMPLE_TEXT_CHARS, document_languages, identify_languages, language_samples
from tests.conftest import data_root

# Sentences made up for the test.
WORDS = {"en": "the house and the river are near the old mill where they work",
         "es": "la casa y el río están cerca del viejo molino donde ellos trabajan"}


def labelled(spark, langs=("en", "es")):
    rows = [(lang, " ".join(WORDS[lang].split()[i % 5:] * 3) + f" {i}") for lang in langs for i in range(20)]
    return spark.createDataFrame([*rows, (None, "ignored"), ("xx", None)], "lang string, text string")


def test_accuracy_on_held_out_documents(spark):
    root = data_root("sf0.1")
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    assert found.where("rejected").count() < 0.02 * found.count()
    assert found.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_odd_texts(spark):
    texts = [None, "", "12 345 !?", "the old house and the river", "LA CASA Y EL RÍO!", "el molino viejo " * 50_000, "q"]
    frame = spark.createDataFrame(list(enumerate(texts)), "language int, text string").withColumnRenamed("language", "n")
    frame = frame.selectExpr("n", "text", "'clash' AS language", "'clash' AS lang_pred")
    found = {r.n: r.language for r in identify_languages(frame, labelled(spark)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und"] * 3 + ["en", "es", "es"]
    assert all(found[i].rejected and found[i].score == 0 for i in (0, 1, 2, 6))
    assert not any(found[i].rejected for i in (3, 4, 5))


@pytest.mark.parametrize("langs, expected", [((), ("und", 0.0, True)), (("en",), ("en", 1.0, False))])
def test_no_and_one_language(spark, langs, expected):
    frame = spark.createDataFrame([("any words",)], "text string")
    known = labelled(spark, langs).where("text IS NOT NULL AND lang IS NOT NULL")
    assert tuple(identify_languages(frame, known).first().language) == expected


def test_copies_fill_no_sample(spark):
    rows = [("en", "copied text")] * 500 + [("en", f"text number {i}") for i in range(5)]
    sample = language_samples(spark.createDataFrame(rows, "lang string, text string"), texts=6)["en"].decode()
    assert sample.count("copied") == 1 and sample.count("number") == 5


def test_learns_a_language_of_long_texts_only(spark):
    books = labelled(spark).selectExpr("lang", "IF(lang = 'es', repeat(text || ' ', 100), text) AS text")
    assert len(language_samples(books.where("lang = 'es'"), texts=1)["es"]) <= 2 * SAMPLE_TEXT_CHARS
    frame = spark.createDataFrame([("la casa y el molino viejo",)], "text string")
    assert identify_languages(frame, books).first().language.lang_pred == "es"


def test_empty_table(spark):
    assert identify_languages(labelled(spark).limit(0), labelled(spark)).count() == 0
