"""Leaked questions: exact, re-parameterised, and texts that only look alike."""

import re

from milpa.llm import decontamination
from milpa.llm.decontamination import benchmark_leaks, leaked_items, without_leaks
from tests.conftest import data_root

# Questions and documents made up for the test.
QUESTION = ("A train leaves the old station at 9 and travels 120 km to the coast where a girl called Anna waits "
            "with 3 bags, and later Anna carries the 3 bags home through the rain.")
FILLER = "nothing to see here but a few plain words about the weather and the sea "


def frames(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (None, QUESTION),
                                   (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")], "item_id int, text string")
    return docs.selectExpr("*", "'clash' AS item_id", "'clash' AS key", "1 AS windows"), items


def test_finds_exact_and_altered_questions(spark):
    altered = (QUESTION.replace("Anna", "Maria").replace("3 bags", "7 bags").replace("120 km", "80 miles"))
    mixed = QUESTION.replace("Anna", "Maria", 1).replace("3 bags", "7 bags", 1)
    texts = [QUESTION, FILLER * 3 + QUESTION.lower().replace("anna", "Anna").replace(" ", "\n", 4) + FILLER,
             FILLER + altered, FILLER, None, "", "5 6 7 8 9 10 11 12 13 14 15 16 17 18 19", QUESTION[:30], mixed]
    docs, items = frames(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in leaked_items(docs, items).collect()}
    assert {(0, 1), (1, 1), (2, 1), (8, 1)} == set(found)
    assert not found[0, 1].altered and found[2, 1].altered
    assert found[0, 1].windows == found[0, 1].item_windows
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]


def found_in(spark, question, texts):
    """The places in ``texts`` of those that contain ``question``."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, question)], "item_id int, text string")
    return sorted(r.doc_id for r in leaked_items(docs, items).collect())


def test_a_clash_costs_only_the_windows_that_hold_it(spark):
    question = ("the shop sells 3 pens to a boy who likes to draw ships and boats on old paper before "
                "his sister buys 3 books about the sea")
    texts = [question.replace("3 books", "8 books"), question.replace("3 pens", "4 pens").replace("3 books", "5 books")]
    assert found_in(spark, question, texts) == [0, 1]
    # Here every window holds the number that clashes.
    short = "the 3 pens cost as much as the 3 books in the shop"
    assert found_in(spark, short, [short.replace("3 pens", "4 pens").replace("3 books", "5 books")]) == []


def test_names_at_the_start_of_sentences(spark):
    question = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    texts = [question.replace("Tom", "Maria"), FILLER + "in The Hague. " + question.replace("Tom", "Mia"), FILLER]
    assert found_in(spark, question, texts) == [0, 1]


def test_case_and_line_breaks_hide_no_names(spark):
    question = "On Monday a girl called Anna meets Peter, Maria and Paul near Berlin to sell 4 cakes"
    texts = [question.lower(), question.upper(), question.replace(" ", "\n"), question.lower().replace("4", "6")]
    assert found_in(spark, question, texts) == [0, 1, 2, 3]


def test_short_questions_and_rows_of_numbers(spark):
    for question in ("What is 7 times 8?", "Add 1 2 3 4 5 6 7 8 9 10 and 11", "Is Anna here or not"):
        other = question.replace("8", "9").replace("Anna", "Maria")
        texts = [question, f"{FILLER}. {question.lower()} {FILLER}", other, FILLER, question[:-3]]
        assert found_in(spark, question, texts) == [0, 1]


def test_few_words_count_only_as_a_line_or_text_of_their_own(spark):
    texts = ["the", "The.", f"{FILLER}\n the \r\n{FILLER}", "the sea and the rain", "the the", None, "", "Is\nAnna here?",
             "she asked: is Anna here", "is Anna here?\nyes"]
    assert found_in(spark, "the", texts) == [0, 1, 2]
    assert found_in(spark, "Is Anna here", texts) == [7, 9]


def test_many_windows_and_repeated_documents(spark, monkeypatch):
    docs, items = frames(spark, [QUESTION, FILLER])
    whole = leaked_items(docs, items).collect()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 4)
    assert leaked_items(docs.union(docs), items).collect() == whole


def test_empty_tables(spark):
    docs, items = frames(spark, [QUESTION])
    assert leaked_items(docs.limit(0), items).count() == 0
    assert leaked_items(docs, items.limit(0)).count() == 0


def test_finds_what_a_search_for_word_runs_finds(spark):
    root = data_root("sf0.01")
    def words(text):
        return " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))
    items = [(r.item_id, words(r.text)) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    docs = [(r.doc_id, words(r.text)) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    expected = {(d, i) for d, text in docs for i, item in items if item in text}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, root).collect()} == expected
