"""The corpus pipeline, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored
from tests.conftest import data_root


@pytest.mark.parametrize("empty", [False, True])
def test_stages(spark, empty):
    root = data_root("sf0.001")
    docs = read_corpus(spark, root, "documents")
    odd = spark.createDataFrame([(None, None, None, None, None), (3, "", "en", None, 0), (3, "", "en", None, 0)], docs.schema)
    docs = docs.unionByName(odd).limit(0 if empty else 10**9)
    clashing = ["_extra", "_text", "_row", "_key", "_leaked", "key", "further", "row", "place", "a.b"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in clashing})
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root), "test")
        counts.append(docs.count())
        assert docs.where(F.concat(*[F.col(f"`{name}`") for name in clashing]) != F.concat(
            *[F.concat(F.lit(name), F.col("doc_id")) for name in clashing])).isEmpty()
        assert docs.columns == columns + ["shard", "slot"] * (name == "shards")
    if empty:
        assert set(counts) == {0}
    else:
        assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 < counts[4] == counts[5]
        assert counts[1] > 0.95 * counts[0]
