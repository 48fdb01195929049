"""From raw documents to shards for training, in five stages.

Each stage takes the documents that the one before it kept and returns documents again; the last adds their
shards. Stages are written out in the cluster's shared folder, so a lost executor costs no more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milpa.llm.decontamination import without_leaks
from milpa.llm.language_id import with_known_language
from milpa.llm.mixing import mixed
from milpa.llm.sharding import sharded
from milpa.llm.simhash import without_near_duplicates
from milpa.llm.storage import read_corpus
from milpa.sources.sinks import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letters, or nothing like a known language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a question of the benchmark."""
    return without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their shares."""
    return mixed(docs)


def make_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document into a shard, all of nearly the same size."""
    return sharded(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
    ("shards", make_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
