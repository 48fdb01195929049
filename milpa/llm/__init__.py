"""Preparing text corpora for language-model training: filtering, deduplication, mixing and sharding.

Every operator takes DataFrames and returns DataFrames; beside it stands a job of ``(spark, root)``
that applies it to the tables stored under ``root``.
"""
