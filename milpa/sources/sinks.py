"""Result sinks: named result tables written as CSV under one run folder, and tables written for later steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.session import run_folder

# Texts come back as they were: spaces, quotes, line breaks and empty texts are kept, and a null is none of these.
NULL_TEXT = "\\N"
CSV = {"header": True, "quoteAll": True, "escape": '"', "nullValue": NULL_TEXT, "emptyValue": "",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _texts(frame: DataFrame, change) -> DataFrame:
    """``frame`` with ``change`` applied to its text columns."""
    return frame.select(*[change(F.col(name)).alias(name) if kind == "string" else F.col(name) for name, kind in frame.dtypes])


def csv_rows(frame: DataFrame) -> DataFrame:
    """``frame`` as its CSV files hold it: a backslash at the start of a text is doubled, so no text reads as null."""
    return _texts(frame, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that was written with :func:`csv_rows` and the options ``CSV``."""
    rows = spark.read.schema(schema).options(**CSV, multiLine=True).csv(path)
    return _texts(rows, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_results(results: Mapping[str, DataFrame], base: str, run_id: str) -> list[tuple[str, int, str]]:
    """Write each result as CSV with a header to ``<base>/<run_id>/<name>.csv``, overwriting.

    ``<name>.csv`` is a folder of part files, as Spark writes it. All results are worked out before the first is
    written, so a run that fails on its data leaves the one before as it was. A failed write raises.
    """
    ready = {name: stored(df, "results") for name, df in results.items()}
    out = []
    for name, df in ready.items():
        path = f"{base.rstrip('/')}/{run_id}/{name}.csv"
        csv_rows(df).write.mode("overwrite").options(**CSV).csv(path)
        out.append((name, df.count(), path))
    return out


def written(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path`` and return the written table, so that later steps don't work it out again."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to a new folder in the cluster's shared place and return the written table.

    Later steps then read finished files: they survive lost executors, see the same rows however
    often they run, and a join with the table can be split where one key is very frequent.
    """
    return written(frame, f"{run_folder(frame.sparkSession, job)}/rows")
