"""Nested per-scene summary documents: build, write one JSON file per scene, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milpa import schemas


def write_scene_summaries(summaries: DataFrame, path: str) -> str:
    """Write each scene's summary document as JSON in its own file under ``path``.

    Documents are grouped into one folder per scene (``scene=<id>``), one file each; the folder name
    repeats the id, which the document also carries.
    """
    (summaries.withColumn("scene", F.col("scene_id"))
     .repartition("scene")
     .write.mode("overwrite").partitionBy("scene").json(path))
    return path


def read_scene_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read summary documents back with the declared nested schema.

    Documents may be pretty-printed over several lines; each file holds one document. A file that
    does not parse keeps its text in ``_corrupt_record`` (null for good documents), so bad input is
    reported rather than dropped.
    """
    schema = T.StructType(list(schemas.SCENE_SUMMARY.fields) + [T.StructField("_corrupt_record", T.StringType())])
    docs = (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .option("recursiveFileLookup", True).json(path))
    return docs.select(*[f.name for f in schemas.SCENE_SUMMARY.fields], "_corrupt_record")
