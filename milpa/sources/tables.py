"""Readers for the five input tables, each with its declared schema.

``load_*`` functions return the *clean* form every operator works on: repeated deliveries collapse
to one row per key, spellings are normalised and sensor codes become nulls. Deduplication is the one
shuffle these readers add; it is keyed on a near-unique id, so no key can concentrate the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa import schemas
from milpa.functions.columns import canonical_region
from milpa.session import table_path, use_utc

# The six crop features, in the order the models and reports list them.
CROP_FEATURES = ("lluvia_mm", "humedad_suelo", "fertilizacion", "horas_sol", "costo_insumos", "mano_obra")
CROP_LABEL = "tch"
# humedad_suelo holds this sensor code when the probe failed; it means "missing".
SOIL_SENSOR_CODE = -999.0

TXN_COLUMNS = ("txn_id", "ts", "user_id", "product_id", "amount", "region")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def normalise_transactions(raw: DataFrame, columns=TXN_COLUMNS[1:]) -> DataFrame:
    """One row per ``txn_id`` with the canonical region; nothing is dropped for nulls or odd amounts.

    Copies of a sale are identical rows, so the distinct rows of ``txn_id`` plus the requested
    ``columns`` are exactly one row per sale. Asking only for the columns a query uses keeps the
    deduplication a hash aggregation over a narrow row (copies land a few rows apart, so most of
    them already collapse in the map-side partial aggregation) instead of a sort of the full rows.
    """
    wanted = [c for c in TXN_COLUMNS[1:] if c in columns]
    cols = [canonical_region("region").alias("region") if c == "region" else F.col(c) for c in wanted]
    return raw.select("txn_id", *cols).distinct()


def load_transactions(spark: SparkSession, root: str, columns=TXN_COLUMNS[1:]) -> DataFrame:
    """The landed transactions of ``root``, normalised (see :func:`normalise_transactions`).

    ``columns`` narrows the result to the business columns a query needs (``txn_id`` is always kept).
    """
    return normalise_transactions(read_table(spark, root, "txn_events"), columns)


def load_landed(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions with their landing time, one row per ``txn_id``."""
    return read_table(spark, root, "txn_events").select("txn_id", "ts", "ingest_ts").distinct()


def load_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw message table."""
    return read_table(spark, root, "txn_messages")


def clean_plots(raw: DataFrame) -> DataFrame:
    """One row per ``plot_id``, with the soil sensor code turned into a null.

    Copies of a plot record are identical rows, so distinct rows are one per plot; the distinct is a
    hash aggregation (keeping the first of each column would sort the rows instead).
    """
    soil = F.col("humedad_suelo")
    return raw.distinct().withColumn("humedad_suelo", F.when(soil != F.lit(SOIL_SENSOR_CODE), soil))


def load_plots(spark: SparkSession, root: str) -> DataFrame:
    """Crop plot records of ``root``, cleaned (see :func:`clean_plots`)."""
    return clean_plots(read_table(spark, root, "crop_plots"))


def load_pixels(spark: SparkSession, root: str) -> DataFrame:
    """The raw pixel table (repeated pixels included; see ``milpa.operators.raster``)."""
    return read_table(spark, root, "scene_pixels")


def load_scenes(spark: SparkSession, root: str) -> DataFrame:
    """The scene catalogue: one small row per orthophoto."""
    return read_table(spark, root, "scenes")
