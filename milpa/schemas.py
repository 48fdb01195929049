"""Declared schemas of the input tables and of the message payload.

Files are always read with these schemas, never inferred: a streaming file source needs one, and a
declared schema keeps a stray file from silently changing column types.
"""

from pyspark.sql import types as T

TXN_EVENTS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

TXN_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("publish_ts", T.TimestampType()),
])

# Payload fields read as text, so that validation can look at what was actually sent.
PAYLOAD_TEXT = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("region", T.StringType()),
])

# The id alone, typed: a quoted or fractional id does not parse as a JSON integer.
PAYLOAD_ID = T.StructType([T.StructField("txn_id", T.LongType())])

CROP_PLOTS = T.StructType([
    T.StructField("plot_id", T.LongType()),
    T.StructField("farm_id", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("lluvia_mm", T.DoubleType()),
    T.StructField("humedad_suelo", T.DoubleType()),
    T.StructField("fertilizacion", T.DoubleType()),
    T.StructField("horas_sol", T.DoubleType()),
    T.StructField("costo_insumos", T.DoubleType()),
    T.StructField("mano_obra", T.DoubleType()),
    T.StructField("tch", T.DoubleType()),
])

SCENE_PIXELS = T.StructType(
    [
        T.StructField("scene_id", T.LongType()),
        T.StructField("px_row", T.IntegerType()),
        T.StructField("px_col", T.IntegerType()),
    ]
    + [T.StructField(f"band_{i}", T.IntegerType()) for i in range(1, 7)]
)

SCENES = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("transform", T.ArrayType(T.DoubleType())),
    T.StructField("n_bands", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
])

BAND_STAT = T.StructType([
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])

NDVI_BLOCK = T.StructType([
    T.StructField("computed", T.BooleanType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("veg_threshold", T.DoubleType()),
    T.StructField("vegetation_percent", T.DoubleType()),
])

SCENE_SUMMARY = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("input", T.StringType()),
    T.StructField("bands", T.IntegerType()),
    T.StructField("width", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("crs", T.StringType()),
    T.StructField("transform", T.ArrayType(T.DoubleType())),
    T.StructField("band_stats", T.MapType(T.StringType(), BAND_STAT)),
    T.StructField("ndvi", NDVI_BLOCK),
])

TABLE_SCHEMAS = {
    "txn_events": TXN_EVENTS,
    "txn_messages": TXN_MESSAGES,
    "crop_plots": CROP_PLOTS,
    "scene_pixels": SCENE_PIXELS,
    "scenes": SCENES,
}
