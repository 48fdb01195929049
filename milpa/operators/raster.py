"""Multispectral scene analysis over pixel tables ``(scene_id, px_row, px_col, band_1 .. band_6)``.

Pixels of one scene are spread over many tasks: repeated pixels are removed by a shuffle on the
pixel's 64 x 64 tile, which splits even the largest scene into thousands of groups, and every per-scene
figure is a grouped aggregation with map-side partial results, so a scene that holds a third of all
pixels still costs each task one partial row. Per-scene tables that later steps need back at pixel
level (band ranges, for instance) have one row per scene, and Spark broadcasts them if they are small.

Band roles: ``band_1`` blue, ``band_2`` green, ``band_3`` red, ``band_4`` red edge, ``band_5`` near
infrared, ``band_6`` the alpha mask (255 valid, 0 no-data).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milpa.session import parallelism

BANDS = tuple(f"band_{i}" for i in range(1, 7))
RED, GREEN, BLUE, NIR, ALPHA = "band_3", "band_2", "band_1", "band_5", "band_6"
TILE = 64
# Pixels among which one task looks for repeats (less than 200 MB), and the fewest worth a task of their own.
TASK_PIXELS = 500_000
MIN_TASK_PIXELS = 50_000
VEG_THRESHOLD = 0.3
# NDVI land-cover classes of the report legend, each (low, high]: name and upper bound.
NDVI_CLASSES = (
    ("agua_nubes_nieve", 0.0),
    ("suelo_desnudo", 0.2),
    ("vegetacion_dispersa", 0.3),
    ("vegetacion_moderada", 0.5),
    ("vegetacion_densa", 0.7),
    ("vegetacion_muy_densa", None),
)
# Words for a scene's mean NDVI and its spread: (label, upper bound), the last one open.
MEAN_LABELS = (("vegetacion dispersa", 0.3), ("vegetacion moderada", 0.5), ("vegetacion densa", None))
STD_LABELS = (("baja variabilidad", 0.15), ("moderada variabilidad", 0.3), ("alta variabilidad", None))
PIXEL_KEY = ("scene_id", "px_row", "px_col")


def tile_columns() -> list:
    """``block_row`` and ``block_col``: the pixel's 64 x 64 tile."""
    return [F.floor(F.col("px_row") / TILE).cast("int").alias("block_row"),
            F.floor(F.col("px_col") / TILE).cast("int").alias("block_col")]


def by_tile(px: DataFrame) -> DataFrame:
    """``px`` with its tiles, each whole in one partition.

    The partitions are as many as the pixels need. Left to itself, Spark sizes them by their compressed bytes, and scenes
    compress so well that a task would get tens of millions of pixels.
    """
    n = px.count()
    parts = max(1, min(parallelism(px.sparkSession), n // MIN_TASK_PIXELS), math.ceil(n / TASK_PIXELS))
    return px.select("*", *tile_columns()).repartition(parts, "scene_id", "block_row", "block_col")


def distinct_pixels(px: DataFrame) -> DataFrame:
    """One row per ``(scene_id, px_row, px_col)``; repeated pixels are identical copies.

    The shuffle is keyed by tile, so per-tile work that follows (the overview grid) needs no further
    exchange, and a large scene is split into many tiles across tasks.
    """
    return by_tile(px).dropDuplicates(["scene_id", "block_row", "block_col", "px_row", "px_col"])


def ndvi_column(nir: str = NIR, red: str = RED):
    """``(nir - red) / (nir + red)`` in double precision; 0 when the sum is 0; null if a band is null."""
    n, r = F.col(nir).cast("double"), F.col(red).cast("double")
    return F.when(n.isNull() | r.isNull(), F.lit(None).cast("double")) \
        .when(n + r == 0, F.lit(0.0)).otherwise((n - r) / (n + r))


def with_ndvi(px: DataFrame, nir: str = NIR, red: str = RED) -> DataFrame:
    """Add the ``ndvi`` column."""
    return px.withColumn("ndvi", ndvi_column(nir, red))


def with_vegetation(px: DataFrame, threshold: float = VEG_THRESHOLD) -> DataFrame:
    """Add ``vegetated = ndvi > threshold`` (strict), null where NDVI is null."""
    return px.withColumn("vegetated", F.col("ndvi") > F.lit(float(threshold)))


def scene_metadata(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per scene with pixels: size, pixel count, band count, CRS and metres per pixel."""
    sizes = (pixels.groupBy("scene_id")
             .agg((F.max("px_col") + 1).cast("bigint").alias("width"),
                  (F.max("px_row") + 1).cast("bigint").alias("height"),
                  F.count(F.lit(1)).alias("total_pixels")))
    return (sizes.join(scenes, "scene_id")
            .select("scene_id", "input", "width", "height", "total_pixels",
                    F.col("n_bands").alias("bands"), "crs",
                    F.abs(F.col("transform")[1]).alias("resolution_m")))


def _band_aggs(bands: Sequence[str]) -> list:
    out = []
    for b in bands:
        v = F.col(b).cast("double")
        out += [F.min(v).alias(f"{b}__min"), F.max(v).alias(f"{b}__max"),
                F.avg(v).alias(f"{b}__mean"), F.stddev_pop(v).alias(f"{b}__std")]
    return out


def band_stats_wide(pixels: DataFrame, bands: Sequence[str] = BANDS, valid_only: bool = False) -> DataFrame:
    """One row per scene with ``<band>__min/max/mean/std`` (population std) for each band."""
    rows = pixels.filter(F.col(ALPHA) == 255) if valid_only else pixels
    return rows.groupBy("scene_id").agg(*_band_aggs(bands))


def band_stats(pixels: DataFrame, bands: Sequence[str] = BANDS, valid_only: bool = False) -> DataFrame:
    """Min, max, mean and population std of each band per scene: ``(scene_id, band, ...)``."""
    wide = band_stats_wide(pixels, bands, valid_only)
    long = F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"{b}__min").alias("min"), F.col(f"{b}__max").alias("max"),
                 F.col(f"{b}__mean").alias("mean"), F.col(f"{b}__std").alias("std"))
        for b in bands]))
    return wide.select("scene_id", long.alias("_b")).select("scene_id", "_b.*")


def ndvi_stats(ndvi_pixels: DataFrame, valid_only: bool = False) -> DataFrame:
    """Per scene: ``computed`` (some NDVI exists) and NDVI min, max, mean, population std.

    With ``valid_only`` the no-data margin (``band_6 = 0``) is left out.
    """
    v = F.col("ndvi")
    if valid_only:
        ndvi_pixels = ndvi_pixels.filter(F.col(ALPHA) == 255)
    return (ndvi_pixels.groupBy("scene_id")
            .agg((F.count(v) > 0).alias("computed"), F.min(v).alias("min"), F.max(v).alias("max"),
                 F.avg(v).alias("mean"), F.stddev_pop(v).alias("std")))


def vegetation_cover(veg_pixels: DataFrame, threshold: float = VEG_THRESHOLD,
                     valid_only: bool = False) -> DataFrame:
    """Vegetated pixel count and its percentage of all pixels (or of valid pixels only)."""
    if valid_only:
        rows = veg_pixels.filter(F.col(ALPHA) == 255)
        return (rows.groupBy("scene_id")
                .agg(F.count_if(F.col("vegetated")).alias("vegetated_pixels"),
                     F.count(F.lit(1)).alias("valid_pixels"))
                .select("scene_id", "vegetated_pixels", "valid_pixels",
                        (F.lit(100.0) * F.col("vegetated_pixels") / F.col("valid_pixels")).alias("vegetation_percent")))
    return (veg_pixels.groupBy("scene_id")
            .agg(F.count_if(F.col("vegetated")).alias("vegetated_pixels"),
                 F.count(F.lit(1)).alias("total_pixels"))
            .select("scene_id", "vegetated_pixels", "total_pixels",
                    (F.lit(100.0) * F.col("vegetated_pixels") / F.col("total_pixels")).alias("vegetation_percent"),
                    F.lit(float(threshold)).alias("veg_threshold")))


def ndvi_class_column(classes=NDVI_CLASSES):
    v = F.col("ndvi")
    out = None
    for name, upper in classes:
        cond = v <= F.lit(upper) if upper is not None else F.lit(True)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def ndvi_classes(ndvi_pixels: DataFrame, classes=NDVI_CLASSES) -> DataFrame:
    """Pixels per scene in each NDVI class, zero counts kept, with their share of non-null pixels.

    A scene without NDVI has a row for each class too, with count 0 and no share.
    """
    class_of = ndvi_class_column(classes)
    known = F.col("ndvi").isNotNull()
    counts = ndvi_pixels.groupBy("scene_id").agg(
        F.count("ndvi").alias("_total"), *[F.count_if(known & (class_of == name)).alias(name) for name, _ in classes])
    rows = F.array(*[F.struct(F.lit(i).alias("_order"), F.lit(name).alias("ndvi_class"), F.col(name).alias("pixels"))
                     for i, (name, _) in enumerate(classes)])
    share = F.when(F.col("_total") > 0, F.lit(100.0) * F.col("pixels") / F.col("_total"))
    return (counts.select("scene_id", "_total", F.inline(rows)).orderBy("scene_id", "_order")
            .select("scene_id", "ndvi_class", "pixels", share.alias("percent")))


def _label(value, labels):
    out = None
    for name, upper in labels:
        cond = value <= F.lit(upper) if upper is not None else F.lit(True)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def interpret(stats: DataFrame, cover: DataFrame, mean_labels=MEAN_LABELS, std_labels=STD_LABELS) -> DataFrame:
    """Words for each scene's mean NDVI and its variability, beside the numbers."""
    return (stats.filter(F.col("computed")).join(cover.select("scene_id", "vegetation_percent"), "scene_id")
            .select("scene_id", F.col("mean").alias("ndvi_mean"), F.col("std").alias("ndvi_std"),
                    "vegetation_percent", _label(F.col("mean"), mean_labels).alias("mean_label"),
                    _label(F.col("std"), std_labels).alias("variability_label")))


def scene_figures(veg_pixels: DataFrame, bands: Sequence[str] = (), threshold: float = VEG_THRESHOLD) -> DataFrame:
    """Every per-scene figure in one aggregation over the pixels.

    Size (``width``, ``height``), ``total_pixels``, NDVI ``computed``/``ndvi_min``/``ndvi_max``/
    ``ndvi_mean``/``ndvi_std`` (population), ``vegetated_pixels``, ``vegetation_percent`` and, for each
    of ``bands``, ``<band>__min/max/mean/std``. Reports that need several of these read the pixels once.
    """
    v = F.col("ndvi")
    out = veg_pixels.groupBy("scene_id").agg(
        (F.max("px_col").cast("bigint") + 1).alias("width"), (F.max("px_row").cast("bigint") + 1).alias("height"),
        F.count(F.lit(1)).alias("total_pixels"), (F.count(v) > 0).alias("computed"),
        F.min(v).alias("ndvi_min"), F.max(v).alias("ndvi_max"), F.avg(v).alias("ndvi_mean"),
        F.stddev_pop(v).alias("ndvi_std"), F.count_if(F.col("vegetated")).alias("vegetated_pixels"),
        *_band_aggs(bands))
    return out.withColumns({
        "vegetation_percent": F.lit(100.0) * F.col("vegetated_pixels") / F.col("total_pixels"),
        "veg_threshold": F.lit(float(threshold)),
        "mean_label": F.when(F.col("computed"), _label(F.col("ndvi_mean"), MEAN_LABELS)),
        "variability_label": F.when(F.col("computed"), _label(F.col("ndvi_std"), STD_LABELS)),
    })


def rgb_composite(pixels: DataFrame, red: str = RED, green: str = GREEN, blue: str = BLUE) -> DataFrame:
    """True-colour composite: each band stretched per scene from its min-max to integers 0-255."""
    ranges = pixels.groupBy("scene_id").agg(
        *[F.min(b).alias(f"_{b}_lo") for b in (red, green, blue)],
        *[F.max(b).alias(f"_{b}_hi") for b in (red, green, blue)])

    def stretch(b):
        lo, hi, v = F.col(f"_{b}_lo"), F.col(f"_{b}_hi"), F.col(b)
        scaled = F.floor(F.lit(255.0) * (v - lo).cast("double") / (hi - lo).cast("double"))
        return F.when(v.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(0)).otherwise(scaled.cast("int"))

    # Spark knows the size of ``ranges`` (a row per scene) once it has worked it out, and joins accordingly.
    return (pixels.join(ranges, "scene_id")
            .select("scene_id", "px_row", "px_col", stretch(red).alias("r"), stretch(green).alias("g"),
                    stretch(blue).alias("b")))


def overview_grid(veg_pixels: DataFrame) -> DataFrame:
    """Per 64 x 64 block: pixel count, mean NDVI and vegetated pixel count (for overview maps)."""
    return (veg_pixels.groupBy("scene_id", "block_row", "block_col")
            .agg(F.count(F.lit(1)).alias("pixels"), F.avg("ndvi").alias("ndvi_mean"),
                 F.count_if(F.col("vegetated")).alias("vegetated")))


def cover_ranking(cover: DataFrame, stats: DataFrame, scenes: DataFrame) -> DataFrame:
    """Scenes ranked by vegetation cover, greenest first; ties share a rank and the next one skips.

    The ranking runs over one row per scene (the catalogue's size), so a single ordered window is fine.
    """
    order = Window.orderBy(F.desc("vegetation_percent"))
    return (cover.select("scene_id", "vegetation_percent")
            .join(stats.select("scene_id", F.col("mean").alias("ndvi_mean")), "scene_id")
            .join(scenes.select("scene_id", "input", "captured_at"), "scene_id")
            .select(F.rank().over(order).cast("int").alias("rank"), "scene_id", "input", "captured_at",
                    "vegetation_percent", "ndvi_mean")
            .orderBy("rank", "scene_id"))


def quality_report(px: DataFrame) -> DataFrame:
    """Per scene: stored rows, distinct pixels, repeats, gaps, dropouts, saturation and no-data."""
    per_pixel = (by_tile(px)
                 .groupBy("scene_id", "block_row", "block_col", "px_row", "px_col")
                 .agg(F.count(F.lit(1)).alias("_copies"),
                      F.max(F.greatest(*[F.col(b).isNull() for b in BANDS])).alias("_null_band"),
                      F.max(F.col(NIR) == 65535).alias("_saturated"),
                      F.max(F.col(ALPHA) == 0).alias("_nodata")))
    per_scene = (per_pixel.groupBy("scene_id")
                 .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_pixels"),
                      (F.max("px_col").cast("bigint") + 1).alias("_w"), (F.max("px_row").cast("bigint") + 1).alias("_h"),
                      F.count_if(F.col("_null_band")).alias("null_band_pixels"),
                      F.count_if(F.col("_saturated")).alias("saturated_nir"),
                      F.count_if(F.col("_nodata")).alias("nodata_pixels")))
    return per_scene.select("scene_id", "rows", "distinct_pixels",
                            (F.col("rows") - F.col("distinct_pixels")).alias("repeated_rows"),
                            (F.col("_w") * F.col("_h") - F.col("distinct_pixels")).alias("missing_pixels"),
                            "null_band_pixels", "saturated_nir", "nodata_pixels")


# ---------------------------------------------------------------------------------------------
# The same results in SQL over the raw tables, for checking.

DISTINCT_PIXELS_SQL = "WITH px AS (SELECT DISTINCT * FROM scene_pixels)\n"

NDVI_PIXELS_SQL = DISTINCT_PIXELS_SQL + """
, nd AS (SELECT *, CASE WHEN band_5 IS NULL OR band_3 IS NULL THEN NULL
                        WHEN band_5 + band_3 = 0 THEN 0.0
                        ELSE (band_5::DOUBLE - band_3) / (band_5::DOUBLE + band_3) END AS ndvi FROM px)
"""

SCENE_METADATA_SQL = DISTINCT_PIXELS_SQL + """
SELECT p.scene_id, s.input, p.width, p.height, p.total_pixels, s.n_bands AS bands, s.crs,
       abs(s.transform[2]) AS resolution_m
FROM (SELECT scene_id, max(px_col)::BIGINT + 1 AS width, max(px_row)::BIGINT + 1 AS height,
             count(*) AS total_pixels FROM px GROUP BY scene_id) p
JOIN scenes s USING (scene_id)"""

BAND_STATISTICS_SQL = DISTINCT_PIXELS_SQL + """
, long AS (SELECT scene_id, 'band_' || b AS band,
                  CASE b WHEN 1 THEN band_1 WHEN 2 THEN band_2 WHEN 3 THEN band_3
                         WHEN 4 THEN band_4 WHEN 5 THEN band_5 ELSE band_6 END::DOUBLE AS v
           FROM px, range(1, 7) t(b))
SELECT scene_id, band, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std
FROM long GROUP BY scene_id, band"""

BAND_STATISTICS_VALID_ONLY_SQL = DISTINCT_PIXELS_SQL + """
, long AS (SELECT scene_id, 'band_' || b AS band,
                  CASE b WHEN 1 THEN band_1 WHEN 2 THEN band_2 WHEN 3 THEN band_3
                         WHEN 4 THEN band_4 ELSE band_5 END::DOUBLE AS v
           FROM px, range(1, 6) t(b) WHERE band_6 = 255)
SELECT scene_id, band, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS std
FROM long GROUP BY scene_id, band"""

NDVI_PER_PIXEL_SQL = NDVI_PIXELS_SQL + "SELECT scene_id, px_row, px_col, ndvi FROM nd"

NDVI_STATISTICS_SQL = NDVI_PIXELS_SQL + """
SELECT scene_id, count(ndvi) > 0 AS computed, min(ndvi) AS min, max(ndvi) AS max,
       avg(ndvi) AS mean, stddev_pop(ndvi) AS std FROM nd GROUP BY scene_id"""

VEGETATION_MASK_SQL = NDVI_PIXELS_SQL + "SELECT scene_id, px_row, px_col, ndvi > 0.3 AS vegetated FROM nd"

VEGETATION_COVER_SQL = NDVI_PIXELS_SQL + """
SELECT scene_id, count(*) FILTER (WHERE ndvi > 0.3) AS vegetated_pixels, count(*) AS total_pixels,
       100.0 * count(*) FILTER (WHERE ndvi > 0.3) / count(*) AS vegetation_percent,
       0.3::DOUBLE AS veg_threshold
FROM nd GROUP BY scene_id"""

VEGETATION_COVER_VALID_ONLY_SQL = NDVI_PIXELS_SQL + """
SELECT scene_id, count(*) FILTER (WHERE ndvi > 0.3) AS vegetated_pixels, count(*) AS valid_pixels,
       100.0 * count(*) FILTER (WHERE ndvi > 0.3) / count(*) AS vegetation_percent
FROM nd WHERE band_6 = 255 GROUP BY scene_id"""

NDVI_CLASSES_SQL = NDVI_PIXELS_SQL + """
, c AS (SELECT scene_id, CASE WHEN ndvi <= 0 THEN 'agua_nubes_nieve' WHEN ndvi <= 0.2 THEN 'suelo_desnudo'
                              WHEN ndvi <= 0.3 THEN 'vegetacion_dispersa' WHEN ndvi <= 0.5 THEN 'vegetacion_moderada'
                              WHEN ndvi <= 0.7 THEN 'vegetacion_densa' ELSE 'vegetacion_muy_densa' END AS k
        FROM nd WHERE ndvi IS NOT NULL)
, names AS (SELECT * FROM (VALUES ('agua_nubes_nieve', 0), ('suelo_desnudo', 1), ('vegetacion_dispersa', 2),
                                  ('vegetacion_moderada', 3), ('vegetacion_densa', 4),
                                  ('vegetacion_muy_densa', 5)) v(ndvi_class, o))
, tot AS (SELECT scene_id, count(ndvi) AS total FROM nd GROUP BY scene_id)
SELECT t.scene_id, n.ndvi_class, count(c.k) AS pixels, 100.0 * count(c.k) / nullif(t.total, 0) AS percent
FROM tot t CROSS JOIN names n LEFT JOIN c ON c.scene_id = t.scene_id AND c.k = n.ndvi_class
GROUP BY t.scene_id, n.ndvi_class, n.o, t.total ORDER BY t.scene_id, n.o"""

RGB_COMPOSITE_SQL = DISTINCT_PIXELS_SQL + """
, r AS (SELECT scene_id, min(band_3) AS r_lo, max(band_3) AS r_hi, min(band_2) AS g_lo, max(band_2) AS g_hi,
               min(band_1) AS b_lo, max(band_1) AS b_hi FROM px GROUP BY scene_id)
SELECT scene_id, px_row, px_col,
       CASE WHEN band_3 IS NULL THEN NULL WHEN r_hi = r_lo THEN 0
            ELSE floor(255.0 * (band_3 - r_lo)::DOUBLE / (r_hi - r_lo)::DOUBLE) END::INTEGER AS r,
       CASE WHEN band_2 IS NULL THEN NULL WHEN g_hi = g_lo THEN 0
            ELSE floor(255.0 * (band_2 - g_lo)::DOUBLE / (g_hi - g_lo)::DOUBLE) END::INTEGER AS g,
       CASE WHEN band_1 IS NULL THEN NULL WHEN b_hi = b_lo THEN 0
            ELSE floor(255.0 * (band_1 - b_lo)::DOUBLE / (b_hi - b_lo)::DOUBLE) END::INTEGER AS b
FROM px JOIN r USING (scene_id)"""

NDVI_OVERVIEW_GRID_SQL = NDVI_PIXELS_SQL + """
SELECT scene_id, (px_row // 64)::INTEGER AS block_row, (px_col // 64)::INTEGER AS block_col,
       count(*) AS pixels, avg(ndvi) AS ndvi_mean, count(*) FILTER (WHERE ndvi > 0.3) AS vegetated
FROM nd GROUP BY 1, 2, 3"""

PIXEL_QUALITY_CHECK_SQL = """
WITH p AS (SELECT scene_id, px_row, px_col, count(*) AS copies,
                  bool_or(band_1 IS NULL OR band_2 IS NULL OR band_3 IS NULL OR band_4 IS NULL
                          OR band_5 IS NULL OR band_6 IS NULL) AS null_band,
                  bool_or(band_5 = 65535) AS saturated, bool_or(band_6 = 0) AS nodata
           FROM scene_pixels GROUP BY 1, 2, 3)
SELECT scene_id, sum(copies)::BIGINT AS rows, count(*) AS distinct_pixels,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       ((max(px_col) + 1)::BIGINT * (max(px_row) + 1) - count(*))::BIGINT AS missing_pixels,
       count(*) FILTER (WHERE null_band) AS null_band_pixels,
       count(*) FILTER (WHERE saturated) AS saturated_nir,
       count(*) FILTER (WHERE nodata) AS nodata_pixels
FROM p GROUP BY scene_id"""

SCENE_INTERPRETATION_SQL = NDVI_PIXELS_SQL + """
, s AS (SELECT scene_id, avg(ndvi) AS m, stddev_pop(ndvi) AS sd, count(ndvi) AS c,
               100.0 * count(*) FILTER (WHERE ndvi > 0.3) / count(*) AS vp FROM nd GROUP BY scene_id)
SELECT scene_id, m AS ndvi_mean, sd AS ndvi_std, vp AS vegetation_percent,
       CASE WHEN m <= 0.3 THEN 'vegetacion dispersa' WHEN m <= 0.5 THEN 'vegetacion moderada'
            ELSE 'vegetacion densa' END AS mean_label,
       CASE WHEN sd <= 0.15 THEN 'baja variabilidad' WHEN sd <= 0.3 THEN 'moderada variabilidad'
            ELSE 'alta variabilidad' END AS variability_label
FROM s WHERE c > 0"""

SCENE_COVER_RANKING_SQL = NDVI_PIXELS_SQL + """
, s AS (SELECT scene_id, avg(ndvi) AS ndvi_mean,
               100.0 * count(*) FILTER (WHERE ndvi > 0.3) / count(*) AS vegetation_percent
        FROM nd GROUP BY scene_id)
SELECT (rank() OVER (ORDER BY vegetation_percent DESC))::INTEGER AS rank, s.scene_id, c.input,
       c.captured_at AT TIME ZONE 'UTC' AS captured_at,
       vegetation_percent, ndvi_mean
FROM s JOIN scenes c USING (scene_id) ORDER BY rank, scene_id"""
