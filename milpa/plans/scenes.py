"""Scene jobs over ``<root>/scene_pixels.parquet`` and ``<root>/scenes.parquet``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.operators import neighbourhoods, patches, profiling, raster
from milpa.session import run_folder
from milpa.sources.sinks import written
from milpa.sources.summaries import read_scene_summaries, write_scene_summaries
from milpa.sources.tables import load_pixels, load_scenes


def _pixels(spark: SparkSession, root: str) -> DataFrame:
    return raster.distinct_pixels(load_pixels(spark, root))


def _veg(spark: SparkSession, root: str) -> DataFrame:
    return raster.with_vegetation(raster.with_ndvi(_pixels(spark, root)))


def scene_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: width, height, pixel count, bands, CRS and metres per pixel."""
    return raster.scene_metadata(_pixels(spark, root), load_scenes(spark, root))


def band_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per scene and band: min, max, mean and population std over all pixels."""
    return raster.band_stats(_pixels(spark, root))


def band_statistics_valid_only(spark: SparkSession, root: str) -> DataFrame:
    """Band statistics of bands 1-5 over valid pixels only."""
    return raster.band_stats(_pixels(spark, root), raster.BANDS[:5], valid_only=True)


def ndvi_per_pixel(spark: SparkSession, root: str) -> DataFrame:
    """NDVI of every distinct pixel."""
    return raster.with_ndvi(_pixels(spark, root)).select("scene_id", "px_row", "px_col", "ndvi")


def ndvi_local_variability(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of NDVI within 5 pixels of every valid pixel."""
    valid = load_pixels(spark, root).filter(F.col(raster.ALPHA) == 255)
    return neighbourhoods.local_variability(raster.with_ndvi(valid), 5)


def ndvi_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per scene NDVI min, max, mean and std, with the ``computed`` flag."""
    return raster.ndvi_stats(raster.with_ndvi(_pixels(spark, root)))


def vegetation_mask(spark: SparkSession, root: str) -> DataFrame:
    """Each pixel marked vegetated when its NDVI is above 0.3."""
    return _veg(spark, root).select("scene_id", "px_row", "px_col", "vegetated")


def vegetation_cover(spark: SparkSession, root: str) -> DataFrame:
    """Vegetated pixels per scene and their share of all pixels."""
    return raster.vegetation_cover(_veg(spark, root))


def vegetation_cover_valid_only(spark: SparkSession, root: str) -> DataFrame:
    """Vegetated pixels per scene as a share of valid pixels."""
    return raster.vegetation_cover(_veg(spark, root), valid_only=True)


def ndvi_classes(spark: SparkSession, root: str) -> DataFrame:
    """Pixel counts per scene in the six NDVI land-cover classes."""
    return raster.ndvi_classes(raster.with_ndvi(_pixels(spark, root)))


def scene_interpretation(spark: SparkSession, root: str) -> DataFrame:
    """Each scene's mean NDVI and variability in words."""
    veg = _veg(spark, root)
    return raster.interpret(raster.ndvi_stats(veg), raster.vegetation_cover(veg))


def rgb_composite(spark: SparkSession, root: str) -> DataFrame:
    """True-colour composite of every pixel, stretched per scene to 0-255."""
    return raster.rgb_composite(_pixels(spark, root))


def ndvi_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate NDVI percentiles per scene."""
    return profiling.approx_quantiles(raster.with_ndvi(_pixels(spark, root)), "scene_id", "ndvi",
                                      (0.05, 0.25, 0.5, 0.75, 0.95), 10000)


def ndvi_overview_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean NDVI and vegetated pixels per 64 x 64 block."""
    return raster.overview_grid(_veg(spark, root))


def vegetation_patches(spark: SparkSession, root: str) -> DataFrame:
    """Every connected patch of vegetation with its size, ground area, mean NDVI and map position."""
    return patches.vegetation_patches(_veg(spark, root), load_scenes(spark, root))


def scene_cover_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Scenes ranked by vegetation cover, greenest first."""
    veg = _veg(spark, root)
    return raster.cover_ranking(raster.vegetation_cover(veg), raster.ndvi_stats(veg), load_scenes(spark, root))


def pixel_quality_check(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: repeated pixels, gaps, dropouts, saturation and no-data."""
    return raster.quality_report(load_pixels(spark, root))


def scene_figures(pixels: DataFrame) -> DataFrame:
    """Every figure of every scene, from one aggregation over the pixels."""
    return raster.scene_figures(raster.with_vegetation(raster.with_ndvi(pixels)), raster.BANDS)


def build_summaries(figures: DataFrame, scenes: DataFrame) -> DataFrame:
    """One nested summary row per scene: metadata, band statistics map and NDVI block."""
    band_map = F.map_from_arrays(
        F.array(*[F.lit(b) for b in raster.BANDS]),
        F.array(*[F.struct(F.col(f"{b}__min").alias("min"), F.col(f"{b}__max").alias("max"),
                           F.col(f"{b}__mean").alias("mean"), F.col(f"{b}__std").alias("std"))
                  for b in raster.BANDS]))
    ndvi = F.struct("computed", F.col("ndvi_min").alias("min"), F.col("ndvi_max").alias("max"),
                    F.col("ndvi_mean").alias("mean"), F.col("ndvi_std").alias("std"), "veg_threshold",
                    "vegetation_percent")
    return (figures.join(scenes, "scene_id")
            .select("scene_id", "input", F.col("n_bands").alias("bands"), "width", "height", "crs", "transform",
                    band_map.alias("band_stats"), ndvi.alias("ndvi")))


def scene_summary_json(spark: SparkSession, root: str) -> DataFrame:
    """Build every scene's summary, write one JSON document per scene and return the summaries."""
    summaries = build_summaries(scene_figures(_pixels(spark, root)), load_scenes(spark, root))
    path = f"{run_folder(spark, 'scene_summaries')}/json"
    write_scene_summaries(summaries, path)
    return read_scene_summaries(spark, path).drop("_corrupt_record")


def scene_summary_readback(spark: SparkSession, root: str) -> DataFrame:
    """Write the summaries, then read the documents back with the declared schema.

    Documents that fail to parse keep their text in ``_corrupt_record``; the job fails and names the
    folder when any document did not parse, instead of returning a partial table.
    """
    summaries = build_summaries(scene_figures(_pixels(spark, root)), load_scenes(spark, root))
    path = f"{run_folder(spark, 'scene_summaries')}/json"
    write_scene_summaries(summaries, path)
    docs = read_scene_summaries(spark, path)
    bad = docs.filter(F.col("_corrupt_record").isNotNull() | F.col("scene_id").isNull()).limit(1).count()
    if bad:
        raise ValueError(f"unparseable scene summary documents under {path}")
    return docs.drop("_corrupt_record")


def scene_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole orthophoto job for every scene at once.

    Writes, in one run folder: the summary documents, the NDVI pixel table and the vegetation mask
    (both partitioned by scene) and the RGB composite. Returns one row per scene combining metadata,
    NDVI statistics, cover and the interpretation labels.
    """
    out = run_folder(spark, "scene_analysis_report")
    # The distinct pixels feed five writes; they are computed once and kept (spilling to disk). In ranges of
    # scene and tile, a task writes files for few scenes, and a large scene is still spread over many tasks.
    pixels = (_pixels(spark, root).repartitionByRange("scene_id", "block_row", "block_col")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        figures = written(scene_figures(pixels), f"{out}/figures")
        write_scene_summaries(build_summaries(figures, load_scenes(spark, root)), f"{out}/summaries")
        veg = raster.with_vegetation(raster.with_ndvi(pixels))
        for name, table in {"ndvi": veg.select(*raster.PIXEL_KEY, "ndvi"),
                            "vegetation_mask": veg.select(*raster.PIXEL_KEY, "vegetated"),
                            "rgb": raster.rgb_composite(pixels)}.items():
            table.write.mode("overwrite").partitionBy("scene_id").parquet(f"{out}/{name}")
    finally:
        pixels.unpersist()
    return figures.select("scene_id", "width", "height", "total_pixels", "ndvi_mean", "ndvi_std",
                          "vegetated_pixels", "vegetation_percent", "mean_label", "variability_label")
