"""Connected patches of vegetation in multispectral scenes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milpa.operators.components import connected_components
from milpa.sources.sinks import stored

# Columns of a cell in which runs are compared.
CELL_COLUMNS = 64


def _cell(column: Column) -> Column:
    return F.floor(column / CELL_COLUMNS)


def vegetation_patches(veg_pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """One row per patch of vegetated pixels that share edges: place, size, area, mean NDVI and centre.

    Pixels of a row that touch make a run. Runs of neighbouring rows are linked where they overlap, once for
    each overlap, and the connected runs are a patch. So the graph is much smaller than the scene, and no
    scene or patch has to fit in a task.
    """
    pixels = veg_pixels.filter("vegetated").select("scene_id", "px_row", "px_col", "ndvi")
    along = Window.partitionBy("scene_id", "px_row").orderBy("px_col")
    marked = pixels.withColumn("_run", F.col("px_col") - F.row_number().over(along))
    runs = stored(
        marked.groupBy("scene_id", "px_row", "_run")
        .agg(F.min("px_col").alias("start"), F.count(F.lit(1)).alias("n"), F.sum("ndvi").alias("ndvi"),
             F.sum(F.col("px_col").cast("bigint")).alias("cols"))
        .withColumn("id", F.monotonically_increasing_id()), "vegetation_patches")
    # Runs of neighbouring rows meet in cells of a few columns, and are linked in the one where their overlap starts.
    last = F.col("start") + F.col("n") - 1
    placed = runs.select("scene_id", "px_row", "id", "start", last.alias("end"), F.explode(
        F.sequence(_cell(F.col("start")), _cell(last))).alias("cell"))
    above = placed.select("scene_id", (F.col("px_row") + 1).alias("px_row"), "cell", F.col("id").alias("b"),
                          F.col("start").alias("_start"), F.col("end").alias("_end"))
    first_shared = F.greatest("start", "_start")
    links = (placed.join(above, ["scene_id", "px_row", "cell"])
             .filter((first_shared <= F.least("end", "_end")) & (F.col("cell") == _cell(first_shared)))
             .select(F.col("id").alias("a"), "b"))
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    first = F.min(F.struct("px_row", "start"))
    patches = (runs.join(roots, "id", "left").groupBy("scene_id", F.coalesce("root", "id").alias("_patch"))
               .agg(first.alias("first"), F.sum("n").alias("pixels"), F.sum("ndvi").alias("ndvi"),
                    F.sum("cols").alias("cols"),
                    F.sum(F.col("px_row").cast("bigint") * F.col("n")).alias("rows")))
    place = scenes.select("scene_id", *[F.col("transform")[i].alias(name)
                                        for i, name in ((0, "x0"), (1, "dx"), (3, "y0"), (5, "dy"))])
    # The last element of the transform is negative: rows count downwards.
    return patches.join(place, "scene_id").select(
        "scene_id", F.col("first.px_row").alias("first_row"), F.col("first.start").alias("first_col"), "pixels",
        (F.col("pixels") * F.col("dx") * -F.col("dy")).alias("area_m2"),
        (F.col("ndvi") / F.col("pixels")).alias("ndvi_mean"),
        (F.col("x0") + (F.col("cols") / F.col("pixels") + 0.5) * F.col("dx")).alias("center_x"),
        (F.col("y0") + (F.col("rows") / F.col("pixels") + 0.5) * F.col("dy")).alias("center_y"))
