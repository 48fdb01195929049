"""Figures about the surroundings of every pixel.

Pixels are dealt into square tiles. Those near a border also go to the neighbouring tiles that need them, and every
tile is then worked out as arrays on its own, so neither scenes nor their borders matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side of a tile in pixels: a few megabytes of arrays, and few pixels that travel twice.
TILE = 256
AROUND = ("scene_id bigint, px_row int, px_col int, ndvi double, vecinos bigint, ndvi_media double, ndvi_std double")


def summed_around(values: np.ndarray, radius: int) -> np.ndarray:
    """The sum of the square of ``radius`` around each element, as far as it lies within ``values``."""
    for _ in range(2):
        padded = np.pad(values, ((radius, radius), (0, 0)))
        values = sum(padded[i:i + len(values)] for i in range(2 * radius + 1)).T
    return values


def _tile_figures(radius: int, tile: int):
    def figures(key: tuple, pixels: pd.DataFrame) -> pd.DataFrame:
        scene, rows, cols = key
        top, left = rows * tile - radius, cols * tile - radius
        side = tile + 2 * radius
        ndvi, known = np.zeros((side, side)), np.zeros((side, side))
        place = pixels["px_row"].to_numpy() - top, pixels["px_col"].to_numpy() - left
        ndvi[place], known[place] = pixels["ndvi"], 1
        count = summed_around(known, radius)
        own = np.zeros_like(known, bool)
        own[radius:-radius, radius:-radius] = known[radius:-radius, radius:-radius] > 0
        row, col = np.nonzero(own)
        n, mean = count[own], summed_around(ndvi, radius)[own] / count[own]
        spread = np.sqrt(np.maximum(0, summed_around(ndvi * ndvi, radius)[own] / n - mean * mean))
        return pd.DataFrame({"scene_id": scene, "px_row": row + top, "px_col": col + left, "ndvi": ndvi[own], "vecinos": n.astype(int),
                             "ndvi_media": mean, "ndvi_std": np.where(n == 1, 0, spread)})

    return figures


def local_variability(pixels: DataFrame, radius: int = 5, tile: int = TILE) -> DataFrame:
    """Mean and spread of NDVI around every row of ``pixels(scene_id, px_row, px_col, ndvi)``.

    ``vecinos`` counts the pixels at most ``radius`` rows and columns away, the pixel itself included; missing ones
    and null ``ndvi`` don't count. Repeated pixels count once. A lone pixel has a spread of 0.
    """
    def tiles(column: str):
        return F.array_distinct(F.array(*[F.floor((F.col(column) + d) / tile) for d in (-radius, radius)]))

    known = pixels.filter("ndvi IS NOT NULL").select("scene_id", "px_row", "px_col", "ndvi")
    dealt = known.withColumn("tile_row", F.explode(tiles("px_row"))).withColumn("tile_col", F.explode(tiles("px_col")))
    return dealt.groupBy("scene_id", "tile_row", "tile_col").applyInPandas(_tile_figures(radius, tile), AROUND)


NDVI_LOCAL_VARIABILITY_SQL = """
WITH p AS (
  SELECT DISTINCT scene_id, px_row, px_col,
         CASE WHEN band_5 + band_3 = 0 THEN 0 ELSE (band_5::DOUBLE - band_3) / (band_5::DOUBLE + band_3) END AS ndvi
  FROM scene_pixels WHERE band_6 = 255 AND band_3 IS NOT NULL AND band_5 IS NOT NULL),
r AS (SELECT *, unnest(range(px_row - 5, px_row + 6)) AS at_row FROM p)
SELECT a.scene_id, a.px_row, a.px_col, any_value(a.ndvi) AS ndvi, count(*) AS vecinos, avg(b.ndvi) AS ndvi_media,
       stddev_pop(b.ndvi) AS ndvi_std
FROM p a JOIN r b ON a.scene_id = b.scene_id AND a.px_row = b.at_row AND b.px_col BETWEEN a.px_col - 5 AND a.px_col + 5
GROUP BY a.scene_id, a.px_row, a.px_col"""
