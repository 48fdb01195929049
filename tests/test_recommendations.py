"""Recommendations, surroundings of pixels and fertiliser plans against SQL or plain searches."""

import numpy as np
import pytest

from milpa.operators import neighbourhoods
from milpa.plans import crops, scenes
from milpa.plans import transactions as jobs
from milpa.sources.tables import load_messages
from tests.compare import assert_frames_match, duckdb_frame
from tests.conftest import data_root


def test_related_products_are_symmetric(spark):
    pairs = {(r.product_id, r.relacionado): r.similitud for r in jobs.related_products(spark, data_root("sf0.01")).collect()}
    assert all(0 < v <= 1 and pairs.get((b, a), v) == v for (a, b), v in pairs.items())


def test_surroundings_match_sql(spark):
    root = data_root("odd")
    got = scenes.ndvi_local_variability(spark, root).toPandas().sort_values(["scene_id", "px_row", "px_col"])
    expected = duckdb_frame(root, neighbourhoods.NDVI_LOCAL_VARIABILITY_SQL).sort_values(["scene_id", "px_row", "px_col"])
    assert len(got) == len(expected) > 0
    for column in expected.columns:
        np.testing.assert_allclose(got[column].to_numpy(float), expected[column].to_numpy(float), atol=1e-7)


@pytest.mark.parametrize("tile", [4, 7, 256])
def test_surroundings_across_tile_borders(spark, tile):
    random = np.random.default_rng(5)
    grid = random.random((23, 17)) * 2 - 1
    grid[random.random(grid.shape) < 0.4] = np.nan
    rows = [(1, r, c, None if np.isnan(v) else float(v)) for (r, c), v in np.ndenumerate(grid)] + [(2, 900, 3, 0.5)]
    pixels = spark.createDataFrame(rows + rows[:40], "scene_id long, px_row int, px_col int, ndvi double")
    got = {(r.scene_id, r.px_row, r.px_col): r for r in neighbourhoods.local_variability(pixels, 2, tile).collect()}
    assert len(got) == np.isfinite(grid).sum() + 1 and tuple(got[2, 900, 3])[4:] == (1, 0.5, 0.0)
    for (r, c), v in np.ndenumerate(grid):
        if np.isfinite(v):
            near = grid[max(0, r - 2):r + 3, max(0, c - 2):c + 3]
            near = near[np.isfinite(near)]
            assert got[1, r, c].vecinos == len(near)
            assert got[1, r, c].ndvi_media == pytest.approx(near.mean()) and abs(got[1, r, c].ndvi_std - near.std()) < 1e-7


def test_fertiliser_plan(spark):
    plan = crops.plot_fertiliser_plan(spark, data_root("sf0.01"), depth=5).collect()
    pending = crops.plot_quality_check(spark, data_root("sf0.01")).filter("status = 'score'").count()
    levels = {120.0 + 10 * i for i in range(17)}
    assert len(plan) == pending > 0
    for r in plan:
        kept = r.fertilizacion == r.fertilizacion_actual
        assert kept or (r.fertilizacion in levels and r.costo <= 1100)
        assert r.mejora >= 0 and (r.mejora == 0 or not kept)
        assert r.beneficio == pytest.approx(35 * r.tch_pred - r.costo)
