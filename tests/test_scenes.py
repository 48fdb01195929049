import math
import random
import re

import pytest
from pyspark.sql import functions as F

from milpa.operators import raster
from milpa.plans import scenes as jobs
from tests.compare import assert_frames_match, duckdb_frame
from tests.conftest import data_root

CASES = [
    (jobs.scene_metadata, raster.SCENE_METADATA_SQL),
    (jobs.band_statistics, raster.BAND_STATISTICS_SQL),
    (jobs.band_statistics_valid_only, raster.BAND_STATISTICS_VALID_ONLY_SQL),
    (jobs.ndvi_per_pixel, raster.NDVI_PER_PIXEL_SQL),
    (jobs.ndvi_statistics, raster.NDVI_STATISTICS_SQL),
    (jobs.vegetation_mask, raster.VEGETATION_MASK_SQL),
    (jobs.vegetation_cover, raster.VEGETATION_COVER_SQL),
    (jobs.vegetation_cover_valid_only, raster.VEGETATION_COVER_VALID_ONLY_SQL),
    (jobs.ndvi_classes, raster.NDVI_CLASSES_SQL),
    (jobs.scene_interpretation, raster.SCENE_INTERPRETATION_SQL),
    (jobs.rgb_composite, raster.RGB_COMPOSITE_SQL),
    (jobs.ndvi_overview_grid, raster.NDVI_OVERVIEW_GRID_SQL),
    (jobs.pixel_quality_check, raster.PIXEL_QUALITY_CHECK_SQL),
    (jobs.scene_cover_ranking, raster.SCENE_COVER_RANKING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert_frames_match(job(spark, root), duckdb_frame(root, sql), rel=1e-9)


def _px(spark, rows):
    schema = "scene_id bigint, px_row int, px_col int, band_1 int, band_2 int, band_3 int, band_4 int, band_5 int, band_6 int"
    return spark.createDataFrame(rows, schema)


def test_ndvi_examples(spark):
    # (nir, red) pairs: 0/0, 13/7, full nir, full red
    rows = [(1, 0, i, 1, 1, red, 1, nir, 255) for i, (nir, red) in enumerate([(0, 0), (13, 7), (65535, 0), (0, 65535)])]
    out = raster.with_vegetation(raster.with_ndvi(_px(spark, rows))).orderBy("px_col").collect()
    assert [r.ndvi for r in out] == [0.0, 0.3, 1.0, -1.0]
    assert [r.vegetated for r in out] == [False, False, True, False]


def test_cover_counts_all_or_valid_pixels(spark):
    rows = [(1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 1, 1, 1, 10, 1, 90, 255),
            (1, 1, 0, 1, 1, 10, 1, 10, 255), (1, 1, 1, 1, 1, 10, 1, 10, 255)]
    veg = raster.with_vegetation(raster.with_ndvi(_px(spark, rows)))
    assert raster.vegetation_cover(veg).first().vegetation_percent == 25.0
    assert abs(raster.vegetation_cover(veg, valid_only=True).first().vegetation_percent - 100 / 3) < 1e-12


def test_repeated_pixels_collapse(spark):
    rows = [(1, 0, 0, 5, 5, 5, 5, 5, 255)] * 3 + [(1, 0, 1, 5, 5, 5, 5, 5, 255)]
    assert raster.distinct_pixels(_px(spark, rows)).count() == 2


def summaries(spark, root):
    return jobs.build_summaries(jobs.scene_figures(jobs._pixels(spark, root)), jobs.load_scenes(spark, root))


# What has to find repeated pixels first.
BY_TILE = [
    jobs.vegetation_cover_valid_only,
    jobs.pixel_quality_check,
    jobs.ndvi_classes,
    jobs.ndvi_statistics,
    jobs.vegetation_cover,
    jobs.scene_cover_ranking,
    jobs.scene_interpretation,
    jobs.ndvi_per_pixel,
    jobs.ndvi_quantiles_approx,
    jobs.vegetation_mask,
    jobs._veg,
    jobs.ndvi_overview_grid,
    jobs.rgb_composite,
    jobs.scene_metadata,
    jobs.band_statistics,
    jobs.band_statistics_valid_only,
    summaries,
]


@pytest.mark.parametrize("job", BY_TILE, ids=lambda job: job.__name__)
def test_more_pixels_make_more_tasks_not_larger_ones(spark, monkeypatch, job):
    root = data_root("sf0.001")
    monkeypatch.setattr(raster, "TASK_PIXELS", 500)
    parts = math.ceil(jobs.load_pixels(spark, root).count() / 500)
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    # Spark doesn't merge partitions whose number was asked for.
    assert parts > 8 and re.search(rf"block_col#\d+, {parts}\), REPARTITION_BY_NUM", plan)


def test_summary_round_trip(spark):
    root = data_root("sf0.01")
    written = jobs.build_summaries(jobs.scene_figures(jobs._pixels(spark, root)), jobs.load_scenes(spark, root))
    back = jobs.scene_summary_readback(spark, root)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, back.collect()))


def test_classes_add_up(spark):
    root = data_root("sf0.01")
    classes = jobs.ndvi_classes(spark, root).groupBy("scene_id").agg(F.sum("pixels").alias("n"))
    nonnull = (jobs.ndvi_per_pixel(spark, root).filter(F.col("ndvi").isNotNull())
               .groupBy("scene_id").agg(F.count("*").alias("n")))
    assert sorted(map(tuple, classes.collect())) == sorted(map(tuple, nonnull.collect()))


def test_ndvi_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    values = {}
    for r in jobs.ndvi_per_pixel(spark, root).filter("ndvi IS NOT NULL").collect():
        values.setdefault(r.scene_id, []).append(r.ndvi)
    out = jobs.ndvi_quantiles_approx(spark, root).collect()
    assert len(out) == 5 * len(values)
    for r in out:
        vs = sorted(values[r.scene_id])
        n = len(vs)
        lo = sum(1 for x in vs if x < r.ndvi)
        hi = sum(1 for x in vs if x <= r.ndvi)
        assert r.ndvi in vs and lo - 0.01 * n <= r.p * n <= hi + 0.01 * n


def test_scene_report_matches_its_parts(spark):
    root = data_root("odd")
    report = {r.scene_id: r for r in jobs.scene_analysis_report(spark, root).collect()}
    cover = {r.scene_id: r for r in jobs.vegetation_cover(spark, root).collect()}
    words = {r.scene_id: r for r in jobs.scene_interpretation(spark, root).collect()}
    assert set(report) == set(cover)
    for k, r in report.items():
        assert r.vegetated_pixels == cover[k].vegetated_pixels and r.total_pixels == cover[k].total_pixels
        if k in words:
            assert (r.mean_label, r.variability_label) == (words[k].mean_label, words[k].variability_label)


def test_pretty_printed_and_broken_summaries(spark, scratch_dir):
    import json
    import os

    from milpa.sources.summaries import read_scene_summaries

    # A made-up summary document, pretty-printed, and a truncated one.
    doc = {"scene_id": 7, "input": "scene_7.tif", "bands": 6, "width": 3, "height": 2, "crs": "EPSG:32618",
           "transform": [1.0, 0.05, 0.0, 2.0, 0.0, -0.05],
           "band_stats": {"band_1": {"min": 0.0, "max": 9.0, "mean": 4.5, "std": 1.0}},
           "ndvi": {"computed": True, "min": -0.1, "max": 0.9, "mean": 0.4, "std": 0.2, "veg_threshold": 0.3,
                    "vegetation_percent": 50.0}}
    os.makedirs(f"{scratch_dir}/docs/a")
    os.makedirs(f"{scratch_dir}/docs/b")
    with open(f"{scratch_dir}/docs/a/good.json", "w") as fh:
        fh.write(json.dumps(doc, indent=2))
    with open(f"{scratch_dir}/docs/b/bad.json", "w") as fh:
        fh.write(json.dumps(doc, indent=2)[:40])
    rows = read_scene_summaries(spark, f"{scratch_dir}/docs").cache().collect()
    good = [r for r in rows if r._corrupt_record is None]
    bad = [r for r in rows if r._corrupt_record is not None]
    assert len(good) == 1 and good[0].width == 3 and good[0].band_stats["band_1"].mean == 4.5
    assert len(bad) == 1


def test_ndvi_statistics_over_valid_pixels(spark):
    rows = [(1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 1, 1, 1, 10, 1, 90, 255)]
    nd = raster.with_ndvi(_px(spark, rows))
    assert raster.ndvi_stats(nd).first().min == 0.0
    assert raster.ndvi_stats(nd, valid_only=True).first().min == 0.8


def test_ranking_ties_share_a_rank(spark):
    cover = spark.createDataFrame([(3, 50.0), (1, 70.0), (2, 50.0), (4, 10.0)], "scene_id bigint, vegetation_percent double")
    stats = spark.createDataFrame([(i, 0.1 * i) for i in range(1, 5)], "scene_id bigint, mean double")
    scenes = spark.createDataFrame([(i, f"s{i}.tif", None) for i in range(1, 5)],
                                   "scene_id bigint, input string, captured_at timestamp")
    out = [(r.rank, r.scene_id) for r in raster.cover_ranking(cover, stats, scenes).collect()]
    assert out == [(1, 1), (2, 2), (2, 3), (4, 4)]


def test_very_large_scene_and_scene_without_ndvi(spark):
    side = 60_001
    rows = [(1, 0, 0, 1, 1, 5, 1, 15, 255), (1, side - 1, side - 1, 1, 1, 5, 1, 15, 255), (2, 0, 0, 1, 1, None, 1, 5, 255)]
    pixels = _px(spark, rows)
    found = {r.scene_id: r for r in raster.quality_report(pixels).collect()}
    assert found[1].missing_pixels == side * side - 2
    figures = {r.scene_id: r for r in jobs.scene_figures(pixels).collect()}
    assert (figures[1].width, figures[1].height, figures[2].computed) == (side, side, False)
    classes = raster.ndvi_classes(raster.with_ndvi(pixels)).collect()
    assert [(r.scene_id, r.ndvi_class) for r in classes] == [(s, c) for s in (1, 2) for c, _ in raster.NDVI_CLASSES]
    assert [r.pixels for r in classes] == [0, 0, 0, 2, 0, 0] + [0] * 6
    assert all(r.percent is None for r in classes[6:])


def test_analysis_report_types_and_figures(spark):
    root = data_root("sf0.01")
    report = jobs.scene_analysis_report(spark, root)
    assert dict(report.dtypes) == {
        "scene_id": "bigint", "width": "bigint", "height": "bigint", "total_pixels": "bigint", "ndvi_mean": "double",
        "ndvi_std": "double", "vegetated_pixels": "bigint", "vegetation_percent": "double", "mean_label": "string",
        "variability_label": "string"}
    cover = {r.scene_id: r.vegetated_pixels for r in jobs.vegetation_cover(spark, root).collect()}
    assert {r.scene_id: r.vegetated_pixels for r in report.collect()} == cover


def flood(cells):
    """Patches of a set of (row, col) by walking from neighbour to neighbour."""
    left, found = set(cells), []
    while left:
        edge = [min(left)]
        left.remove(edge[0])
        patch = []
        while edge:
            r, c = edge.pop()
            patch.append((r, c))
            for cell in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if cell in left:
                    left.remove(cell)
                    edge.append(cell)
        found.append(patch)
    return found


def test_vegetation_patches(spark):
    root = data_root("sf0.001")
    veg = jobs._veg(spark, root).filter("vegetated").collect()
    transform = {r.scene_id: r.transform for r in jobs.load_scenes(spark, root).collect()}
    ndvi = {(r.scene_id, r.px_row, r.px_col): r.ndvi for r in veg}
    expected = {}
    for scene in {r.scene_id for r in veg}:
        x0, dx, _, y0, _, dy = transform[scene]
        for patch in flood({(r.px_row, r.px_col) for r in veg if r.scene_id == scene}):
            n = len(patch)
            expected[(scene, *min(patch))] = (n, n * dx * -dy, sum(ndvi[scene, r, c] for r, c in patch) / n,
                                             x0 + (sum(c for _, c in patch) / n + 0.5) * dx, y0 + (sum(r for r, _ in patch) / n + 0.5) * dy)
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.vegetation_patches(spark, root).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k], rel=1e-9) for k in found)


def test_a_long_winding_patch_is_one(spark):
    # Made up: a spiral-like path that turns at every other row, and a pixel that only touches a corner.
    cells = [(r, c) for r in range(0, 40, 2) for c in range(30)] + [(r, 29 if r % 4 == 1 else 0) for r in range(1, 39, 2)]
    cells += [(39, 30)]
    veg = spark.createDataFrame([(1, r, c, 0.5, True) for r, c in cells], "scene_id bigint, px_row int, px_col int, ndvi double, vegetated boolean")
    scenes = spark.createDataFrame([(1, [0.0, 2.0, 0.0, 0.0, 0.0, -2.0])], "scene_id bigint, transform array<double>")
    found = jobs.patches.vegetation_patches(veg, scenes).collect()
    assert sorted(r.pixels for r in found) == [1, len(cells) - 1]


@pytest.mark.parametrize("density", [0.5, 0.98])
def test_patches_of_wide_runs(spark, density):
    """Runs of a few and of hundreds of columns, in two scenes that differ in nothing but their number."""
    rng = random.Random(7)
    cells = {(r, c) for r in range(12) for c in range(500) if rng.random() < density and (r % 4 or c % 170 == 0)}
    veg = spark.createDataFrame([(s, r, c, 0.5, True) for s in (1, 2) for r, c in cells],
                                "scene_id bigint, px_row int, px_col int, ndvi double, vegetated boolean")
    scenes = spark.createDataFrame([(s, [0.0, 2.0, 0.0, 0.0, 0.0, -2.0]) for s in (1, 2)], "scene_id bigint, transform array<double>")
    found = jobs.patches.vegetation_patches(veg, scenes).collect()
    expected = sorted((s, *min(patch), len(patch)) for s in (1, 2) for patch in flood(set(cells)))
    assert sorted((r.scene_id, r.first_row, r.first_col, r.pixels) for r in found) == expected
