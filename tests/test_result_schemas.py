"""The columns and types of results, which reports and dashboards downstream rely on."""

import pytest

from milpa.plans import crops, scenes, transactions
from tests.conftest import data_root

SCHEMAS = {
    transactions.amount_describe: (
        "n bigint, mean double, std double, min double, q1 double, median double, q3 double, max double"),
    transactions.amount_histogram: (
        "bin int, bin_low double, bin_high double, count bigint"),
    transactions.amount_outliers: (
        "txn_id bigint, ts timestamp, user_id string, amount double, region string"),
    transactions.amount_quantiles_approx: (
        "region string, p double, amount double"),
    transactions.burst_detection: (
        "window_start timestamp, window_end timestamp, user_id string, num_transacciones bigint, "
        "total_amount double"),
    transactions.distinct_users_by_region_approx: (
        "region string, users_approx bigint"),
    transactions.global_kpis: (
        "total_transacciones bigint, total_revenue double, avg_transaction double, "
        "min_transaction double, max_transaction double, periodo_inicio timestamp, periodo_fin timestamp"),
    transactions.high_value_filter: (
        "txn_id bigint, ts timestamp, user_id string, product_id string, amount double, region string"),
    transactions.landing_delay_summary: (
        "event_date date, sales bigint, late_sales bigint, skewed_sales bigint, max_lag_seconds double"),
    transactions.latest_transactions_preview: (
        "txn_id bigint, ts timestamp, user_id string, product_id string, amount double, region string"),
    transactions.processing_time_lag: (
        "txn_id bigint, ts timestamp, ingest_ts timestamp, lag_seconds double"),
    transactions.product_region_pivot: (
        "product_id string, Norte double, Sur double, Este double, Oeste double, Centro double"),
    transactions.recent_kpis: (
        "total_transacciones bigint, total_revenue double, avg_transaction double, "
        "min_transaction double, max_transaction double, periodo_inicio timestamp, periodo_fin timestamp"),
    transactions.region_peak_windows: (
        "region string, window_start timestamp, window_end timestamp, num_transacciones bigint, "
        "total_ventas double"),
    transactions.related_products: (
        "product_id string, posicion int, relacionado string, compradores_comunes bigint, "
        "similitud double"),
    transactions.sales_by_region: (
        "region string, num_transacciones bigint, total_ventas double, promedio_venta double, "
        "min_venta double, max_venta double"),
    transactions.sales_per_second: (
        "event_time string, region string, num_transacciones bigint, total_ventas double, "
        "promedio_venta double"),
    transactions.session_windows: (
        "user_id string, session_start timestamp, session_end timestamp, num_transacciones bigint, "
        "total_amount double"),
    transactions.sliding_window_sales: (
        "window_start timestamp, window_end timestamp, region string, num_transacciones bigint, "
        "total_ventas double, promedio_venta double"),
    transactions.sql_over_view: (
        "dia date, region string, num_transacciones bigint, total_ventas double"),
    transactions.suspicious_users: (
        "user_id string, num_transacciones bigint, total_amount double, promedio_amount double, "
        "primera_transaccion timestamp, ultima_transaccion timestamp"),
    transactions.top_products: (
        "product_id string, ventas bigint, revenue double, precio_promedio double"),
    transactions.top_transactions: (
        "txn_id bigint, event_time string, user_id string, product_id string, amount double, "
        "region string"),
    transactions.top_users_by_activity: (
        "user_id string, num_transacciones bigint, total_amount double"),
    transactions.top_users_by_spend: (
        "user_id string, total_amount double, num_transacciones bigint"),
    transactions.transactions_scan: (
        "txn_id bigint, ts timestamp, user_id string, product_id string, amount double, region string"),
    transactions.tumbling_window_sales: (
        "window_start timestamp, window_end timestamp, region string, num_transacciones bigint, "
        "total_ventas double, promedio_venta double"),
    transactions.user_activity_profile: (
        "user_id string, num_transacciones bigint, total_amount double, first_ts timestamp, "
        "last_ts timestamp, sessions bigint, max_in_30s bigint"),
    crops.best_scenario: (
        "fertilizacion double, horas_sol double, tch_pred double, costo double, beneficio double, "
        "feasible bigint"),
    crops.farm_season_yield: (
        "farm_id bigint, season string, plots bigint, harvested bigint, mean_tch double, min_tch double, "
        "max_tch double"),
    crops.feasible_scenarios: (
        "fertilizacion double, horas_sol double, tch_pred double, costo double, beneficio double"),
    crops.feature_baseline: (
        "variable string, median double, min double, max double"),
    crops.feature_histograms: (
        "variable string, bin int, bin_low double, bin_high double, count bigint"),
    crops.linear_coefficients: (
        "variable string, value double, r2_train double"),
    crops.linear_predict: (
        "plot_id bigint, season string, tch_pred double"),
    crops.plot_profile: (
        "variable string, n bigint, mean double, std double, min double, q1 double, median double, "
        "q3 double, max double"),
    crops.regression_metrics: (
        "n_train bigint, n_test bigint, r2 double, mae double"),
    crops.scenario_grid: (
        "fertilizacion double, horas_sol double, lluvia_mm double"),
    crops.top_scenarios: (
        "fertilizacion double, horas_sol double, tch_pred double, costo double, beneficio double"),
    crops.train_test_split: (
        "plot_id bigint, is_test boolean"),
    scenes.band_statistics: (
        "scene_id bigint, band string, min double, max double, mean double, std double"),
    scenes.band_statistics_valid_only: (
        "scene_id bigint, band string, min double, max double, mean double, std double"),
    scenes.ndvi_classes: (
        "scene_id bigint, ndvi_class string, pixels bigint, percent double"),
    scenes.ndvi_overview_grid: (
        "scene_id bigint, block_row int, block_col int, pixels bigint, ndvi_mean double, "
        "vegetated bigint"),
    scenes.ndvi_per_pixel: (
        "scene_id bigint, px_row int, px_col int, ndvi double"),
    scenes.ndvi_quantiles_approx: (
        "scene_id bigint, p double, ndvi double"),
    scenes.ndvi_statistics: (
        "scene_id bigint, computed boolean, min double, max double, mean double, std double"),
    scenes.pixel_quality_check: (
        "scene_id bigint, rows bigint, distinct_pixels bigint, repeated_rows bigint, "
        "missing_pixels bigint, null_band_pixels bigint, saturated_nir bigint, nodata_pixels bigint"),
    scenes.rgb_composite: (
        "scene_id bigint, px_row int, px_col int, r int, g int, b int"),
    scenes.scene_cover_ranking: (
        "rank int, scene_id bigint, input string, captured_at timestamp, vegetation_percent double, "
        "ndvi_mean double"),
    scenes.scene_interpretation: (
        "scene_id bigint, ndvi_mean double, ndvi_std double, vegetation_percent double, "
        "mean_label string, variability_label string"),
    scenes.scene_metadata: (
        "scene_id bigint, input string, width bigint, height bigint, total_pixels bigint, bands int, "
        "crs string, resolution_m double"),
    scenes.vegetation_cover: (
        "scene_id bigint, vegetated_pixels bigint, total_pixels bigint, vegetation_percent double, "
        "veg_threshold double"),
    scenes.vegetation_cover_valid_only: (
        "scene_id bigint, vegetated_pixels bigint, valid_pixels bigint, vegetation_percent double"),
    scenes.vegetation_mask: (
        "scene_id bigint, px_row int, px_col int, vegetated boolean"),
}


@pytest.mark.parametrize("job", SCHEMAS, ids=lambda job: job.__name__)
def test_columns_and_types(spark, job):
    found = job(spark, data_root("sf0.001"))
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == SCHEMAS[job]
