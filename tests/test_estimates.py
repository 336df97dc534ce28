"""Check that approximate queries match exact results within their documented error bounds."""

import pytest

from shelfline.analytics import sketches
from shelfline.queries import estimates
from shelfline.queries.crosscheck import crosscheck_sql
from tests.support import data_dir, collect_sorted_rows, run_reference_sql

STOCK_SQL = f"({crosscheck_sql('stock_rows')})"
CHAIN_SQL = f"({crosscheck_sql('prepared_chain')})"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def assert_percentiles(result, values_by_key, quantiles):
    assert {row[:-4] for row in result} == values_by_key.keys()
    for *key, count, low, middle, high in result:
        values = values_by_key[tuple(key)]
        assert count == len(values) and low <= middle <= high
        for estimate, quantile in zip((low, middle, high), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )


def test_approx_lead_time_percentiles(spark, folder):
    sql = f"""
        SELECT area, stage, list(days)
        FROM (
            SELECT unnest([country, 'ALL']) AS area, po_date - pr_date AS pr_to_po,
                inbound_date - po_date AS po_to_inbound, inbound_date - pr_date AS pr_to_inbound
            FROM {CHAIN_SQL}
        ) UNPIVOT (days FOR stage IN (pr_to_po, po_to_inbound, pr_to_inbound))
        WHERE days >= 0 GROUP BY ALL"""
    values_by_key = {row[:-1]: row[-1] for row in run_reference_sql(folder, sql)[1]}
    assert_percentiles(
        collect_sorted_rows(estimates.approx_lead_time_percentiles(spark, folder)),
        values_by_key,
        (0.5, 0.9, 0.99),
    )


def test_approx_coverage_percentiles(spark, folder):
    sql = f"""
        SELECT country, category, date_trunc('week', grass_date)::DATE, list(be_stock / l30d_forecast)
        FROM {STOCK_SQL} WHERE be_stock >= 0 AND l30d_forecast > 0 GROUP BY ALL"""
    values_by_key = {row[:-1]: row[-1] for row in run_reference_sql(folder, sql)[1]}
    assert_percentiles(
        collect_sorted_rows(estimates.approx_coverage_percentiles(spark, folder)),
        values_by_key,
        (0.1, 0.5, 0.9),
    )


def test_approx_distinct_stockout_skus(spark, folder):
    sql = f"""
        SELECT country, day, count(*) FILTER (is_out), count(DISTINCT sku_id), count(DISTINCT sku_id) FILTER (is_out)
        FROM (SELECT DISTINCT country, grass_date AS day FROM {STOCK_SQL}) JOIN {STOCK_SQL} USING (country)
        WHERE grass_date BETWEEN day - 27 AND day GROUP BY ALL ORDER BY ALL"""
    estimated_rows = collect_sorted_rows(
        estimates.approx_distinct_stockout_skus(spark, folder)
    )
    for estimated, exact in zip(
        estimated_rows, run_reference_sql(folder, sql)[1], strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05)


def test_approx_heavy_stockout_shops(spark, folder):
    sql = f"""
        SELECT country, shopid, count(*), sum(count(*)) OVER (PARTITION BY country)
        FROM {STOCK_SQL} WHERE is_out AND shopid IS NOT NULL GROUP BY country, shopid"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_heavy_stockout_shops(spark, folder)
        )
    }
    for country, shop_id, stockout_days, country_total in run_reference_sql(
        folder, sql
    )[1]:
        if (country, shop_id) in heavy_hitters:
            assert stockout_days >= 0.008 * country_total
            assert heavy_hitters[country, shop_id] == (
                pytest.approx(stockout_days, abs=0.002 * country_total),
                country_total,
            )
        else:
            assert stockout_days < 0.01 * country_total


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_count = 400_000
    stock_df = spark.range(row_count).selectExpr(
        "'ID' AS country",
        "CAST(id AS string) AS sku_id",
        "DATE '2024-05-19' AS grass_date",
        "'x' AS real_sales",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 140 = 1 THEN -2 ELSE id END AS shopid",
    )
    one_percent = pytest.approx(row_count / 100, abs=0.002 * row_count)
    assert collect_sorted_rows(sketches.heavy_stockout_shops(stock_df)) == [
        ("ID", -1, one_percent, row_count)
    ]
    distinct_counts_df = sketches.trailing_distinct_skus(
        sketches.daily_sku_sketches(stock_df)
    )
    assert collect_sorted_rows(distinct_counts_df, "out_days", "out_skus") == [
        (row_count, pytest.approx(row_count, rel=0.05))
    ]
