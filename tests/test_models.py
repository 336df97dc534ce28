"""Tests for the models: holdout accuracy, absence of data leakage, and behaviour on sparse data."""

import math
import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfline.functions.dates import midnight_epoch
from shelfline.models.regression import fit_lad_regression
from shelfline.queries import models
from shelfline.queries.crosscheck import crosscheck_sql
from tests.support import (
    days_before_yesterday,
    assert_same_rows,
    data_dir,
    make_order,
    out,
    request,
    collect_sorted_rows,
    run_reference_sql,
    stock,
    warehouse,
)

CUTOFF_DATE = date(2024, 5, 12)
SPLIT_DATE = date(2024, 4, 1)
STOCK_SQL = f"({crosscheck_sql('stock_rows')})"


def read_source_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def mean_absolute_error(pdf, predicted_col, actual_col):
    labelled_pdf = pdf.dropna(subset=[actual_col])
    return (labelled_pdf[predicted_col] - labelled_pdf[actual_col]).abs().mean()


@pytest.fixture
def other_future(tables, awkward_dir):
    """Copy the edge-case stock feed with altered values after the cutoff date, for leakage checks."""
    rows = read_source_rows(awkward_dir, "daily_stock")
    overrides = dict(sales=500.0, real_sales="500", be_stock=1.0)
    return tables(
        daily_stock=[
            row | overrides if row["grass_date"] > CUTOFF_DATE else row for row in rows
        ]
    )


def test_demand_forecast_beats_mean_baseline(spark):
    forecast_pdf = models.demand_forecast_model(spark, data_dir("sf0.01")).toPandas()
    model_mae, baseline_mae = (
        mean_absolute_error(forecast_pdf, column, "actual_units")
        for column in ("predicted_units", "baseline_units")
    )
    assert model_mae < baseline_mae


def test_demand_forecast_covers_all_recent_skus_without_leakage(
    spark, awkward_dir, other_future
):
    forecast_df = models.demand_forecast_model(spark, awkward_dir)
    sql = f"""
        WITH seen AS (SELECT * FROM {STOCK_SQL} WHERE NOT is_out AND sales IS NOT NULL)
        SELECT country, sku_id, grass_date, baseline, sales
        FROM (
            SELECT country, sku_id, avg(sales) AS baseline, DATE '{CUTOFF_DATE}' + unnest(range(1, 8))::INT AS grass_date
            FROM seen WHERE DATE '{CUTOFF_DATE}' - seen.grass_date BETWEEN 0 AND 29 GROUP BY country, sku_id
        ) LEFT JOIN seen USING (country, sku_id, grass_date)"""
    assert_same_rows(
        collect_sorted_rows(forecast_df.drop("predicted_units")),
        run_reference_sql(awkward_dir, sql)[1],
    )
    predictions = collect_sorted_rows(forecast_df.drop("actual_units"))
    assert all(0 <= row[3] < math.inf for row in predictions)
    assert_same_rows(
        collect_sorted_rows(
            models.demand_forecast_model(spark, other_future).drop("actual_units")
        ),
        predictions,
    )


def test_lad_regression_is_robust_to_outliers(spark):
    train_df = spark.range(5000).selectExpr(
        "id % 50 AS a", "id % 7 AS b", "2 * a + IF(id % 11 = 0, 900, 0) AS label"
    )
    assert fit_lad_regression(train_df, "label", {"a": 1.0, "b": 1.0}) == pytest.approx(
        {"a": 2, "b": 0}, abs=0.02
    )


def test_stockout_risk_meets_auc_and_calibration_thresholds(spark):
    risks_pdf = models.stockout_risk_model(spark, data_dir("sf0.01")).toPandas()
    positives = risks_pdf.ran_out.sum()
    negatives = (~risks_pdf.ran_out).sum()
    roc_auc = (
        risks_pdf.risk.rank()[risks_pdf.ran_out].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.75
    assert risks_pdf.risk.mean() == pytest.approx(risks_pdf.ran_out.mean(), abs=0.1)


def test_stockout_risk_covers_all_in_stock_skus_without_leakage(
    spark, awkward_dir, other_future
):
    risks_df = models.stockout_risk_model(spark, awkward_dir)
    sql = f"""
        SELECT country, sku_id, bool_or(is_out AND grass_date - DATE '{CUTOFF_DATE}' BETWEEN 1 AND 7)
        FROM {STOCK_SQL} GROUP BY ALL HAVING bool_or(grass_date = DATE '{CUTOFF_DATE}' AND NOT is_out)"""
    assert_same_rows(
        collect_sorted_rows(risks_df.drop("risk")),
        run_reference_sql(awkward_dir, sql)[1],
    )
    predictions = collect_sorted_rows(risks_df.drop("ran_out"))
    assert all(0 <= risk <= 1 for *_, risk in predictions)
    assert_same_rows(
        collect_sorted_rows(
            models.stockout_risk_model(spark, other_future).drop("ran_out")
        ),
        predictions,
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [stock(days_before_yesterday(14))],
        [
            stock(days_before_yesterday(21)),
            stock(days_before_yesterday(14)),
            out(days_before_yesterday(10)),
        ],
    ],
    ids=["nothing", "one outcome", "one example of each"],
)
def test_stock_models_predict_with_minimal_history(spark, tables, history):
    folder = tables(
        daily_stock=[*history, stock(CUTOFF_DATE, be_stock=None, l30d_forecast=None)]
    )
    ((risk,),) = collect_sorted_rows(models.stockout_risk_model(spark, folder), "risk")
    assert 0 <= risk <= 1
    assert_same_rows(
        collect_sorted_rows(
            models.demand_forecast_model(spark, folder), "predicted_units"
        ),
        [(1.0,)] * 7,
    )


@pytest.mark.parametrize(
    "query, prediction",
    [
        (models.demand_forecast_model, "predicted_units"),
        (models.stockout_risk_model, "risk"),
    ],
)
def test_oldest_week_of_history_affects_predictions(spark, tables, query, prediction):
    def fit_predict(**oldest_week_overrides):
        rng, rows = random.Random(5), []
        for sku in ("1_0", "2_0", "3_0"):
            for days_back in range(7, 217):
                fields = dict(
                    sku_id=sku,
                    be_stock=float(rng.randint(1, 40)),
                    sales=float(rng.randint(0, 9)),
                )
                row = (
                    out(days_before_yesterday(days_back), sku_id=sku)
                    if days_back % 17 == 1
                    else stock(days_before_yesterday(days_back), **fields)
                )
                rows.append(row | oldest_week_overrides if days_back >= 210 else row)
        return [
            row[-1]
            for row in collect_sorted_rows(
                query(spark, tables(daily_stock=rows)), "sku_id", prediction
            )
        ]

    assert fit_predict() != pytest.approx(
        fit_predict(sales=60.0, be_stock=900.0), abs=1e-4
    )


def test_lead_time_model_beats_mean_baseline(spark):
    lead_times_pdf = models.lead_time_model(spark, data_dir("sf0.01")).toPandas()
    assert mean_absolute_error(
        lead_times_pdf, "predicted_days", "actual_days"
    ) <= 0.9 * mean_absolute_error(lead_times_pdf, "baseline_days", "actual_days")


def test_lead_time_model_covers_all_new_order_lines_without_leakage(
    spark, tables, awkward_dir
):
    lead_times_df = models.lead_time_model(spark, awkward_dir)
    sql = f"""
        WITH lines AS ({crosscheck_sql("order_line_outcomes")})
        SELECT order_id, sku_id, (SELECT avg(lead_days) FROM lines WHERE first_receipt_date < DATE '{SPLIT_DATE}'), lead_days
        FROM lines WHERE po_date >= DATE '{SPLIT_DATE}'"""
    assert_same_rows(
        collect_sorted_rows(lead_times_df.drop("predicted_days")),
        run_reference_sql(awkward_dir, sql)[1],
    )
    predictions = collect_sorted_rows(lead_times_df.drop("actual_days"))
    assert all(0 <= row[2] < math.inf for row in predictions)

    unchanged_tables = {
        name: read_source_rows(awkward_dir, name)
        for name in ("purchase_requests", "purchase_orders", "sourcing_daily")
    }
    receipts = read_source_rows(awkward_dir, "receipt_lines")
    pre_split_receipts = [
        row
        for row in receipts
        if (row["inbound_time"] or 0) < midnight_epoch(SPLIT_DATE)
    ]
    pre_split_lead_times_df = models.lead_time_model(
        spark, tables(receipt_lines=pre_split_receipts, **unchanged_tables)
    )
    assert_same_rows(
        collect_sorted_rows(pre_split_lead_times_df.drop("actual_days")), predictions
    )


def test_lead_times_are_null_without_receipts(spark, tables):
    folder = tables(
        purchase_requests=[request(1, days_before_yesterday(3))],
        purchase_orders=[make_order(1, days_before_yesterday(2))],
    )
    assert collect_sorted_rows(models.lead_time_model(spark, folder)) == [
        ("PO1", "1_0", None, None, None)
    ]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_clusters_have_lower_inertia_than_single_cluster(spark, awkward_dir, source):
    folder = awkward_dir if source == "awkward" else data_dir("sf0.01")
    sql = f"""
        SELECT country, sku_id, list(mean ORDER BY day)
        FROM (
            SELECT country, sku_id, isodow(grass_date) AS day, avg(sales) AS mean, sum(sales) AS units
            FROM {STOCK_SQL} WHERE sales >= 0 AND NOT is_out GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) = 7 AND sum(units) >= 100 ORDER BY ALL"""
    expected = run_reference_sql(folder, sql)[1]
    actual = collect_sorted_rows(models.demand_pattern_clusters(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    profiles, labels, distances = (
        np.array([row[index] for row in actual]) for index in (2, 3, 4)
    )
    weekday_means = np.array([row[2] for row in expected])
    assert profiles == pytest.approx(
        weekday_means / weekday_means.sum(axis=1, keepdims=True)
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert set(labels) <= {0, 1, 2, 3}
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_identical_profiles_share_a_cluster(spark, tables):
    folder = tables(
        daily_stock=[
            stock(days_before_yesterday(days_back), 20.0, sku_id=sku)
            for sku in "ab"
            for days_back in range(7)
        ]
    )
    assert (
        collect_sorted_rows(
            models.demand_pattern_clusters(spark, folder), "cluster_id", "distance"
        )
        == [(0, 0.0)] * 2
    )
    assert models.demand_pattern_clusters(spark, tables()).isEmpty()


def test_flags_injected_anomalies_but_not_campaigns_or_deliveries(spark, tables):
    rng = random.Random(4)
    campaign_days_back = 30
    delivery_days_back = 25
    injected_anomalies = {
        ("0_0", days_before_yesterday(10)): "sales_spike",
        ("1_0", days_before_yesterday(11)): "sales_slump",
        ("2_0", days_before_yesterday(12)): "unexplained_stock_loss",
        ("3_0", days_before_yesterday(13)): "stock_not_offered",
        ("4_0", days_before_yesterday(14)): "offered_without_stock",
    }
    stock_rows, warehouse_rows = [], []
    for sku in (f"{number}_0" for number in range(40)):
        on_hand = 2000.0
        for days_back in range(60, -1, -1):
            anomaly = injected_anomalies.get((sku, days_before_yesterday(days_back)))
            normal_sales = rng.randint(22, 28) * (
                4 if days_back == campaign_days_back else 1
            )
            sales = {"sales_spike": 120, "sales_slump": 0}.get(anomaly, normal_sales)
            on_hand += (
                900 * (days_back == delivery_days_back)
                - sales
                - 400 * (anomaly == "unexplained_stock_loss")
            )
            offered_stock = {
                "stock_not_offered": 0.0,
                "offered_without_stock": 5000.0,
            }.get(anomaly, on_hand)
            stock_rows += [
                stock(
                    days_before_yesterday(days_back),
                    float(sales),
                    sku_id=sku,
                    be_stock=offered_stock,
                )
            ] * rng.choice([1, 2])
            warehouse_rows.append(
                warehouse(days_before_yesterday(days_back), on_hand, sku_id=sku)
            )
    stock_rows += [
        stock(days_before_yesterday(1), None, sku_id="unknown", be_stock=None),
        out(days_before_yesterday(0), sku_id="unknown"),
    ]
    stock_rows += [
        stock(
            days_before_yesterday(days_back),
            None,
            sku_id="seldom_in_step",
            be_stock=0.0 if days_back else 90.0,
        )
        for days_back in range(9)
    ]
    warehouse_rows += [
        warehouse(days_before_yesterday(days_back), 90.0, sku_id="seldom_in_step")
        for days_back in range(9)
    ]
    anomalies_df = models.unusual_stock_patterns(
        spark, tables(daily_stock=stock_rows, warehouse_daily=warehouse_rows)
    )
    assert collect_sorted_rows(anomalies_df, "sku_id", "grass_date", "pattern") == [
        (*key, pattern) for key, pattern in injected_anomalies.items()
    ]


def test_flags_small_loss_from_large_stock_and_merges_multi_day_anomaly_into_one_episode(
    spark, tables
):
    stock_rows, warehouse_rows = [], []
    for days_back in range(60):
        on_hand = 20_000.0 + 5 * days_back - 500 * (days_back <= 20)
        stock_rows.append(
            stock(days_before_yesterday(days_back), 5.0, be_stock=on_hand)
        )
        warehouse_rows.append(warehouse(days_before_yesterday(days_back), on_hand))
        offered_stock = (
            None
            if days_back == 33
            else 0.0 if 30 <= days_back < 40 or days_back == 5 else 300.0
        )
        stock_rows.append(
            stock(
                days_before_yesterday(days_back),
                0.0,
                sku_id="2_0",
                be_stock=offered_stock,
            )
        )
        warehouse_rows.append(
            warehouse(days_before_yesterday(days_back), 300.0, sku_id="2_0")
        )
    anomalies_df = models.unusual_stock_patterns(
        spark, tables(daily_stock=stock_rows, warehouse_daily=warehouse_rows)
    )
    assert collect_sorted_rows(
        anomalies_df,
        "sku_id",
        "grass_date",
        "last_date",
        "flagged_days",
        "pattern",
        "observed",
        "expected",
    ) == [
        (
            "1_0",
            days_before_yesterday(20),
            days_before_yesterday(20),
            1,
            "unexplained_stock_loss",
            19_600.0,
            20_100.0,
        ),
        (
            "2_0",
            days_before_yesterday(39),
            days_before_yesterday(30),
            9,
            "stock_not_offered",
            0.0,
            300.0,
        ),
        (
            "2_0",
            days_before_yesterday(5),
            days_before_yesterday(5),
            1,
            "stock_not_offered",
            0.0,
            300.0,
        ),
    ]
