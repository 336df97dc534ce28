"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from shelfline.jobs.stock_feed import monthly_loads
from shelfline.keys import SKU
from shelfline.plans import tracking
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import snapshot
from shelfline.queries.arguments import RUN_DATE, load_run_inputs, source
from shelfline.queries.directory import discover_queries
from shelfline.sources.folders import materialise
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.tables import SourceTables
from tests.support import (
    CALENDAR,
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    collect_shuffle_stats,
)

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins to mimic large tables, and avoid truncating plan strings."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with settings(spark, no_broadcast_conf | full_plan_conf):
        yield


def get_query_plan(spark, name):
    return get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


def get_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "availability_snapshot",
        "reorder_signals",
        "signal_to_request",
        "availability_rollup",
        "shop_daily_availability",
        "supplier_scorecard",
        "purchase_records_audit",
        "feed_readiness_check",
        "sku_abc_classes",
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(spark, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow",
        get_query_plan(spark, name),
    )


def test_demand_scan_prunes_columns_and_pushes_down_filters(spark):
    plan = get_query_plan(spark, "trimmed_demand")
    (scan,) = get_table_scans(plan, "daily_stock")
    assert (
        "GreaterThanOrEqual(grass_date,2024-02-19)" in scan
        and "In(contract_type" in scan
    )
    assert "be_stock" not in scan and "loaded_at" not in scan
    assert plan.count("Exchange") == 1


def test_advice_scans_three_sourcing_dates_and_prunes_item_name(spark):
    (scan,) = get_table_scans(get_query_plan(spark, "reorder_advice"), "sourcing_daily")
    assert "In(grass_date, [2024-04-22,2024-05-06,2024-05-19])" in scan
    assert "item_name" not in scan


def test_purchase_chain_has_seven_shuffles_excluding_sampling(spark):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*\n.*", get_query_plan(spark, "purchase_chain")
    )
    assert (
        len([shuffle for shuffle in shuffles if "approx_count_distinct" not in shuffle])
        == 7
    )


def test_snapshot_scans_warehouse_table_once(spark):
    assert (
        len(
            get_table_scans(
                get_query_plan(spark, "availability_snapshot"), "warehouse_daily"
            )
        )
        == 1
    )


def test_tracker_shuffles_stock_history_once(spark):
    inputs = load_run_inputs(spark, data_dir("sf0.001"), RUN_DATE).with_shared_chain()
    tracker_df = tracking.build_sku_tracker(
        inputs, tracking.build_past_decisions(inputs, described=True)
    )
    assert tracker_df.collect()
    plan = get_physical_plan(tracker_df).partition("\n+- == Initial Plan ==")[0]
    assert (
        len(
            [
                scan
                for scan in get_table_scans(plan, "daily_stock")
                if "real_sales" in scan
            ]
        )
        == 1
    )


def test_monthly_load_pushes_down_range_filter(spark):
    load_df = monthly_loads(source(spark, data_dir("sf0.001"), "daily_stock"))[1]
    (scan,) = get_table_scans(get_physical_plan(load_df), "daily_stock")
    assert "GreaterThanOrEqual(loaded_at," in scan and "LessThan(loaded_at," in scan


def test_panel_rows_are_never_shuffled(spark):
    plan_above_explode, explode_node, _ = get_query_plan(
        spark, "reorder_signals"
    ).partition("Generate inline(positions")
    assert explode_node and "Exchange" not in plan_above_explode


def test_history_shuffle_size_scales_with_fraction_of_tracked_skus(spark):
    inputs = load_run_inputs(spark, data_dir("sf0.01"), RUN_DATE).with_shared_chain()
    full_panel_df = materialise(tracking.panel(inputs), "test")

    def count_history_shuffle_records(panel_df):
        (shuffle,) = [
            shuffle
            for shuffle in collect_shuffle_stats(panel_df)
            if "/daily_stock.parquet" in shuffle.steps
        ]
        return shuffle.records

    total_records = count_history_shuffle_records(tracking.panel(inputs))
    for num_buckets in (2, 20):
        skus_df = full_panel_df.select(*SKU).where(
            f"pmod(hash(sku_id), {num_buckets}) = 0"
        )
        filtered_panel_df = tracking.panel(inputs, skus=skus_df)
        assert (
            count_history_shuffle_records(filtered_panel_df)
            < 1.5 * total_records / num_buckets
        )
        assert collect_sorted_rows(
            filtered_panel_df, *full_panel_df.columns
        ) == collect_sorted_rows(
            full_panel_df.join(skus_df, SKU, "left_semi"), *full_panel_df.columns
        )


def test_top_stockouts_applies_group_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_query_plan(spark, "merchandiser_top_stockouts"),
    )


def test_snapshot_prunes_partitions_and_shuffles_stock_history_once(spark, tmp_path):
    sample_tables = SourceTables.from_folder(spark, data_dir("sf0.001"))
    for name in SOURCE_SCHEMAS:
        df = sample_tables.raw(name)
        df.write.partitionBy(*{"grass_region"} & set(df.columns)).parquet(
            str(tmp_path / f"{name}.parquet")
        )
    snapshot_df = snapshot(
        RunInputs.from_tables(
            SourceTables.from_folder(spark, str(tmp_path)), CALENDAR, ["ID", "TH"]
        )
    )
    assert snapshot_df.collect()
    plan = get_physical_plan(snapshot_df).partition("\n+- == Initial Plan ==")[0]
    history_scans = [
        scan for scan in get_table_scans(plan, "daily_stock") if "real_sales" in scan
    ]
    assert len(history_scans) == 1
    assert re.search(r"PartitionFilters: \[[^\]]*IN \(ID,TH\)", history_scans[0])
