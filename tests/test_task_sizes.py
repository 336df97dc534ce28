"""Tests for task size, shuffle volume and write behavior when the daily feeds are large."""

import csv
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfline.jobs import stock_feed, stored_panel
from shelfline.jobs.daily import run_country_reports
from shelfline.jobs.exports import column_profile
from shelfline.keys import SKU
from shelfline.models import anomalies
from shelfline.operators.reorder import LEAD_TIME_COLUMNS
from shelfline.operators.sourcing import deduplicate_sourcing, collect_sourcing_by_day
from shelfline.plans import tracking
from shelfline.queries.arguments import RUN_DATE, load_run_inputs, source
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.directory import discover_queries
from shelfline.session import overridden
from shelfline.sources.bucketed import BucketedFeed
from shelfline.sources.catalog import CatalogTable
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.splits import (
    SPLIT_SETTING,
    read_in_small_splits,
    scale_shuffles_to_input,
)
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import SourceTables
from shelfline.streaming.ingest import ShopAvailability, StockIngest
from shelfline.streaming.job import read_source_stream
from shelfline.streaming.matching import StockSyncAlerts
from shelfline.streaming.sku_state import StockoutAlerts
from tests.support import (
    CALENDAR,
    days_before_yesterday,
    assert_matches_sql,
    jobs_started,
    get_max_stage_tasks,
    out,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    collect_shuffle_stats,
    sourcing,
    stock,
    warehouse,
    write_table,
)

QUERIES = discover_queries()
DAYS, SKUS = 30, 5


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write the source tables, with one stock file per day, and return their directory."""
    source_dir = tmp_path_factory.mktemp("feeds")
    skus = [f"{item_id}_0" for item_id in range(SKUS)]
    for offset in range(DAYS):
        rows = [
            (out if (offset + i) % 7 < 2 else stock)(
                days_before_yesterday(offset), sku_id=sku
            )
            for i, sku in enumerate(skus)
        ]
        write_table(
            source_dir / f"daily_stock.parquet/{offset}.parquet",
            "daily_stock",
            rows + rows[:1],
        )
    rows_by_table = {
        "warehouse_daily": [
            warehouse(days_before_yesterday(offset), 10.0, sku_id=sku)
            for sku in skus
            for offset in range(DAYS)
        ],
        "sourcing_daily": [
            sourcing(days_before_yesterday(offset), sku_id=sku)
            for sku in skus
            for offset in range(DAYS)
        ],
    }
    for name in SOURCE_SCHEMAS.keys() - {"daily_stock"}:
        write_table(source_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(source_dir)


@pytest.fixture
def a_file_per_split(spark, feeds):
    max_file_bytes = max(
        path.stat().st_size for path in Path(feeds, "daily_stock.parquet").iterdir()
    )
    with overridden(spark, {SPLIT_SETTING: str(max_file_bytes)}):
        yield


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on `target.name` and returns a list recording each call's positional arguments."""

    def spy_on(target, name):
        recorded_args = []
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            recorded_args.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return recorded_args

    return spy_on


def count_shuffled_records(df):
    return (
        sum(shuffle.records for shuffle in collect_shuffle_stats(df))
        if "Exchange" in get_physical_plan(df)
        else 0
    )


def test_small_splits_do_not_affect_other_reads(spark, feeds, a_file_per_split):
    def read_stock(session):
        return session.read.parquet(f"{feeds}/daily_stock.parquet")

    stock_df = read_in_small_splits(spark, read_stock)
    assert stock_df.sparkSession is spark and collect_sorted_rows(
        stock_df
    ) == collect_sorted_rows(read_stock(spark))
    assert (
        read_stock(spark).rdd.getNumPartitions()
        < stock_df.rdd.getNumPartitions()
        == DAYS
    )


def test_sync_alerts_shuffle_only_warehouse_rows_that_may_match(
    spark, tables, output, calls
):
    warehouse_rows = [
        warehouse(days_before_yesterday(1), 5.0, sku_id=f"{item_id}_0")
        for item_id in range(2000)
    ]
    source_dir = tables(
        daily_stock=[out(days_before_yesterday(1))], warehouse_daily=warehouse_rows * 2
    )
    job = StockSyncAlerts(output)
    append_calls = calls(PartitionedTable, "append")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.process(
            job.prepare(*(source(spark, source_dir, feed) for feed in job.feeds)), 0
        )
        assert sum(count_shuffled_records(df) for _, df in append_calls) < 20
    assert collect_sorted_rows(job.result(), "sku_id", "stock_on_hand") == [
        ("1_0", 5.0)
    ]


def test_replay_batches_push_range_filters_down_to_scan(spark, feeds, calls):
    write_calls = calls(DataFrameWriter, "parquet")
    assert_matches_sql(
        QUERIES["stream_stock_cover"](spark, feeds),
        feeds,
        crosscheck_sql("stream_stock_cover"),
    )
    assert len(write_calls) == 3
    assert all(
        "PushedFilters: [IsNotNull(loaded_at), " in get_physical_plan(writer._df)
        for writer, _ in write_calls
    )


def test_micro_batch_is_read_in_small_splits(spark, feeds, output, a_file_per_split):
    job = StockoutAlerts(output)
    query = job.start(
        read_source_stream(spark, "daily_stock", f"{feeds}/daily_stock.parquet")
    )
    query.awaitTermination()
    assert (
        get_max_stage_tasks(
            spark, spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)
        )
        == DAYS
    )
    assert_matches_sql(job.result(), feeds, crosscheck_sql("stream_stockout_alerts"))


def test_bucketed_write_groups_rows_by_sku_in_shuffle_and_files(
    spark, tables, output, calls
):
    rows = [
        stock(days_before_yesterday(offset), sku_id=f"{item_id}_0")
        for offset in range(DAYS)
        for item_id in range(SKUS)
    ]
    replace_calls = calls(CatalogTable, "replace")
    BucketedFeed(output).save(
        source(spark, tables(daily_stock=rows), "daily_stock"), ["ID"], 2
    )
    assert [count_shuffled_records(call[1]) for call in replace_calls] == [2 * SKUS]
    skus_per_file = [
        pq.read_table(path)["sku_id"].to_pylist()
        for path in Path(output.path).glob("*/part-*")
    ]
    assert sum(map(len, skus_per_file)) == len(rows) and all(
        skus == sorted(skus) for skus in skus_per_file
    )


def test_shuffle_partitions_scale_with_input_only_inside_context(
    spark, feeds, a_file_per_split
):
    stock_df = read_in_small_splits(
        spark, lambda session: session.read.parquet(f"{feeds}/daily_stock.parquet")
    )
    original_conf = spark.conf.getAll
    with scale_shuffles_to_input(stock_df):
        (shuffle,) = collect_shuffle_stats(stock_df.distinct())
    assert len(shuffle.partition_bytes) == DAYS and spark.conf.getAll == original_conf


def test_daily_job_uses_one_bucket_per_split_for_large_feed(
    spark, feeds, output, a_file_per_split, monkeypatch
):
    monkeypatch.setattr("shelfline.sources.bucketed.MIN_BUCKET_BYTES", 1)
    run = run_country_reports(
        SourceTables.from_folder(spark, feeds), output, RUN_DATE, stop_after="extracts"
    )
    assert run.feed("stock").buckets == DAYS
    with run.feed("stock").opened(["ID"]) as bucketed_df:
        assert (
            collect_sorted_rows(bucketed_df.groupBy(*SKU).count(), "count")
            == [(DAYS,)] * SKUS
        )


def test_micro_batch_is_not_cached_in_memory(spark, feeds, output, monkeypatch):
    job = ShopAvailability(output)
    use_memory_flags = []
    monkeypatch.setattr(
        job,
        "process",
        lambda batch_df, _: use_memory_flags.append(batch_df.storageLevel.useMemory),
    )
    job.start(
        read_source_stream(spark, "daily_stock", f"{feeds}/daily_stock.parquet")
    ).awaitTermination()
    assert use_memory_flags == [False]


def test_exported_extracts_are_compressed_csv(spark, tables, output):
    source_dir = tables(
        daily_stock=[stock(days_before_yesterday(1), category='Two "é"\nlines')] * 500
    )
    QUERIES["source_extracts_export"](spark, source_dir, output_dir=output.path)
    (path,) = Path(output.path).glob("stock/country=ID/*.csv.gz")
    with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
        assert [record["category"] for record in csv.DictReader(csv_file)] == [
            'Two "é"\nlines'
        ] * 500
    assert path.stat().st_size < len(gzip.decompress(path.read_bytes())) / 10


def test_stored_table_is_read_in_small_splits(spark, feeds, output, a_file_per_split):
    job = StockIngest(output)
    for batch_id in range(2):
        job.process(job.prepare(source(spark, feeds, "daily_stock")), batch_id)
    assert job.main.read().rdd.getNumPartitions() >= DAYS
    assert_matches_sql(job.result(), feeds, crosscheck_sql("stream_stock_ingest"))


def test_catalog_feed_is_read_in_small_splits(spark, feeds, tmp_path, a_file_per_split):
    spark.sql(f"CREATE DATABASE large_feeds LOCATION '{tmp_path}/database'")
    stock_df = SourceTables.from_folder(spark, feeds).raw("daily_stock")
    CatalogTable(spark, "large_feeds.daily_stock", "grass_region").replace(
        stock_df, compact=False
    )
    catalog_df = (
        SourceTables.from_catalog(spark, "large_feeds")
        .of_countries(["ID"])
        .raw("daily_stock")
    )
    assert catalog_df.rdd.getNumPartitions() >= DAYS and collect_sorted_rows(
        catalog_df
    ) == collect_sorted_rows(stock_df)


def test_late_arriving_day_for_all_skus_does_not_shuffle_full_panel(
    spark, feeds, output, monkeypatch
):
    tables = SourceTables.from_folder(spark, feeds)
    period = stored_panel.PanelPeriod.of(CALENDAR)
    panel = stored_panel.StoredPanel(output)
    is_late = F.col("grass_date") == days_before_yesterday(4)
    panel.build(tables.restricted("sourcing_daily", ~is_late), period.moved(-1))
    original_merge = stored_panel._merged
    joined_and_copied_counts = []

    def merge_spy(updates_df, stored_df):
        joined_and_copied_counts.append(stored_df.count())
        return original_merge(updates_df, stored_df)

    monkeypatch.setattr(stored_panel, "_merged", merge_spy)
    panel.refresh(
        tables,
        tables.restricted("sourcing_daily", is_late).restricted(
            "daily_stock", F.lit(False)
        ),
        period,
    )
    assert joined_and_copied_counts == [SKUS, SKUS * (DAYS - 2)]
    assert collect_sorted_rows(
        panel.read().filter("recomputed").select("reorder_date").distinct()
    ) == [(days_before_yesterday(4),), (days_before_yesterday(0),)]


def test_collect_sourcing_by_day_deduplicates_in_one_shuffle(spark, awkward_dir):
    sourcing_df = source(spark, awkward_dir, "sourcing_daily")
    by_day_df = collect_sourcing_by_day(sourcing_df, "by_day", *LEAD_TIME_COLUMNS)
    exploded_df = by_day_df.select("country", "sku_id", F.explode("by_day")).select(
        "country", "sku_id", "key", "value.*"
    )
    assert collect_sorted_rows(exploded_df) == collect_sorted_rows(
        deduplicate_sourcing(sourcing_df, *LEAD_TIME_COLUMNS)
    )
    assert len(collect_shuffle_stats(by_day_df)) == 1


def assert_correct_with_small_tasks(spark, source_dir, query_name):
    with jobs_started(spark) as jobs:
        assert_matches_sql(
            QUERIES[query_name](spark, source_dir),
            source_dir,
            crosscheck_sql(query_name),
        )
    assert get_max_stage_tasks(spark, jobs) >= DAYS


def test_stock_upsert_runs_in_small_tasks(spark, feeds, a_file_per_split):
    assert_correct_with_small_tasks(spark, feeds, "current_stock_upsert")


def test_stock_reconciliation_runs_in_small_tasks(spark, feeds, a_file_per_split):
    assert_correct_with_small_tasks(spark, feeds, "stock_sync_reconciliation")


def test_accepted_rows_are_shuffled_as_one_record_per_sku(spark, tables, calls):
    rows = [
        stock(days_before_yesterday(offset), sku_id=f"{item_id}_0")
        for offset in range(DAYS)
        for item_id in range(SKUS)
    ]
    replace_calls = calls(PartitionedTable, "replace")
    QUERIES["stock_feed_validation"](spark, tables(daily_stock=rows * 2))
    ((accepted_table, valid_df),) = [
        call for call in replace_calls if "problem" not in call[1].columns
    ]
    assert count_shuffled_records(valid_df) == SKUS
    assert collect_sorted_rows(accepted_table.read()) == collect_sorted_rows(
        source(spark, tables(daily_stock=rows), "daily_stock")
    )


def test_stockout_spells_plan_has_no_sort(spark, feeds, a_file_per_split):
    assert "Sort [" not in get_physical_plan(QUERIES["stockout_spells"](spark, feeds))
    assert_correct_with_small_tasks(spark, feeds, "stockout_spells")


def test_coverage_percentiles_run_in_small_tasks(spark, feeds, a_file_per_split):
    with jobs_started(spark) as jobs:
        weekly_rows = QUERIES["approx_coverage_percentiles"](spark, feeds).collect()
    assert (
        get_max_stage_tasks(spark, jobs) >= DAYS
        and sum(row.sku_days for row in weekly_rows) == SKUS * DAYS
    )


def test_stock_movement_check_runs_in_small_tasks(spark, feeds, a_file_per_split):
    assert_correct_with_small_tasks(spark, feeds, "stock_movement_gaps")


def test_anomaly_detection_shuffles_once_and_sorts_only_flagged_days_again(
    spark, tables, calls
):
    stock_rows = [
        stock(days_before_yesterday(offset), sku_id=f"{item_id}_0")
        for offset in range(DAYS)
        for item_id in range(SKUS)
    ]
    warehouse_rows = [
        warehouse(
            days_before_yesterday(offset),
            {3: 900.0, 4: None, 5: 900.0, 9: 900.0}.get(offset, 10.0),
        )
        for offset in range(DAYS)
    ]
    episodes_calls = calls(anomalies, "_episodes")
    episodes_df = QUERIES["unusual_stock_patterns"](
        spark, tables(daily_stock=stock_rows, warehouse_daily=warehouse_rows)
    )
    not_offered_rows = collect_sorted_rows(
        episodes_df.filter("pattern = 'stock_not_offered'"),
        "grass_date",
        "last_date",
        "flagged_days",
    )
    assert not_offered_rows == [
        (days_before_yesterday(9), days_before_yesterday(9), 1),
        (days_before_yesterday(5), days_before_yesterday(3), 2),
    ]
    ((flagged_df,),) = episodes_calls
    assert flagged_df.count() == episodes_df.agg(F.sum("flagged_days")).first()[0]
    assert [shuffle.keys for shuffle in collect_shuffle_stats(flagged_df)] == [SKU]


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list recording the physical plan of each write, under the Spark config active at write time."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "save", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def get_min_sku_shuffle_partitions(*plans):
    return min(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*sku_id#.*, (\d+)\), ENSURE",
                "\n".join(plans),
            ),
        )
    )


def test_daily_job_computes_history_metrics_once_and_keeps_shuffle_partitions_small(
    spark, feeds, output, a_file_per_split, written_plans
):
    run_country_reports(
        SourceTables.from_folder(spark, feeds),
        output,
        RUN_DATE,
        stop_after="tracker",
        buckets=DAYS,
    )
    # Without purchase requests no panel is built, so only the snapshot needs the SKU histories.
    assert sum(plan.count("Generate inline(positions") for plan in written_plans) == 1
    assert get_min_sku_shuffle_partitions(*written_plans) >= DAYS


def test_reorder_decision_skips_exact_demand_when_stock_is_ample(spark, tables):
    # Alternating sales of 1 and 3 give a reorder point of 8.5 days, and no volatility could raise it above 15.
    stock_by_sku = {
        "ample": 32.0,
        "enough": 20.0,
        "short": 16.0,
        "empty": 0.0,
        "unknown": None,
    }
    offsets = range(DAYS)
    rows = [
        stock(
            days_before_yesterday(offset),
            1.0 + 2 * (offset % 2),
            sku_id=sku,
            be_stock=stock_by_sku[sku],
        )
        for sku in stock_by_sku
        for offset in offsets
    ]
    # Mean sales for this SKU are positive only when the spike is included.
    rows += [
        stock(
            days_before_yesterday(offset),
            -1.0 if offset else 40.0,
            sku_id="returned",
            be_stock=900.0,
        )
        for offset in offsets
    ]
    source_dir = tables(
        daily_stock=rows,
        sourcing_daily=[
            sourcing(days_before_yesterday(0), sku_id=sku)
            for sku in (*stock_by_sku, "returned")
        ],
    )
    full_df, decisions_df = (
        tracking.panel(load_run_inputs(spark, source_dir, RUN_DATE), decisions_only)
        for decisions_only in (False, True)
    )
    decision_columns = [
        "sku_id",
        "reorder_date",
        "in_progress",
        "reorder_recommendation",
    ]
    assert collect_sorted_rows(decisions_df, *decision_columns) == collect_sorted_rows(
        full_df, *decision_columns
    )
    assert collect_sorted_rows(
        decisions_df.filter(
            (F.col("reorder_date") == days_before_yesterday(0))
            & F.isnull("l30d_demand")
        ),
        "sku_id",
    ) == [("ample",)]


def test_catalog_run_scales_shuffle_partitions_with_input(
    spark, feeds, tmp_path, a_file_per_split, written_plans
):
    spark.sql(f"CREATE DATABASE growing_feeds LOCATION '{tmp_path}/database'")
    counts_df = QUERIES["catalog_tables_run"](
        spark, feeds, first_countries=["ID"], database="growing_feeds"
    )
    assert_matches_sql(counts_df, feeds, crosscheck_sql("catalog_tables_run"))
    assert get_min_sku_shuffle_partitions(*written_plans) >= DAYS
    assert sum(plan.count("Generate inline(positions") for plan in written_plans) == 1
    assert not any("CollectMetrics" in plan for plan in written_plans)


def test_upsert_sorts_only_latest_rows_of_each_load(
    spark, feeds, a_file_per_split, written_plans, monkeypatch
):
    original_union_all = stock_feed.union_all
    sort_input_counts = []

    def union_all_spy(dfs):
        sort_input_counts.append(original_union_all(dfs).count())
        return original_union_all(dfs)

    monkeypatch.setattr(stock_feed, "union_all", union_all_spy)
    assert_matches_sql(
        QUERIES["current_stock_upsert"](spark, feeds),
        feeds,
        crosscheck_sql("current_stock_upsert"),
    )
    # Three rows per SKU (its dates, latest row and stored row), plus the one duplicate.
    assert max(sort_input_counts) == 3 * SKUS + 1
    assert get_min_sku_shuffle_partitions(*written_plans) >= DAYS


@pytest.mark.parametrize("name", ["stock_sync_reconciliation", "inventory_turnover"])
def test_joining_two_feeds_uses_one_partition_per_split(
    spark, feeds, a_file_per_split, written_plans, name
):
    original_conf = spark.conf.getAll
    result_df = QUERIES[name](spark, feeds)
    assert (
        get_min_sku_shuffle_partitions(*written_plans, get_physical_plan(result_df))
        > DAYS
        and spark.conf.getAll == original_conf
    )
    assert_matches_sql(result_df, feeds, crosscheck_sql(name))


def test_coverage_deduplication_uses_one_partition_per_split(
    spark, feeds, a_file_per_split, written_plans
):
    weekly_df = QUERIES["approx_coverage_percentiles"](spark, feeds)
    assert (
        get_min_sku_shuffle_partitions(*written_plans, get_physical_plan(weekly_df))
        == DAYS
    )
    assert collect_sorted_rows(
        weekly_df.filter(F.col("week_start") == days_before_yesterday(6)),
        "sku_days",
        "p10",
        "p50",
    ) == [(7 * SKUS, 0.0, 5.0)]


def test_stock_movement_matching_uses_one_partition_per_split(
    spark, feeds, a_file_per_split, written_plans
):
    gaps_df = QUERIES["stock_movement_gaps"](spark, feeds)
    assert (
        get_min_sku_shuffle_partitions(*written_plans, get_physical_plan(gaps_df))
        > DAYS
    )
    assert_matches_sql(gaps_df, feeds, crosscheck_sql("stock_movement_gaps"))


def test_snapshot_file_build_uses_one_partition_per_split(
    spark, feeds, a_file_per_split, written_plans
):
    assert_matches_sql(
        QUERIES["snapshot_files_reload"](spark, feeds),
        feeds,
        crosscheck_sql("snapshot_files_reload"),
    )
    assert get_min_sku_shuffle_partitions(*written_plans) >= DAYS


def test_column_profile_counts_distinct_numbers_without_casting_to_string(spark):
    df = spark.range(4).selectExpr(
        *("'ID' AS country", "nullif(id, 0) / 3 AS units", f"id + {2**60} AS wide"),
        *("date_from_unix_date(int(id % 2)) AS day", "IF(id = 0, '', NULL) AS name"),
    )
    profile_df = column_profile(df, ["country"])
    assert collect_sorted_rows(profile_df.drop("country")) == [
        *(("day", 4, 0, 2), ("name", 4, 3, 1)),
        *(("units", 4, 1, 3), ("wide", 4, 0, 4)),
    ]
    assert "as string)" not in get_physical_plan(
        column_profile(df.drop("wide"), ["country"])
    )
