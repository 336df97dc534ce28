"""Tests for exports, reruns, merges and validation."""

from datetime import date

import pytest

from shelfline.jobs.exports import column_profile, snapshot_files
from shelfline.jobs.refresh import (
    RECOMMENDATION_COLUMNS,
    backfill_cause_counts,
    publish_recommendations,
    refresh_sku_sketches,
)
from shelfline.jobs.stock_feed import (
    current_stock,
    merge_stock_load,
    validate_stock_feed,
)
from shelfline.queries import runs
from shelfline.queries.arguments import RUN_DATE, load_run_inputs, source
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.snapshot import availability_snapshot
from shelfline.sources.layouts import SchemaMismatchError
from shelfline.sources.tables import SourceTables
from tests.support import (
    CALENDAR,
    YESTERDAY,
    days_before_yesterday,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    files_below,
    out,
    collect_sorted_rows,
    sourcing,
    run_reference_sql,
    stock,
)


def test_rerun_overwrites_only_selected_country_partitions(spark, output):
    input_dir = data_dir("sf0.001")
    recommendations_sql = f"SELECT {', '.join(RECOMMENDATION_COLUMNS)} FROM ({crosscheck_sql('reorder_advice')})"
    first_run_rows = run_reference_sql(
        input_dir,
        recommendations_sql,
        daily_stock="loaded_at < TIMESTAMPTZ '2024-05-08 00:00:00+00'",
    )[1]
    expected = [(*row, 1) for row in first_run_rows if row[0] not in ("ID", "TH")]
    expected += [
        (*row, 2)
        for row in run_reference_sql(input_dir, recommendations_sql)[1]
        if row[0] in ("ID", "TH")
    ]
    assert_same_rows(
        collect_sorted_rows(
            runs.country_rerun_replace(spark, input_dir, output_dir=output.path)
        ),
        expected,
    )

    vn_files_before = files_below(output / "reorder_advice/country=VN")
    republished_table = publish_recommendations(
        SourceTables.from_folder(spark, input_dir), output, CALENDAR, 2, ["ID", "TH"]
    )
    assert_same_rows(collect_sorted_rows(republished_table.read()), expected)
    assert (
        vn_files_before
        and files_below(output / "reorder_advice/country=VN") == vn_files_before
    )


def test_source_extracts_export_is_idempotent(spark, awkward_dir, output):
    first_run_rows = collect_sorted_rows(
        runs.source_extracts_export(spark, awkward_dir, output_dir=output.path)
    )
    assert (
        collect_sorted_rows(
            runs.source_extracts_export(spark, awkward_dir, output_dir=output.path)
        )
        == first_run_rows
    )


def test_snapshot_round_trip_preserves_schema_and_rows(spark, awkward_dir, output):
    snapshot_df = availability_snapshot(spark, awkward_dir)
    snapshot_table = snapshot_files(output)
    snapshot_table.replace(snapshot_df)
    assert snapshot_table.read().dtypes == snapshot_df.dtypes
    assert_matches_sql(
        snapshot_table.read(), awkward_dir, crosscheck_sql("availability_snapshot")
    )
    assert all(
        b",n.a.," in path.read_bytes()
        for path in files_below(output)
        if path.suffix == ".csv"
    )


def test_column_profile_treats_negative_zero_as_zero(spark):
    df = spark.sql("VALUES ('ID', 0D), ('ID', -0D), ('ID', NULL) AS t(country, units)")
    assert collect_sorted_rows(column_profile(df, ["country"])) == [
        ("ID", "units", 3, 1, 1)
    ]


@pytest.mark.parametrize("sequence", [(0, 1), (1, 0, 1, 0)])
def test_stock_merge_is_order_independent_and_idempotent(
    spark, tables, output, sequence
):
    load_dirs = [
        tables(
            daily_stock=[
                stock(days_before_yesterday(9)),
                stock(days_before_yesterday(3), be_stock=7.0),
                stock(days_before_yesterday(8), sku_id="2_0"),
            ]
        ),
        tables(
            daily_stock=[
                out(days_before_yesterday(1), be_stock=None),
                out(days_before_yesterday(1), be_stock=None),
                stock(days_before_yesterday(5)),
            ]
        ),
    ]
    table = current_stock(output)
    for index in sequence:
        merge_stock_load(table, source(spark, load_dirs[index], "daily_stock"))
    assert collect_sorted_rows(
        table.read(),
        "sku_id",
        "grass_date",
        "be_stock",
        "first_date",
        "last_purchasable_date",
    ) == [
        (
            "1_0",
            days_before_yesterday(1),
            None,
            days_before_yesterday(9),
            days_before_yesterday(3),
        ),
        (
            "2_0",
            days_before_yesterday(8),
            10.0,
            days_before_yesterday(8),
            days_before_yesterday(8),
        ),
    ]


def test_stock_merge_writes_only_changed_skus(spark, output):
    def create_load_df(num_skus, day):
        return spark.range(num_skus).selectExpr(
            *("string(id) AS sku_id", "'ID' AS country", f"DATE '{day}' AS grass_date"),
            *("'1' AS real_sales", "1D AS be_stock", "double(NULL) AS l30d_forecast"),
        )

    table = current_stock(output)
    for load_df in (
        create_load_df(200_000, days_before_yesterday(2)),
        create_load_df(50, days_before_yesterday(1)),
        create_load_df(200_000, days_before_yesterday(2)),
    ):
        merge_stock_load(table, load_df)
    assert collect_sorted_rows(table.changes.read().groupBy("batch_id").count()) == [
        (0, 200_000),
        (1, 50),
    ]
    assert collect_sorted_rows(table.read().groupBy("grass_date").count()) == [
        (days_before_yesterday(2), 199_950),
        (days_before_yesterday(1), 50),
    ]


def test_union_of_accepted_and_quarantined_rows_equals_deduplicated_feed(
    spark, awkward_dir, tables, output
):
    source_tables = SourceTables.from_folder(spark, awkward_dir)
    accepted_table, quarantine_table = validate_stock_feed(source_tables, output)
    combined_df = accepted_table.read().unionByName(
        quarantine_table.read().drop("problem", "copies")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        source_tables["daily_stock"].distinct()
    )

    validate_stock_feed(
        SourceTables.from_folder(spark, tables(daily_stock=[stock(YESTERDAY)])), output
    )
    assert (accepted_table.read().count(), quarantine_table.read().count()) == (1, 0)


def test_validation_rejects_feed_with_schema_mismatch(spark, tmp_path, output):
    spark.sql("SELECT 1 AS sku_id").write.parquet(str(tmp_path / "daily_stock.parquet"))
    with pytest.raises(SchemaMismatchError):
        validate_stock_feed(SourceTables.from_folder(spark, str(tmp_path)), output)
    assert not output.exists()


def test_backfill_overwrites_only_requested_dates(spark, tables, output):
    days = [days_before_yesterday(2), days_before_yesterday(1), YESTERDAY]
    sourcing_rows = [sourcing(day) for day in days]
    initial_dir = tables(
        daily_stock=[stock(day) for day in days], sourcing_daily=sourcing_rows
    )
    corrected_dir = tables(
        daily_stock=[out(days_before_yesterday(2)), out(days_before_yesterday(1))],
        sourcing_daily=sourcing_rows,
    )
    backfill_cause_counts(load_run_inputs(spark, initial_dir, RUN_DATE), output, days)
    counts_table = backfill_cause_counts(
        load_run_inputs(spark, corrected_dir, RUN_DATE), output, days[1:]
    )
    assert collect_sorted_rows(counts_table.read(), "as_of", "purchasable_skus") == [
        (days_before_yesterday(2), 1),
        (days_before_yesterday(1), 0),
    ]


def test_sketches_are_refreshed_by_month(spark, tables, output):
    days = [date(2024, 4, 30), date(2024, 5, 1)]
    refresh_sku_sketches(
        source(spark, tables(daily_stock=[stock(day) for day in days]), "daily_stock"),
        output,
    )
    corrected_df = source(
        spark, tables(daily_stock=[out(day) for day in days]), "daily_stock"
    )
    sketch_table = refresh_sku_sketches(corrected_df, output, [date(2024, 5, 1)])
    assert collect_sorted_rows(sketch_table.read(), "grass_date", "out_skus") == [
        (days[0], 0),
        (days[1], 1),
    ]
