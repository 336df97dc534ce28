"""Tests for the daily and regional jobs: published outputs and resuming after an interruption."""

import codecs
import re
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import cli
from shelfline.functions.stock import STOCKOUT_CAUSES
from shelfline.jobs import daily, regional
from shelfline.jobs.exports import SPREADSHEET_CSV
from shelfline.jobs.run_folder import STAGES, RunFolder
from shelfline.operators.reports import ACTION_LIST_COLUMNS, ACTION_LIST_EXTRA_COLUMNS
from shelfline.operators.summaries import ALL_CLUSTERS, OTHER_REASONS
from shelfline.operators.tracker import filter_actively_sourced
from shelfline.plans import tracking
from shelfline.plans.snapshot import snapshot
from shelfline.queries.arguments import RUN_DATE
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.reports import country_summary_sheets
from shelfline.queries.runs import regional_summary_run
from shelfline.run_calendar import RunCalendar
from shelfline.session import map_concurrently
from shelfline.sources.folders import Folder
from shelfline.sources.stored import PartitionedTable
from shelfline.sources.tables import SourceTables
from tests.support import (
    CALENDAR,
    FOUR_WEEKS_AGO,
    YESTERDAY,
    assert_same_rows,
    files_below,
    collect_sorted_rows,
    settings,
    collect_shuffle_stats,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    """Run the job end to end through the CLI and return its output folder."""
    folder = str(tmp_path_factory.mktemp("published"))
    assert (
        cli.main(
            [
                "--tables",
                awkward_dir,
                "--output",
                folder,
                "--date",
                RUN_DATE.isoformat(),
                "--csv",
            ]
        )
        == 0
    )
    return Folder(spark, folder)


@pytest.fixture
def copy(published, output):
    shutil.copytree(published.path, output.path)
    return output


def report(folder, name):
    return RunFolder(folder, CALENDAR).table("reports", name).read()


def read_summary(folder, name, report_date=YESTERDAY):
    return regional.summary_table(folder, name).read(report_date=[report_date])


def test_detail_reports_have_correct_dates_and_match_reference_sql(
    published, awkward_dir
):
    details_df = report(published, "detail_two_weeks_ago").union(
        report(published, "detail_yesterday")
    )
    assert details_df.filter("report_date != as_of").isEmpty()
    expected = run_reference_sql(
        awkward_dir, crosscheck_sql("availability_detail_report")
    )[1]
    assert_same_rows(
        collect_sorted_rows(details_df.drop("report_date")),
        [row for row in expected if row[0] in daily.COUNTRIES],
    )


@pytest.mark.parametrize(
    "table, query",
    [
        ("tracker", "replenishment_tracker"),
        ("requests", "request_lead_time_report"),
        ("receipts", "receipt_lead_time_report"),
    ],
)
def test_tracker_tables_built_from_saved_stages_match_reference_sql(
    published, awkward_dir, table, query
):
    columns, expected = run_reference_sql(awkward_dir, crosscheck_sql(query))
    saved_df = RunFolder(published, CALENDAR).table("tracker", table).read()
    assert_same_rows(
        collect_sorted_rows(saved_df, *columns),
        [row for row in expected if row[0] in daily.COUNTRIES],
    )


@pytest.mark.parametrize("cause", STOCKOUT_CAUSES)
def test_action_list_has_expected_columns_for_cause(published, cause):
    assert report(published, cause).columns == [
        *ACTION_LIST_COLUMNS,
        *ACTION_LIST_EXTRA_COLUMNS[cause],
        "report_date",
    ]


@pytest.mark.parametrize("name", daily.REPORTS)
def test_csv_exports_match_reports_and_start_with_utf8_bom(published, name):
    folder = RunFolder(published, CALENDAR).folder / "csv" / name
    assert collect_sorted_rows(
        PartitionedTable(folder, file_format=SPREADSHEET_CSV).read()
    ) == collect_sorted_rows(report(published, name))
    assert all(
        path.read_bytes().startswith(codecs.BOM_UTF8)
        for path in files_below(folder)
        if path.suffix == ".csv"
    )


def test_tracker_has_decision_date_and_report_date(published):
    assert set(
        collect_sorted_rows(
            report(published, "tracker"), "decision_date", "report_date"
        )
    ) == {(FOUR_WEEKS_AGO, YESTERDAY)}


def test_country_sheets_reconcile_with_regional_summary(spark, published, awkward_dir):
    sheets_df = read_summary(published, "country_sheets")
    expected_sheets_df = country_summary_sheets(spark, awkward_dir).filter(
        "country != 'SG'"
    )
    assert_same_rows(
        collect_sorted_rows(sheets_df), collect_sorted_rows(expected_sheets_df)
    )
    totals_df = (
        sheets_df.filter(f"cat_cluster = '{ALL_CLUSTERS}'")
        .replace(list(OTHER_REASONS), "others", "metric")
        .groupBy("block", "metric", "country")
        .sum("metric_value")
    )
    summary_sql = crosscheck_sql("regional_summary_run")
    expected_totals = run_reference_sql(
        awkward_dir, f"SELECT block, metric, country, metric_value FROM ({summary_sql})"
    )[1]
    assert_same_rows(
        collect_sorted_rows(totals_df.dropna()),
        [row for row in expected_totals if row[-1] is not None],
    )


@pytest.mark.parametrize("step", ["snapshot", "tracker", "signals"])
def test_downstream_stages_aggregate_saved_stock_and_sourcing_without_reshuffling(
    spark, published, step
):
    run = RunFolder(published, CALENDAR)
    decisions_df = run.table("snapshots", "snapshot").read(as_of=[FOUR_WEEKS_AGO])
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), daily.saved_inputs(run, ["ID"]) as inputs:
        plan_builders = {
            "snapshot": lambda: snapshot(inputs),
            "tracker": lambda: tracking.build_sku_tracker(inputs, decisions_df),
            "signals": lambda: tracking.build_matched_signals(
                inputs, filter_actively_sourced(decisions_df, inputs.sourcing, CALENDAR)
            ),
        }
        feed_shuffles = [
            shuffle
            for shuffle in collect_shuffle_stats(plan_builders[step]())
            if "shelfline_feed" in shuffle.steps
        ]
    for shuffle in feed_shuffles:
        grouped_by_sku = re.search(
            r"Aggregate\(keys?=\[sku_id[^\n]*functions=\[(collect_set|min)",
            shuffle.steps,
        )
        assert grouped_by_sku or shuffle.keys == ["country"], shuffle.steps
    assert feed_shuffles and not spark.catalog.listTables(pattern="shelfline_feed*")


def test_resuming_finished_run_writes_nothing(copy):
    files_before = files_below(copy)
    daily.run_country_reports(None, copy, RUN_DATE, resume=True)
    assert files_below(copy) == files_before


def test_invalid_source_path_does_not_invalidate_finished_stages(spark, copy, tmp_path):
    files_before = files_below(copy)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily.run_country_reports(
            SourceTables.from_folder(spark, str(tmp_path / "nowhere")), copy, RUN_DATE
        )
    assert files_below(copy) == files_before


def test_resume_rebuilds_failed_stage_only_for_affected_countries(
    published, copy, monkeypatch
):
    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="lost"):
        patched.setattr(daily, "request_lead_times", fail)
        daily.run_country_reports(None, copy, RUN_DATE, ["ID"], skip=["snapshots"])
    run = RunFolder(copy, CALENDAR)
    assert run.finished_stages()["ID"] == {"extracts": 1, "snapshots": 1}

    unaffected_folders = [
        run.folder / "extracts",
        run.folder / "snapshots",
        run.folder / "reports/tracker/country=TH",
    ]
    files_before = list(map(files_below, unaffected_folders))
    daily.run_country_reports(None, copy, RUN_DATE, resume=True)
    assert run.finished_stages()["ID"] == {
        "extracts": 1,
        "snapshots": 1,
        "tracker": 3,
        "reports": 3,
    }
    assert run.finished_stages()["TH"] == dict.fromkeys(STAGES, 1)
    assert (
        all(files_before) and list(map(files_below, unaffected_folders)) == files_before
    )
    for name in daily.REPORTS:
        assert_same_rows(
            collect_sorted_rows(report(copy, name)),
            collect_sorted_rows(report(published, name)),
        )


def test_missing_country_report_is_logged_and_does_not_affect_other_countries(
    published, output, caplog
):
    def ignore_thai_tracker_partition(folder, names):
        return ["country=TH"] if folder.endswith("reports/tracker") else []

    shutil.copytree(published.path, output.path, ignore=ignore_thai_tracker_partition)
    regional.publish_summaries(output, CALENDAR)
    assert "TH has no complete reports" in caplog.text
    for name in ("availability", "replenishment"):
        assert read_summary(output, name).filter("value_th IS NOT NULL").isEmpty()
        assert_same_rows(
            *(
                collect_sorted_rows(read_summary(folder, name).drop("value_th"))
                for folder in (output, published)
            )
        )


def test_summaries_fall_back_to_latest_country_reports(published, copy, caplog):
    next_calendar = RunCalendar(RUN_DATE + timedelta(1))
    assert (
        cli.main(
            [
                "--output",
                copy.path,
                "--date",
                next_calendar.run_date.isoformat(),
                "--skip",
                "tracker",
            ]
        )
        == 1
    )
    assert "ID has no finished tracker stage" in caplog.text
    assert f"are from the run of {RUN_DATE}" in caplog.text
    for report_date in (YESTERDAY, next_calendar.yesterday):
        assert_same_rows(
            collect_sorted_rows(
                read_summary(copy, "availability", report_date).drop("report_date")
            ),
            collect_sorted_rows(
                read_summary(published, "availability").drop("report_date")
            ),
        )


def test_rerunning_older_date_leaves_summaries_unchanged(spark, output):
    def write_stub_reports(run_date, sku_count):
        def write_report(name):
            schema = StructType.fromDDL(
                regional.SUMMARISED_REPORTS.get(name, "country string")
            )
            df = spark.range(sku_count).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
            df = df.withColumn("supplier_id", F.lit(7)).withColumn(
                "country", F.explode(F.lit(["ID", "TH"]))
            )
            run.table("reports", name).replace(df)

        run = RunFolder(output, RunCalendar(run_date))
        map_concurrently(spark, write_report, daily.REPORTS)
        run.record("reports", ["ID", "TH"], 1, finished=True)

    def run_summary(run_date, *countries):
        regional.run_regional_summary(
            None, output, run_date, countries, skip=["reports"]
        )

    older_date = RUN_DATE - timedelta(7)
    newer_date = RUN_DATE
    for run_date, sku_count in ((older_date, 13), (newer_date, 20)):
        write_stub_reports(run_date, sku_count)
        run_summary(run_date, "ID", "TH")
    run_summary(older_date, "ID")
    run_summary(newer_date, "TH")
    totals_df = (
        regional.summary_table(output, "availability")
        .read()
        .filter("block = 'yesterday' AND metric = 'total'")
    )
    expected = [(older_date - timedelta(1), 13.0, 13.0), (YESTERDAY, 20.0, 20.0)]
    assert (
        collect_sorted_rows(totals_df, "report_date", "value_id", "value_th")
        == expected
    )
    assert set(
        collect_sorted_rows(regional.register(output).read(), "country", "run_date")
    ) == {("ID", newer_date), ("TH", newer_date)}


def test_skipping_unpublished_summaries_returns_empty_dataframe(
    spark, awkward_dir, output
):
    summary_df = regional_summary_run(
        spark, awkward_dir, skip=["reports", "summaries"], output_dir=output.path
    )
    assert summary_df.isEmpty()
    assert summary_df.columns == [
        "summary_name",
        "block",
        "metric",
        "country",
        "metric_value",
        "report_date",
    ]


def test_summaries_include_all_rows_when_no_reports_exist(output):
    regional.publish_summaries(output, CALENDAR)
    assert (
        read_summary(output, "availability").count(),
        read_summary(output, "replenishment").count(),
    ) == (24, 12)


def test_invalid_arguments_are_rejected_before_writing_output(output):
    with pytest.raises(ValueError, match="unknown stages"):
        daily.run_country_reports(None, output, RUN_DATE, skip=["snapshot"])
    with pytest.raises(ValueError, match="source tables are needed"):
        daily.run_country_reports(None, output, RUN_DATE, resume=True)
    with pytest.raises(SystemExit):
        cli.main(["--output", output.path])
    assert not output.exists()
