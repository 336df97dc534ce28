import pytest

from shelfline.operators.reorder import (
    find_latest_reorder_block,
    reorder_signals,
    with_signal_flag,
)
from shelfline.queries import reorder, snapshot, tracker
from tests.support import (
    days_before_yesterday,
    assert_same_rows,
    data_dir,
    line,
    get_single_row,
    make_order,
    make_receipt,
    request,
    collect_sorted_rows,
    sourcing,
    stock,
)


def day(position):
    """Return the date of a panel row. Rows are two days apart to check that date gaps are handled."""
    return days_before_yesterday(40 - 2 * position)


@pytest.fixture
def panel(spark):
    def build_panel(recommendations):
        values_sql = ", ".join(
            f"('ID', '1_0', DATE '{day(i)}', '{recommendation}', {i}D)"
            for i, recommendation in enumerate(recommendations.split())
        )
        return spark.sql(
            f"VALUES {values_sql} AS t(country, sku_id, reorder_date, reorder_recommendation, reorder_point)"
        )

    return build_panel


@pytest.mark.parametrize("chronological, position", [(False, 2), (True, 1)])
def test_signal_is_last_day_of_run_or_first_when_chronological(
    panel, chronological, position
):
    flagged_df = with_signal_flag(panel("no yes yes no"), chronological)
    assert get_single_row(flagged_df, "is_signal")["reorder_date"] == day(position)


def test_only_completed_runs_produce_signals(panel):
    signals_df = reorder_signals(panel("yes no no yes yes yes no yes"))
    assert collect_sorted_rows(
        signals_df, "reorder_date", "run_start_date", "run_rows"
    ) == [(day(0), day(0), 1), (day(5), day(3), 3)]


@pytest.mark.parametrize(
    "advice, position, has_yes",
    [
        ("no no yes yes", 2, True),
        ("no yes yes", 0, True),
        ("yes no yes no yes no", 4, True),
        ("no no", 0, False),
    ],
)
def test_find_latest_reorder_block(panel, advice, position, has_yes):
    assert collect_sorted_rows(
        find_latest_reorder_block(panel(advice)), "reorder_date", "has_yes"
    ) == [(day(position), has_yes)]


def test_panel_matches_advice_on_report_dates(spark):
    folder = data_dir("sf0.001")
    key_columns = ["country", "sku_id", "as_of"]
    columns = [
        *key_columns,
        "l30d_demand",
        "volatility",
        "coverage",
        "safety_stock",
        "reorder_point",
    ]
    advice_rows = collect_sorted_rows(snapshot.reorder_advice(spark, folder), *columns)
    panel_rows = collect_sorted_rows(
        reorder.reorder_panel(spark, folder).withColumnRenamed("reorder_date", "as_of"),
        *columns,
    )
    advice_keys = {row[:3] for row in advice_rows}
    assert advice_keys
    assert_same_rows([row for row in panel_rows if row[:3] in advice_keys], advice_rows)


def test_reaction_time_is_measured_from_first_day_of_run(spark, tables):
    folder = tables(
        daily_stock=[
            stock(
                days_before_yesterday(offset),
                be_stock=2.0 if 10 < offset <= 20 else 80.0,
            )
            for offset in range(60)
        ],
        sourcing_daily=[
            sourcing(days_before_yesterday(offset)) for offset in range(42)
        ],
        purchase_requests=[
            request(1, days_before_yesterday(17), status=2),
            request(2, days_before_yesterday(15)),
            request(3, days_before_yesterday(14)),
        ],
        request_lines=[line(1), line(2), line(3)],
        purchase_orders=[make_order(2, days_before_yesterday(14))],
        receipt_lines=[make_receipt(2, days_before_yesterday(10))],
    )
    columns = ("reorder_date", "pr_id", "lead_time_rop_to_pr", "coverage_at_pr")
    assert collect_sorted_rows(tracker.signal_to_request(spark, folder), *columns) == [
        (days_before_yesterday(16), "PR2", 1, 1.0)
    ]
    assert collect_sorted_rows(
        tracker.reorder_reaction_times(spark, folder), *columns
    ) == [(days_before_yesterday(20), "PR2", 5, 1.0)]


def test_reaction_times_flag_censored_lapsed_and_new_lead_time_runs(spark, tables):
    low_stock_offsets = {
        "censored": range(12, 60),
        "lapsed": [30, 29, 13, 12],
        "surfaced": range(12, 60),
    }
    # Five days of coverage only triggers a reorder once the five-day lead time is known.
    low_stock_units = {"censored": 2.0, "lapsed": 2.0, "surfaced": 5.0}
    folder = tables(
        daily_stock=[
            stock(
                days_before_yesterday(offset),
                sku_id=sku,
                be_stock=(
                    low_stock_units[sku] if offset in low_stock_offsets[sku] else 80.0
                ),
            )
            for sku in low_stock_offsets
            for offset in range(50)
        ],
        sourcing_daily=[
            sourcing(days_before_yesterday(offset), sku_id=sku)
            for sku in low_stock_offsets
            for offset in range(36)
        ],
        purchase_requests=[request(1, days_before_yesterday(11))],
        request_lines=[line(1, sku_id=sku) for sku in low_stock_offsets],
    )
    timing_columns = ("reorder_date", "run_end_date", "lead_time_rop_to_pr")
    flag_columns = ("start_censored", "lead_time_is_new", "lapsed")
    assert collect_sorted_rows(
        tracker.reorder_reaction_times(spark, folder),
        "sku_id",
        *timing_columns,
        *flag_columns,
    ) == [
        (
            "censored",
            days_before_yesterday(49),
            days_before_yesterday(12),
            38,
            True,
            False,
            False,
        ),
        (
            "lapsed",
            days_before_yesterday(30),
            days_before_yesterday(29),
            19,
            False,
            False,
            True,
        ),
        (
            "lapsed",
            days_before_yesterday(13),
            days_before_yesterday(12),
            2,
            False,
            False,
            False,
        ),
        (
            "surfaced",
            days_before_yesterday(35),
            days_before_yesterday(12),
            24,
            False,
            True,
            False,
        ),
    ]


def test_every_matched_signal_ends_a_run_with_a_reaction_time(spark):
    signals = collect_sorted_rows(
        tracker.signal_to_request(spark, data_dir("sf0.001")),
        "country",
        "sku_id",
        "reorder_date",
    )
    runs = collect_sorted_rows(
        tracker.reorder_reaction_times(spark, data_dir("sf0.001")),
        "country",
        "sku_id",
        "run_end_date",
    )
    assert signals and set(signals) <= set(runs)
