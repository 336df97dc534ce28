"""Tests for streaming jobs with duplicate rows, out-of-order data, restarts and failures."""

import random
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from shelfline.functions.dates import midnight_epoch
from shelfline.queries.arguments import RUN_DATE
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.streaming.ingest import ShopAvailability, StockIngest
from shelfline.streaming.job import read_source_stream
from shelfline.streaming.matching import (
    DELIVERY_WINDOW_SECONDS,
    OverdueOrders,
    StockSyncAlerts,
)
from shelfline.streaming.sku_state import StockCover, StockoutAlerts
from tests.awkward import generate_edge_case_tables
from tests.support import (
    days_before_yesterday,
    assert_matches_sql,
    files_below,
    morning_timestamp,
    noon_epoch,
    get_single_row,
    make_order,
    out,
    make_receipt,
    collect_sorted_rows,
    settings,
    stock,
    write_table,
)

JOBS = {
    "stream_stock_ingest": StockIngest,
    "stream_shop_availability": ShopAvailability,
    "stream_stockout_alerts": StockoutAlerts,
    "stream_stock_cover": StockCover,
    "stream_stock_sync_alerts": StockSyncAlerts,
    "stream_overdue_orders": lambda folder: OverdueOrders(
        folder, lambda: midnight_epoch(RUN_DATE)
    ),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per given feed, then runs the job from its checkpoint until caught up."""
    file_counter = count()

    def write_feeds_and_run(job, **rows_by_feed):
        for feed in job.feeds:
            (tmp_path / feed).mkdir(exist_ok=True)
        for feed, rows in rows_by_feed.items():
            write_table(tmp_path / feed / f"{next(file_counter)}.parquet", feed, rows)
        job.start(
            *(
                read_source_stream(spark, feed, str(tmp_path / feed))
                for feed in job.feeds
            )
        ).awaitTermination()
        return job.result()

    return write_feeds_and_run


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_rows_duplicates_and_crash(
    tables, output, deliver, monkeypatch, name
):
    job = JOBS[name](output)
    edge_case_tables = generate_edge_case_tables(seed=2)
    rows_by_feed = {
        feed: [
            row
            for row in edge_case_tables[feed]
            if row.get("grass_region", "ID") == "ID"
        ]
        for feed in job.feeds
    }
    if isinstance(job, StockoutAlerts):
        rows_by_feed["daily_stock"].sort(
            key=lambda row: (row["loaded_at"], row["grass_date"])
        )
    first_batch = {feed: rows[: len(rows) // 2] for feed, rows in rows_by_feed.items()}
    second_batch = {
        feed: rows[len(rows) // 2 :] + random.Random(0).sample(first_batch[feed], 50)
        for feed, rows in rows_by_feed.items()
    }
    deliver(job, **first_batch)

    def write_then_crash(batch_df, batch_id, original_process=job.process):
        original_process(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    monkeypatch.setattr(job, "process", write_then_crash)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        deliver(job, **second_batch)
    assert_matches_sql(
        deliver(JOBS[name](output)), tables(**rows_by_feed), crosscheck_sql(name)
    )


def test_stale_out_of_order_row_does_not_trigger_alert(output, deliver):
    job = StockoutAlerts(output)
    assert deliver(
        job,
        daily_stock=[stock(days_before_yesterday(9)), stock(days_before_yesterday(7))],
    ).isEmpty()
    stale_row = out(
        days_before_yesterday(8), loaded_at=morning_timestamp(days_before_yesterday(5))
    )
    alerts_df = deliver(
        job,
        daily_stock=[
            stale_row,
            out(days_before_yesterday(4)),
            out(days_before_yesterday(3)),
            stock(days_before_yesterday(1)),
        ],
    )
    assert collect_sorted_rows(
        alerts_df, "grass_date", "alert", "days_in_previous_state"
    ) == [(days_before_yesterday(4), "out", 5), (days_before_yesterday(1), "back", 3)]


def test_alerts_are_independent_of_arrow_batch_boundaries(
    spark, tables, output, deliver
):
    rng = random.Random(3)
    rows = [
        rng.choice([stock, out])(days_before_yesterday(offset), sku_id=f"{item_id}_0")
        for item_id in range(3)
        for offset in range(25)
    ] * 2
    rng.shuffle(rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        alerts_df = deliver(StockoutAlerts(output), daily_stock=rows)
    assert_matches_sql(
        alerts_df, tables(daily_stock=rows), crosscheck_sql("stream_stockout_alerts")
    )


def test_stock_cover_state_evicts_entries_older_than_30_days(spark, output, deliver):
    job = StockCover(output)
    deliver(
        job,
        daily_stock=[
            stock(days_before_yesterday(offset), 9.0) for offset in range(50, 100)
        ],
    )
    assert (
        get_single_row(
            deliver(
                job,
                daily_stock=[
                    stock(days_before_yesterday(offset)) for offset in range(0, 50, 2)
                ],
            )
        )["l30d_demand"]
        == 1.0
    )
    assert (
        len(
            get_single_row(
                spark.read.format("statestore").load((output / "checkpoint").path)
            )["value"]
        )
        == 30
    )


@pytest.mark.parametrize(
    "job_type, table", [(StockCover, "cover"), (StockoutAlerts, "alerts")]
)
def test_micro_batch_updates_and_writes_only_affected_skus(
    spark, tmp_path, output, job_type, table
):
    def run_batch(file_number, rows):
        write_table(tmp_path / f"landing/{file_number}.parquet", "daily_stock", rows)
        query = job_type(output).start(
            read_source_stream(spark, "daily_stock", str(tmp_path / "landing"))
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    run_batch(
        0,
        [
            stock(days_before_yesterday(20), sku_id=f"{item_id}_0")
            for item_id in range(2000)
        ],
    )
    files_before = files_below(output / table / "batch_id=0")
    state_metrics = run_batch(
        1,
        [out(days_before_yesterday(19), sku_id=f"{item_id}_0") for item_id in range(50)]
        * 3,
    )
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (2000, 50)
    assert spark.read.parquet((output / table / "batch_id=1").path).count() == 50
    assert files_below(output / table / "batch_id=0") == files_before


def test_unrelated_batch_marks_stored_orders_past_deadline_as_overdue(output, deliver):
    deliver(
        OverdueOrders(output, lambda: noon_epoch(days_before_yesterday(59))),
        purchase_orders=[make_order(1, days_before_yesterday(60))],
    )
    later_job = OverdueOrders(output, lambda: noon_epoch(days_before_yesterday(0)))
    deliver(later_job, purchase_orders=[make_order(2, days_before_yesterday(1))])
    assert collect_sorted_rows(later_job.outcomes.read(), "order_id", "outcome") == [
        ("PO1", "overdue"),
        ("PO2", "waiting"),
    ]


def test_order_transitions_from_waiting_to_overdue_to_delivered_on_late_arriving_receipt(
    output, deliver
):
    deadline = noon_epoch(days_before_yesterday(20)) + DELIVERY_WINDOW_SECONDS
    receipt_after_deadline = make_receipt(
        1, days_before_yesterday(0), inbound_time=deadline + 1
    )
    job_at_deadline = OverdueOrders(output, lambda: deadline)
    assert deliver(job_at_deadline, receipt_lines=[receipt_after_deadline]).isEmpty()
    assert (
        get_single_row(
            deliver(
                job_at_deadline,
                purchase_orders=[make_order(1, days_before_yesterday(20))],
            )
        )["outcome"]
        == "waiting"
    )
    job_after_deadline = OverdueOrders(output, lambda: deadline + 1)
    assert get_single_row(job_after_deadline.result())["outcome"] == "overdue"
    outcomes_df = deliver(
        job_after_deadline,
        receipt_lines=[
            make_receipt(1, days_before_yesterday(0), inbound_time=deadline)
        ],
    )
    assert collect_sorted_rows(outcomes_df) == [("PO1", "delivered", 10, deadline)]


def test_job_picks_up_new_files_with_processing_time_trigger(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    job = ShopAvailability(output)
    write_table(
        landing_dir / "0.parquet", "daily_stock", [stock(days_before_yesterday(1))]
    )
    query = job.start(
        read_source_stream(spark, "daily_stock", str(landing_dir)),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "next.parquet",
            "daily_stock",
            [stock(days_before_yesterday(1)), out(days_before_yesterday(0))],
        )
        (tmp_path / "next.parquet").rename(landing_dir / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "sku_days", "availability") == [(2, 0.5)]
