import pytest

from shelfline.operators import chain as operators
from shelfline.plans.extracts import whole_chain
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.queries.extracts import prepared_chain, purchase_chain
from shelfline.queries.reorder import open_purchase_days
from shelfline.queries.snapshot import latest_purchase_documents
from shelfline.queries.tracker import order_fulfilment
from shelfline.sources.tables import SourceTables
from tests.support import (
    YESTERDAY,
    days_before_yesterday,
    assert_matches_sql,
    jobs_started,
    line,
    get_single_row,
    make_order,
    get_physical_plan,
    make_receipt,
    request,
    collect_sorted_rows,
    settings,
    collect_shuffle_stats,
)


def test_chain_keeps_all_requests_and_drops_orphan_documents(spark, tables):
    folder = tables(
        purchase_requests=[
            request(1, days_before_yesterday(9)),
            request(2, days_before_yesterday(9)),
        ],
        request_lines=[line(1), line(1), line(1, sku_id="2_0"), line(99)],
        purchase_orders=[
            make_order(1, days_before_yesterday(8)),
            make_order(1, days_before_yesterday(8)),
            make_order(2, days_before_yesterday(8)),
            make_order(3, days_before_yesterday(8), request_id=None),
        ],
        receipt_lines=[
            make_receipt(1, days_before_yesterday(2)),
            make_receipt(1, days_before_yesterday(2)),
            make_receipt(2, days_before_yesterday(2)),
            make_receipt(3, days_before_yesterday(2)),
        ],
    )
    assert collect_sorted_rows(
        purchase_chain(spark, folder),
        "pr_id",
        "sku_id",
        "order_id",
        "po_quantity",
        "inbound_id",
    ) == [
        ("PR1", "1_0", "PO1", 10, "IN1"),
        ("PR1", "2_0", "PO1", None, None),
        ("PR2", None, "PO2", None, None),
    ]


def test_trace_keys_use_placeholders_for_missing_values(spark, tables):
    lines = [line(1), line(1, reason=None), line(1, reason="Re-Inbound")]
    chain_df = prepared_chain(
        spark, tables(purchase_requests=[request(1, YESTERDAY)], request_lines=lines)
    )
    assert collect_sorted_rows(chain_df, "request_trace", "receipt_trace") == [
        (None, "nan_nan_n.a._nan_2024-05-19"),
        ("10_Planned_PR1", "10_Planned_PR1_nan_n.a._nan_2024-05-19"),
    ]


def test_split_delivery_double_counts_requested_units_unless_count_lines_once(
    spark, tables
):
    folder = tables(
        purchase_requests=[request(1, days_before_yesterday(9))],
        request_lines=[line(1)],
        purchase_orders=[make_order(1, days_before_yesterday(8))],
        receipt_lines=[
            make_receipt(1, days_before_yesterday(3), quantity=5),
            make_receipt(1, days_before_yesterday(2), quantity=5, inbound_id="IN1b"),
        ],
    )
    metric_columns = ("receipt_rows", "requested_units", "received_units", "fulfilment")
    assert collect_sorted_rows(order_fulfilment(spark, folder), *metric_columns) == [
        (2, 20, 10, 0.5)
    ]
    assert collect_sorted_rows(
        order_fulfilment(spark, folder, count_lines_once=True), *metric_columns
    ) == [(2, 10, 10, 1.0)]


def test_latest_request_breaks_date_ties_by_request_number(spark, tables):
    folder = tables(
        purchase_requests=[
            request(1, days_before_yesterday(1)),
            request(2, days_before_yesterday(1)),
            request(3, YESTERDAY, status=2),
        ],
        request_lines=[line(1, quantity=99), line(2, quantity=3), line(3)],
    )
    latest = get_single_row(
        latest_purchase_documents(spark, folder), f"as_of = '{YESTERDAY}'"
    )
    assert (
        latest["last_pr_id"],
        latest["incoming_stock"],
        latest["last_rejected_date"],
    ) == ("PR2", 3, None)


def test_purchase_is_open_from_start_date_until_day_before_receipt(spark, tables):
    folder = tables(
        purchase_requests=[
            request(1, days_before_yesterday(5)),
            request(2, days_before_yesterday(9), status=6),
            request(3, days_before_yesterday(9), status=2),
        ],
        request_lines=[line(1), line(1, quantity=2), line(2), line(3)],
        purchase_orders=[
            make_order(1, days_before_yesterday(5)),
            make_order(2, days_before_yesterday(4)),
        ],
        receipt_lines=[
            make_receipt(1, days_before_yesterday(3)),
            make_receipt(2, days_before_yesterday(2)),
        ],
    )
    assert collect_sorted_rows(
        open_purchase_days(spark, folder),
        "open_date",
        "open_requests",
        "oldest_pr_date",
    ) == [
        (days_before_yesterday(5), 1, days_before_yesterday(5)),
        (days_before_yesterday(4), 2, days_before_yesterday(9)),
        (days_before_yesterday(3), 1, days_before_yesterday(9)),
    ]


def documents(spark, folder):
    tables = SourceTables.from_folder(spark, folder)
    return [
        tables[name]
        for name in (
            "purchase_requests",
            "request_lines",
            "purchase_orders",
            "receipt_lines",
        )
    ]


@pytest.mark.parametrize("task_rows", [1, 3])
def test_splitting_join_keys_preserves_results(spark, awkward_dir, task_rows):
    chain_df = operators.purchase_chain(
        *documents(spark, awkward_dir), task_rows=task_rows
    )
    assert_matches_sql(chain_df, awkward_dir, crosscheck_sql("purchase_chain"))


def test_building_chain_triggers_no_spark_jobs(spark, awkward_dir):
    with jobs_started(spark) as jobs:
        get_physical_plan(purchase_chain(spark, awkward_dir))
    assert jobs == []


@pytest.mark.parametrize(
    "crowded", ["request_lines", "purchase_orders", "receipt_lines"]
)
def test_skewed_request_key_is_spread_across_partitions(spark, tables, crowded):
    rows_by_table = dict(
        request_lines=[line(1)],
        purchase_orders=[make_order(1, days_before_yesterday(8))],
        receipt_lines=[make_receipt(1, days_before_yesterday(2))],
    )
    id_column = {
        "request_lines": "sku_id",
        "purchase_orders": "order_id",
        "receipt_lines": "inbound_id",
    }[crowded]
    rows_by_table[crowded] += [
        rows_by_table[crowded][0] | {id_column: str(number)} for number in range(3999)
    ]
    folder = tables(
        purchase_requests=[request(1, days_before_yesterday(9))], **rows_by_table
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, shuffle_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        chain_df = operators.purchase_chain(*documents(spark, folder), task_rows=100)
        assert_matches_sql(chain_df, folder, crosscheck_sql("purchase_chain"))
        shuffle_sizes = [
            shuffle.partition_bytes
            for shuffle in collect_shuffle_stats(chain_df.select("*"))
        ]
    large_shuffles = [
        partition_bytes
        for partition_bytes in shuffle_sizes
        if sum(partition_bytes) > 20_000
    ]
    assert large_shuffles and all(
        max(partition_bytes) < sum(partition_bytes) / 5
        for partition_bytes in large_shuffles
    )


@pytest.mark.parametrize("countries", [["TH"], ["ID", "VN"], ["nowhere"]])
def test_filtering_sources_by_country_matches_filtering_full_chain(
    spark, awkward_dir, countries
):
    chain_df = whole_chain(
        SourceTables.from_folder(spark, awkward_dir).of_countries(countries)
    )
    expected_sql = f"SELECT * FROM ({crosscheck_sql('purchase_chain')}) WHERE list_contains({countries}, country)"
    assert_matches_sql(chain_df, awkward_dir, expected_sql)


def test_country_filter_prunes_tables_without_country_column_before_shuffle(
    spark, tables
):
    request_ids = range(5000)
    folder = tables(
        purchase_requests=[
            request(
                request_id,
                days_before_yesterday(9),
                country="ID" if request_id % 100 else "TH",
            )
            for request_id in request_ids
        ],
        request_lines=[line(request_id) for request_id in request_ids],
        purchase_orders=[
            make_order(request_id, days_before_yesterday(8))
            for request_id in request_ids
        ],
        receipt_lines=[
            make_receipt(request_id, days_before_yesterday(2))
            for request_id in request_ids
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with jobs_started(spark) as jobs:
            thai_chain_df = whole_chain(
                SourceTables.from_folder(spark, folder).of_countries(["TH"])
            )
        assert jobs == []
        assert (
            max(shuffle.records for shuffle in collect_shuffle_stats(thai_chain_df))
            <= 110
        )
    assert collect_sorted_rows(thai_chain_df, "inbound_id") == sorted(
        (f"IN{request_id}",) for request_id in request_ids[::100]
    )
