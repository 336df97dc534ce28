"""Tests for catalog and regional source tables, including partition pruning and pushdown."""

import re
import uuid
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfline.jobs.catalog import (
    catalog_manifest,
    run_from_catalog,
    store_sources,
    stored_countries,
)
from shelfline.jobs.loads import load_regional_bookings
from shelfline.plans.extracts import whole_chain
from shelfline.plans.inputs import RunInputs
from shelfline.plans.snapshot import snapshot
from shelfline.queries.arguments import RUN_DATE
from shelfline.queries.crosscheck import crosscheck_sql
from shelfline.sources.catalog import CatalogTable
from shelfline.sources.folders import Folder
from shelfline.sources.footers import read_max_by_partition
from shelfline.sources.layouts import SchemaMismatchError
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.tables import SourceTables, build_regional_route
from tests.support import (
    CALENDAR,
    days_before_yesterday,
    assert_same_rows,
    files_below,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    run_reference_sql,
    stock,
)

LARGE_ID = 9_007_199_254_740_993
UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def create_database(spark, path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{path}'")
    return name


def get_file_scans(df):
    return [line for line in get_physical_plan(df).splitlines() if "FileScan" in line]


@pytest.fixture
def database(spark, output):
    return create_database(spark, output.path)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    """Create a database populated with the source tables and return its name and folder."""
    folder = Folder(spark, str(tmp_path_factory.mktemp("database")))
    database = create_database(spark, folder.path)
    store_sources(SourceTables.from_folder(spark, awkward_dir), database)
    return database, folder


def test_stored_sources_preserve_all_rows_including_duplicates(
    spark, awkward_dir, stored
):
    file_tables = SourceTables.from_folder(spark, awkward_dir)
    catalog_tables = SourceTables.from_catalog(spark, stored[0])
    for name in SOURCE_SCHEMAS:
        assert sorted(map(str, catalog_tables.raw(name).collect())) == sorted(
            map(str, file_tables.raw(name).collect())
        )


def test_country_filter_prunes_partitions_in_all_source_tables(spark, stored):
    tables = SourceTables.from_catalog(spark, stored[0]).of_countries(["TH"])
    result_df = snapshot(RunInputs.from_tables(tables, CALENDAR))
    scanned_partitions = {
        tuple(path.split("/")[-3:-1]) for path in result_df.inputFiles()
    }
    assert {table for table, _ in scanned_partitions} == SOURCE_SCHEMAS.keys()
    assert {partition for _, partition in scanned_partitions} == {
        "grass_region=TH",
        "country=TH",
    }


def test_documents_partitioned_by_country_skip_bloom_filter(spark, awkward_dir, stored):
    file_tables = SourceTables.from_folder(spark, awkward_dir)
    catalog_tables = SourceTables.from_catalog(spark, stored[0])
    assert "bloom_word" in get_physical_plan(
        whole_chain(file_tables.of_countries(["TH"]))
    )
    assert "bloom_word" not in get_physical_plan(
        whole_chain(catalog_tables.of_countries(["TH"]))
    )


def test_per_country_runs_match_reference_and_preserve_other_partitions(
    spark, awkward_dir, stored
):
    database, folder = stored
    run_from_catalog(spark, database, RUN_DATE, ["TH"])
    th_file_mtimes = {
        path: mtime for path, mtime in files_below(folder).items() if "=TH" in str(path)
    }
    run_from_catalog(
        spark, database, RUN_DATE, stored_countries(spark, database) - {"TH"}
    )
    assert th_file_mtimes.items() <= files_below(folder).items()
    for name in ("purchase_chain", "availability_snapshot"):
        columns, expected = run_reference_sql(awkward_dir, crosscheck_sql(name))
        assert_same_rows(
            collect_sorted_rows(spark.table(f"{database}.{name}"), *columns), expected
        )

    manifest = collect_sorted_rows(catalog_manifest(spark, database))
    store_sources(SourceTables.from_folder(spark, awkward_dir), database)
    run_from_catalog(spark, database, RUN_DATE, ["TH"])
    assert collect_sorted_rows(catalog_manifest(spark, database)) == manifest


def test_replace_clears_partitions_without_new_rows_and_preserves_data_on_failure(
    spark, database
):
    table = CatalogTable(spark, f"{database}.units")
    df = spark.sql(
        """VALUES (1, 'ID'), (2, "a'b/c"), (3, 'VN'), (4, NULL), (5, '01') AS t(units, country)"""
    )
    table.replace(df)
    table.replace(
        df.filter("country = 'ID'").withColumn("units", F.lit(9)), ["ID", "a'b/c", "PH"]
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(df.filter("assert_true(rand() < 0, 'stopped') IS NULL"))
    assert collect_sorted_rows(table.read()) == [
        (3, "VN"),
        (4, None),
        (5, "01"),
        (9, "ID"),
    ]
    table.replace(df.limit(0))
    assert table.read().isEmpty()


def test_replace_does_not_overwrite_table_it_does_not_own(spark, database):
    df = spark.sql("SELECT 1 AS units, 'ID' AS country")
    df.write.partitionBy("country").saveAsTable(f"{database}.theirs")
    with pytest.raises(FileExistsError):
        CatalogTable(spark, f"{database}.theirs").replace(df.limit(0))
    assert spark.table(f"{database}.theirs").count() == 1


@pytest.fixture
def regional(spark, tmp_path):
    """Return a function that writes one bookings table per country from column data and returns their folder."""

    def write_regional_tables(**columns_by_country):
        for country, columns in columns_by_country.items():
            pq.write_table(
                pa.table(columns),
                tmp_path / f"flash_sale_stock_{country.lower()}.parquet",
            )
        return Folder(spark, str(tmp_path))

    return write_regional_tables


def make_booking_columns(**overrides):
    return dict(itemid=[1], modelid=[0], stock=[5.0], start_time=[9]) | overrides


def test_loads_regional_tables_with_different_schemas(regional):
    folder = regional(
        ID=dict(reversed(make_booking_columns().items())),
        TH={
            name.upper(): values
            for name, values in make_booking_columns(itemid=[2]).items()
        },
        MY={"promotion": ["flash"], "grass_region": ["elsewhere"]}
        | make_booking_columns(itemid=[3.0], stock=[Decimal("5.5")]),
        VN=make_booking_columns(itemid=pa.array([4], pa.int16()), promotion=[1]),
        PH=dict(
            itemid=[str(LARGE_ID), f"{LARGE_ID}.0"],
            modelid=["", None],
            stock=["0", None],
            start_time=[0, None],
        ),
    )
    assert collect_sorted_rows(
        load_regional_bookings(folder, ["ID", "TH", "MY", "VN", "PH"])
    ) == [
        ("ID", 1, 0, 5.0, 9),
        ("MY", 3, 0, 5.5, 9),
        ("PH", LARGE_ID, None, None, None),
        ("PH", LARGE_ID, None, 0.0, 0),
        ("TH", 2, 0, 5.0, 9),
        ("VN", 4, 0, 5.0, 9),
    ]
    assert load_regional_bookings(folder, []).isEmpty()


def test_missing_column_raises_only_for_requested_countries(regional):
    folder = regional(
        ID=make_booking_columns(), TH={"itemid": [1], "modelid": [0], "start_time": [9]}
    )
    with pytest.raises(
        SchemaMismatchError, match="flash_sale_stock_th lacks the columns stock"
    ):
        load_regional_bookings(folder, ["ID", "TH"])
    assert collect_sorted_rows(load_regional_bookings(folder, ["ID"])) == [
        ("ID", 1, 0, 5.0, 9)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("itemid", ["12 pcs", "12.5", 12.5, 1e30])
def test_load_fails_on_lossy_id_cast(spark, regional, itemid, ansi):
    folder = regional(ID=make_booking_columns(itemid=[itemid]))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            Exception, match="flash_sale_stock_id: itemid should be bigint but holds 1"
        ):
            load_regional_bookings(folder, ["ID"]).collect()


def test_single_country_scans_one_regional_table_with_predicate_pushdown(
    spark, database
):
    df = spark.sql(
        "SELECT 1L AS itemid, 0L AS modelid, 5D AS stock, 9999999999L AS start_time"
    )
    df.selectExpr("'flash' AS promotion", *reversed(df.columns)).write.saveAsTable(
        f"{database}.flash_id"
    )
    df.selectExpr("*", "1 AS promotion").write.saveAsTable(f"{database}.flash_th")
    routes = {
        "flash_sale_stock": build_regional_route(
            "flash_{country}", ["ID", "TH", "not_there"]
        )
    }
    tables = SourceTables.from_catalog(spark, database, routes)
    campaign_df = RunInputs.from_tables(tables, CALENDAR, ["TH"]).extract("campaign")
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        (scan,) = get_file_scans(campaign_df)
    assert "flash_th" in scan and "GreaterThanOrEqual(start_time," in scan
    assert collect_sorted_rows(
        tables.of_countries(["ID", "TH"])["flash_sale_stock"], "country"
    ) == [("ID",), ("TH",)]


LATEST_DATES = [("ID", days_before_yesterday(1)), ("TH", days_before_yesterday(3))]


@pytest.fixture
def feed(spark, tables):
    rows = [
        stock(days_before_yesterday(5)),
        stock(days_before_yesterday(1), contract_type="C2C"),
        stock(days_before_yesterday(3), grass_region="TH"),
    ]
    return SourceTables.from_folder(spark, tables(daily_stock=rows))


@pytest.mark.parametrize(
    "layout, pushed",
    [
        (["grass_region"], r"MAX\(grass_date\)"),
        (["grass_date", "grass_region"], r"COUNT\(\*\)"),
    ],
)
def test_latest_dates_of_partitioned_feed_use_parquet_footers(
    spark, feed, output, caplog, layout, pushed
):
    folder = output / "daily_stock.parquet"
    original_conf = spark.conf.getAll
    feed.raw("daily_stock").write.partitionBy(*layout).parquet(folder.path)
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(
            read_max_by_partition(
                folder, SOURCE_SCHEMAS["daily_stock"], "grass_region", "grass_date"
            )
        )
    assert re.search(rf"PushedAggregation: \[[^\]]*{pushed}", plan)
    partitioned_tables = SourceTables.from_folder(spark, output.path)
    latest_df = partitioned_tables.latest_dates("daily_stock")
    assert (
        collect_sorted_rows(latest_df)
        == collect_sorted_rows(feed.latest_dates("daily_stock"))
        == LATEST_DATES
    )
    assert not get_file_scans(latest_df) and not caplog.text
    assert (
        spark.conf.getAll.keys() - original_conf.keys() <= UNTRUNCATED_PLAN_CONF.keys()
    )
    assert (
        collect_sorted_rows(
            partitioned_tables.of_countries(["TH"]).latest_dates("daily_stock")
        )
        == LATEST_DATES[1:]
    )
    filtered_tables = partitioned_tables.restricted(
        "daily_stock", F.col("grass_date") < days_before_yesterday(4)
    )
    assert collect_sorted_rows(filtered_tables.latest_dates("daily_stock")) == [
        ("ID", days_before_yesterday(5))
    ]


def test_latest_dates_of_catalog_feed_use_parquet_footers(spark, awkward_dir, stored):
    latest_df = SourceTables.from_catalog(spark, stored[0]).latest_dates("daily_stock")
    assert not get_file_scans(latest_df)
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        SourceTables.from_folder(spark, awkward_dir).latest_dates("daily_stock")
    )


def test_latest_dates_handle_missing_statistics_and_empty_files(spark, tmp_path):
    for country, days in (
        ("ID", [days_before_yesterday(5), days_before_yesterday(1)]),
        ("TH", [days_before_yesterday(3)]),
        ("VN", []),
    ):
        path = tmp_path / f"daily_stock.parquet/grass_region={country}/part.parquet"
        path.parent.mkdir(parents=True)
        pq.write_table(
            pa.table({"grass_date": pa.array(days, pa.date32())}),
            path,
            write_statistics=False,
        )
    assert (
        collect_sorted_rows(
            SourceTables.from_folder(spark, str(tmp_path)).latest_dates("daily_stock")
        )
        == LATEST_DATES
    )
