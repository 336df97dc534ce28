import math
import random
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from shelfline import cli
from shelfline.keys import SKU
from shelfline.sources.bucketed import BucketedFeed
from shelfline.sources.folders import (
    ScratchWorkspace,
    materialise,
    create_scratch_folder,
)
from shelfline.sources.formats import PARQUET, csv_format, read_extract_files
from shelfline.sources.layouts import SchemaMismatchError
from shelfline.sources.stored import ChangelogTable, PartitionedTable
from shelfline.sources.tables import SourceTables
from tests.support import (
    YESTERDAY,
    files_below,
    get_single_row,
    get_physical_plan,
    collect_sorted_rows,
    stock,
)

EXTRACT_SCHEMA = "id bigint, day date, name string"


def create_weekly_units_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(country, week, units)")


def test_source_tables_normalize_country_column_and_read_nan_as_null(spark, tables):
    row = get_single_row(
        SourceTables.from_folder(
            spark, tables(daily_stock=[stock(YESTERDAY, math.nan)])
        )["daily_stock"]
    )
    assert (row["country"], row["sales"]) == ("ID", None)


def test_catalog_routes_support_renamed_and_per_country_tables(spark):
    categories_df = spark.sql(
        "SELECT 'Home' AS CAT_CLUSTER, 'ID' AS Country, 1 AS catid, 0 AS extra"
    )
    categories_df.createOrReplaceGlobalTempView("cats")
    for country_code, item_id in (("id", 1), ("th", 2)):
        flash_sale_df = spark.sql(
            f"SELECT {item_id}L AS itemid, 0L AS modelid, 5D AS stock, 9L AS start_time"
        )
        flash_sale_df.createOrReplaceGlobalTempView(f"flash_{country_code}")
    routes = "--route category_map cats --route flash_sale_stock flash_{country}"
    arguments = cli.parse_arguments(
        f"--database global_temp {routes} --countries ID TH --output unused".split()
    )
    catalog = cli.source_tables(spark, arguments)
    assert get_single_row(catalog["category_map"]) == {
        "catid": 1,
        "country": "ID",
        "cat_cluster": "Home",
    }
    assert collect_sorted_rows(catalog["flash_sale_stock"], "country", "itemid") == [
        ("ID", 1),
        ("TH", 2),
    ]


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    spark.sql("SELECT 'one' AS catid, 'ID' AS country").write.parquet(
        str(tmp_path / "category_map.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="catid should be bigint but is string; cat_cluster .* is missing",
    ):
        SourceTables.from_folder(spark, str(tmp_path)).check_schema("category_map")


def test_extract_columns_are_matched_by_header_name(spark, tmp_path):
    csv_text = '\ufeff,NAME,Day,ID\r\n0," a ""b"", c\\",2024-05-19,9007199254740993\r\n1,n.a.,,2\r\n'
    (tmp_path / "extract.csv").write_bytes(csv_text.encode())
    assert collect_sorted_rows(
        read_extract_files(spark, str(tmp_path), EXTRACT_SCHEMA)
    ) == [
        (2, None, "n.a."),
        (9007199254740993, date(2024, 5, 19), ' a "b", c\\'),
    ]
    assert (
        get_single_row(
            read_extract_files(spark, str(tmp_path), EXTRACT_SCHEMA, "n.a."), "id = 2"
        )["name"]
        is None
    )


@pytest.mark.parametrize(
    "second_file", ["id,name,day\n2,,\n", "id,day,name\nsecond,,\n"]
)
def test_extract_read_fails_on_header_or_type_mismatch(spark, tmp_path, second_file):
    (tmp_path / "a.csv").write_text("id,day,name\n1,,first\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_extract_files(spark, str(tmp_path), EXTRACT_SCHEMA).collect()


@pytest.mark.parametrize("null_token", ["", "n.a."])
def test_csv_round_trip_preserves_arbitrary_strings(spark, output, null_token):
    # Generate random strings from characters that CSV tools often mishandle.
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('"",,\\\r\n \t\x00\x1a#\'aé😀', k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    rows = [
        (text, "ID", index, text)
        for index, text in enumerate([*texts, None, "x" * 50_000])
    ]
    table = PartitionedTable(output, file_format=csv_format(null_token))
    table.replace(
        spark.createDataFrame(
            rows, "head string, country string, number int, tail string"
        )
    )
    assert sorted(table.read().collect(), key=lambda row: row.number) == rows


def test_csv_round_trip_preserves_microsecond_timestamps(spark, output):
    df = spark.sql(
        "SELECT 'ID' AS country, timestamp_micros(1716163200123456) AS loaded_at"
    )
    table = PartitionedTable(output, file_format=csv_format())
    table.replace(df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


@pytest.mark.parametrize("file_format", [PARQUET, csv_format()], ids=["parquet", "csv"])
def test_replace_overwrites_only_selected_partitions(spark, output, file_format):
    table = PartitionedTable(output, ["country", "week"], file_format)
    table.replace(
        create_weekly_units_df(
            spark, ("ID", 1, 1), ("ID", 2, 1), ("TH", 1, 1), ("VN", 1, 1)
        )
    )
    (Path(output.path) / "_notes.txt").write_text("not part of the table")
    vn_files_before = files_below(output / "country=VN")
    table.replace(create_weekly_units_df(spark, ("ID", 1, 2)), country=["ID", "TH"])
    assert collect_sorted_rows(table.read()) == [("ID", 1, 2), ("VN", 1, 1)]
    assert files_below(output / "country=VN") == vn_files_before
    assert output.contains("_notes.txt")


def test_replace_does_not_overwrite_externally_written_partitions(spark, output):
    create_weekly_units_df(spark, ("ID", 1, 1)).write.partitionBy("country").parquet(
        output.path
    )
    files_before = files_below(output)
    with pytest.raises(FileExistsError):
        PartitionedTable(output).replace(create_weekly_units_df(spark, ("ID", 1, 2)))
    assert files_below(output) == files_before


def test_failed_replace_preserves_existing_rows(spark, output):
    table = PartitionedTable(output)
    table.replace(create_weekly_units_df(spark, ("ID", 1, 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            create_weekly_units_df(spark, ("ID", 1, 2)).filter(
                "assert_true(rand() < 0, 'stopped') IS NULL"
            )
        )
    assert collect_sorted_rows(table.read()) == [("ID", 1, 1)]


def test_empty_reads_preserve_schema(spark, output):
    table = PartitionedTable(output)
    df = create_weekly_units_df(spark, ("ID", 1, 1))
    table.replace(df.limit(0))
    for result_df in (table.read(), table.read(country=["TH"]), table.read(country=[])):
        assert (result_df.dtypes, result_df.count()) == (df.dtypes, 0)


def test_append_ignores_temporary_files_from_failed_append(spark, output):
    create_weekly_units_df(spark, ("ID", 1, 1)).write.partitionBy("country").parquet(
        f"{output.path}/_temporary/0/task_0_0000_m_000000"
    )
    table = PartitionedTable(output)
    table.append(create_weekly_units_df(spark, ("ID", 1, 1)))
    assert collect_sorted_rows(table.read()) == [("ID", 1, 1)]


def test_partition_values_are_not_interpreted_as_globs_or_paths(spark, output):
    table = PartitionedTable(output)
    table.replace(
        create_weekly_units_df(
            spark, ("ID", 1, 1), ("*", 1, 1), ("a,b/{c}", 1, 1), ("01", 1, 1)
        )
    )
    table.replace(
        create_weekly_units_df(spark, ("a,b/{c}", 1, 2)),
        country=["*", "a,b/{c}", "../.."],
    )
    assert collect_sorted_rows(table.read()) == [
        ("01", 1, 1),
        ("ID", 1, 1),
        ("a,b/{c}", 1, 2),
    ]
    assert collect_sorted_rows(table.read(country=["a,b/{c}", "?D"])) == [
        ("a,b/{c}", 1, 2)
    ]


def test_changelog_tolerates_failed_and_replayed_batches_and_read_has_no_side_effects(
    spark, output
):
    table = ChangelogTable(output, "country string, week int, units int", ["country"])
    assert table.read().isEmpty() and table.consolidate() == []
    table.append(
        create_weekly_units_df(spark, ("ID", 1, 5), ("TH", 1, 5), ("VN", 1, 5)), 9
    )
    with pytest.raises(Exception, match="lost"):
        table.append(
            create_weekly_units_df(spark, ("ID", 1, 6)).filter(
                "assert_true(rand() < 0, 'lost') IS NULL"
            ),
            10,
        )
    files_before = files_below(output)
    assert collect_sorted_rows(table.read(), "units") == [(5,)] * 3
    assert files_below(output) == files_before
    table.append(create_weekly_units_df(spark, ("ID", 2, 7)), 10)
    table.append(create_weekly_units_df(spark, ("ID", 2, 7), ("TH", 2, 0)), 10)
    expected = [("ID", 2, 7), ("TH", 2, 0), ("VN", 1, 5)]
    assert collect_sorted_rows(table.read()) == expected
    assert [folder.path for folder in table.consolidate()] == [
        f"{output.path}/batch_id=9"
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(
            table.read(lambda changes_df: changes_df.filter("batch_id = 10"))
        )
        == expected
    )


@pytest.mark.parametrize("buckets", [3, 4, 0])
def test_bucketed_feed_overwrites_by_country_and_keeps_initial_bucket_count(
    spark, tables, output, buckets
):
    countries = ["ID", "TH", "VN"]
    rows = [
        stock(YESTERDAY, sku_id=f"{item_id}_0", grass_region=country)
        for item_id in range(20)
        for country in countries
    ]
    feed_df = SourceTables.from_folder(spark, tables(daily_stock=rows))["daily_stock"]
    BucketedFeed(output).save(feed_df, countries, buckets)
    vn_files_before = files_below(output / "country=VN")
    BucketedFeed(output).save(
        feed_df.filter("country = 'ID' AND sku_id < '2'"), ["ID", "TH"], 7
    )
    assert (
        files_below(output / "country=VN") == vn_files_before
        and BucketedFeed(output).buckets == buckets
    )
    with BucketedFeed(output).opened(["ID", "TH", "PH"]) as saved_df:
        assert collect_sorted_rows(saved_df, *feed_df.columns) == collect_sorted_rows(
            feed_df.filter("country = 'ID' AND sku_id < '2'")
        )
        assert ("Exchange" in get_physical_plan(saved_df.groupBy(*SKU).count())) == (
            buckets == 0
        )


def test_bucketed_feed_deduplicates_rows_and_counts_duplicates(spark, tables, output):
    feed_df = SourceTables.from_folder(
        spark, tables(daily_stock=[stock(YESTERDAY)] * 5000)
    )["daily_stock"]
    BucketedFeed(output).save(feed_df, ["ID"], 4)
    assert collect_sorted_rows(BucketedFeed(output).read(), "sku_id", "delivered") == [
        ("1_0", 5000)
    ]


def test_database_option_enables_hive_catalog():
    def get_session_settings(source_flag):
        return cli.session_settings(
            cli.parse_arguments([source_flag, "retail", "--output", "unused"])
        )

    assert get_session_settings("--database") == {
        "spark.sql.catalogImplementation": "hive"
    }
    assert get_session_settings("--tables") == {}


def test_scratch_workspace_cleans_up_only_its_own_tables(spark):
    with ScratchWorkspace(spark, "test") as workspace:
        stored_df = workspace.store(spark.range(5).repartition(2), "numbers")
        materialised_df = materialise(stored_df, "test")
        scratch_files = [
            Path(uri.removeprefix("file:")) for uri in stored_df.inputFiles()
        ]
        assert all(path.exists() for path in scratch_files)
    assert scratch_files and not any(path.exists() for path in scratch_files)
    assert materialised_df.count() == 5


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    first_folder = create_scratch_folder(spark, "test")
    second_folder = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_folder.path != second_folder.path and first_folder.path.startswith(
        checkpoint_dir
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialise(spark.range(3), "test").inputFiles()
    )
