"""Test the generic operators against simple reference implementations that do not scale."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.bloom import BloomFilter
from shelfline.operators.graph import connected_components
from shelfline.operators.hot_keys import HotKeys, explode_arrays
from shelfline.operators.ranking import with_running_totals
from shelfline.operators.relational import outer_join_feeds, first_row_per_key, lookup
from shelfline.operators.salting import salted_left_join, with_group_measures
from shelfline.queries.purchasing import supplier_sourcing_groups
from tests.support import (
    data_dir,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    run_reference_sql,
)

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def create_skewed_df(spark, num_rows):
    """Create a skewed DataFrame in which every third row has key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id AS child"
    )


def nest_and_unnest(parents_df, children_df, keys, task_rows):
    return explode_arrays(
        HotKeys.of(children_df, keys, task_rows).nest(
            parents_df, children_df, "children"
        ),
        "children",
    ).drop("salt")


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def reference_connected_components(groups):
    """Merge overlapping groups into components and map each member to the smallest member of its component."""
    components = []
    for group in map(set, groups):
        overlapping = [other for other in components if other & group]
        components = [other for other in components if not other & group] + [
            group.union(*overlapping)
        ]
    return {member: min(group) for group in components for member in group}


@pytest.mark.parametrize("task_rows", [1, 7, 10_000])
def test_nest_and_unnest_matches_left_join_to_distinct_children(spark, task_rows):
    parents_df = spark.sql(
        "VALUES (0L, 'a'), (0L, 'b'), (1L, 'c'), (-1L, 'd'), (-2L, 'e'), (NULL, 'f') AS t(key, parent)"
    )
    duplicates_df = spark.range(60).selectExpr(
        "IF(id % 2 = 0, -2L, NULL) AS key", "CAST(NULL AS bigint) AS child"
    )
    children_df = create_skewed_df(spark, 900).union(duplicates_df)
    expected_df = parents_df.join(children_df.distinct(), "key", "left")
    assert collect_sorted_rows(
        nest_and_unnest(parents_df, children_df, ["key"], task_rows)
    ) == collect_sorted_rows(expected_df)


def test_nest_spreads_hot_key_across_partitions(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = nest_and_unnest(
            spark.range(1000).toDF("key"),
            create_skewed_df(spark, 30_000),
            ["key"],
            task_rows=200,
        )
        sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 30_000
    assert max(sizes) < 30_000 / 8


def test_nest_does_not_replicate_parents_for_duplicate_children(spark):
    parents_df = spark.range(300_000).selectExpr("id * 0 AS key", "id AS parent")
    duplicates_df = spark.range(300_000).selectExpr("id * 0 AS key", "id * 0 AS child")
    assert (
        nest_and_unnest(parents_df, duplicates_df, ["key"], task_rows=1).count()
        == 300_000
    )
    assert HotKeys.of(duplicates_df, ["key"], task_rows=2).parts.isEmpty()


def test_hot_key_with_tiny_fraction_of_rows_is_salted(spark):
    children_df = spark.range(0, 20_000_000, 1, 8).selectExpr(
        "IF(id % 10000 = 0, -1, id DIV 5) AS key", "id AS child"
    )
    hot_keys = HotKeys.of(children_df, ["key"], task_rows=1900)
    assert collect_sorted_rows(hot_keys.parts, "key") == [(-1,)]
    sizes = [
        size
        for _, size in hot_keys.deal(children_df.filter("key = -1"))
        .groupBy("salt")
        .count()
        .collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 1900


def test_keys_just_over_limit_are_salted_and_small_keys_are_not(spark):
    hot_keys_df = spark.range(0, 1000 * 2001, 1, 8).selectExpr(
        "id % 1000 AS key", "id AS child"
    )
    small_keys_df = spark.range(1000 * 400).selectExpr(
        "1000 + id % 1000 AS key", "id AS child"
    )
    children_df = hot_keys_df.union(small_keys_df)
    nested_df = HotKeys.of(children_df, ["key"], task_rows=2000).nest(
        spark.range(2000).toDF("key"), children_df, "children"
    )
    stats = nested_df.selectExpr(
        "max(size(children))", "sum(size(children))", "count_if(key >= 1000)"
    ).first()
    assert stats[0] <= 2000 and stats[1:] == (2_401_000, 1000)


def test_salted_joins_match_unsalted_results_and_split_hot_key(spark):
    df = create_skewed_df(spark, 30_000).withColumn("key", F.expr("nullif(key, 1)"))
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        joined_df = salted_left_join(df, lookup_df, ["key"], ["child"])
        totals_df = with_group_measures(
            df, ["key"], [F.sum("child").alias("total")], ["child"]
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        assert collect_sorted_rows(totals_df) == collect_sorted_rows(
            df.select("*", F.sum("child").over(Window.partitionBy("key")))
        )
        assert (
            max(get_partition_sizes(joined_df) + get_partition_sizes(totals_df))
            < 30_000 / 8
        )


@pytest.mark.parametrize(
    "words, most_strangers", [(1, 90_000), (2048, 1000), (1 << 20, 5)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = spark.range(100_000).selectExpr(
        "string(nullif(id, 0)) AS key", "id % 10 = 0 AS is_member"
    )
    bloom = BloomFilter(df.filter("is_member"), ["key"], words)
    true_positives, false_positives = (
        bloom.keep(df)
        .selectExpr("count_if(is_member)", "count_if(NOT is_member)")
        .first()
    )
    assert true_positives == 10_000 and false_positives <= most_strangers
    assert (
        bloom.reject(df).count()
        == bloom.mark(df, "kept").filter("NOT kept").count()
        == 90_000 - false_positives
    )
    assert bloom._words.count() <= min(words, true_positives)


def test_bloom_filter_matches_keys_across_integer_types(spark):
    assert (
        BloomFilter(spark.range(50), ["id"])
        .keep(spark.range(50).selectExpr("int(id) AS id"))
        .count()
        == 50
    )


def test_lookup_allows_aqe_to_split_skewed_partition(spark):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF | low_skew_threshold_conf):
        df = create_skewed_df(spark, 60_000)
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_first_row_per_key_keeps_one_whole_row_with_nulls_last(spark):
    df = spark.sql(
        "VALUES (1, NULL, 'a'), (1, 5, NULL), (1, 5, 'z'), (2, NULL, 'b') AS t(key, rank, rest)"
    )
    assert collect_sorted_rows(first_row_per_key(df, ["key"], ["rank"])) == [
        (1, 5, "z"),
        (2, None, "b"),
    ]


def test_outer_join_feeds_is_deduplicated_full_join(spark):
    left_df = spark.sql("VALUES (1, 'a'), (1, 'a'), (2, NULL) AS t(key, text)")
    right_df = spark.sql("VALUES (1, 7), (3, 8), (3, 8) AS t(key, number)")
    assert collect_sorted_rows(outer_join_feeds(["key"], left_df, right_df)) == [
        (1, "a", 7),
        (2, None, None),
        (3, None, 8),
    ]


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 10 = 0, 'TH', 'ID') AS country", "id % 7 AS amount"
    )
    order_by = [F.desc("amount"), F.asc("id")]
    country_window = Window.partitionBy("country")
    expected_df = df.select(
        "id",
        F.row_number().over(country_window.orderBy(*order_by)),
        F.sum("amount").over(country_window.orderBy(*order_by)),
        F.sum("amount").over(country_window),
    )
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        ranked_df = with_running_totals(df, ["country"], order_by, "amount")
        assert len(ranked_df.inputFiles()) == 16
        assert collect_sorted_rows(
            ranked_df, "id", "rank", "running_total", "group_total"
        ) == collect_sorted_rows(expected_df)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_sourcing_groups_match_brute_force_search(spark, awkward_dir, source):
    folder = awkward_dir if source == "awkward" else data_dir("sf0.01")
    country_by_supplier = dict(
        run_reference_sql(folder, "SELECT supplier_id, country FROM supplier_master")[1]
    )
    suppliers_by_sku = {}
    for sku_id, supplier in run_reference_sql(
        folder, "SELECT sku_id, supplier_id FROM supplier_skus"
    )[1]:
        if supplier in country_by_supplier:
            suppliers_by_sku.setdefault(
                (country_by_supplier[supplier], sku_id), set()
            ).add(supplier)
    roots = reference_connected_components(
        [*suppliers_by_sku.values(), *([supplier] for supplier in country_by_supplier)]
    )
    expected = [
        (
            supplier,
            country_by_supplier[supplier],
            root,
            sum(other == root for other in roots.values()),
            sum(
                roots[min(suppliers)] == root for suppliers in suppliers_by_sku.values()
            ),
            sum(suppliers == {supplier} for suppliers in suppliers_by_sku.values()),
        )
        for supplier, root in roots.items()
    ]
    assert collect_sorted_rows(supplier_sourcing_groups(spark, folder)) == sorted(
        expected
    )
