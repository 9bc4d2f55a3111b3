"""Check shared operators against brute force on skewed data (one key has a third of the rows)."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.operators import id_order
from rollbook.operators.graphs import ancestors, connected_components
from rollbook.operators.joins import salted_join, lookup_join
from rollbook.operators.merge import diff_rows
from rollbook.operators.ranking import (
    count_greater,
    add_group_row_numbers,
    add_row_numbers,
    range_join,
)
from rollbook.operators.sizing import broadcast_if_small, estimate_sort_partitions
from tests.support.results import collect_by_key, get_physical_plan, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def create_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key"
    )


def get_largest_partition_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return partition_sizes[-1] / sum(partition_sizes)


def test_lookup_join_splits_skewed_partition_between_aggregations(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
        }
    )
    df = create_skewed_df(spark, 90_000)
    counts_df = df.groupBy("key").count()
    sums_df = (
        lookup_join(df, counts_df, ["key"]).groupBy("key", "count").agg(F.sum("id"))
    )
    assert min(sums_df.collect())["count"] == 30_120
    sums_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, configure, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    left_df = create_skewed_df(spark, 900).coalesce(1)
    right_df = create_skewed_df(spark, 600).withColumnRenamed("id", "other")
    joined_df = salted_join(left_df, right_df, ["key"], spread_by=["id"])
    assert values(joined_df, "id", "other") == values(
        left_df.join(right_df, "key"), "id", "other"
    )
    assert get_largest_partition_share(joined_df) < 0.5


def test_salted_join_does_not_broadcast_large_table_derived_from_small_inputs(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    small_df = create_skewed_df(spark, 900)
    large_df = small_df.join(
        small_df.withColumnRenamed("id", "other").hint("merge"), "key"
    )
    right_df = large_df.select("key", F.xxhash64("id", "other").alias("payload"))
    joined_df = salted_join(
        create_skewed_df(spark, 30_000).filter("id < 3"),
        right_df,
        ["key"],
        spread_by=["id"],
    )
    assert len(joined_df.collect()) == right_df.filter("key < 3").count()
    assert "BuildRight" not in get_physical_plan(joined_df)


def test_broadcasts_only_tables_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    small_df = spark.range(10)
    large_df = spark.range(10_000).filter("id = 1")
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_row_numbers_are_contiguous_and_ties_are_split_across_partitions(spark):
    numbered_df = add_row_numbers(
        create_skewed_df(spark, 24_000).select("key"), [F.desc("key")]
    )
    positions, keys = zip(*values(numbered_df, "position", "key"), strict=True)
    assert positions == tuple(range(24_000))
    assert list(keys) == sorted(keys, reverse=True)
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        < 8_000
    )


def test_group_extents_match_row_positions(spark):
    df = spark.range(10).selectExpr("id", "id % 3 AS key")
    numbered = add_group_row_numbers(df, "key", ["id"])
    extents_df = numbered.extents()
    assert values(extents_df, "key", "group_start", "group_size") == [
        (0, 0, 4),
        (1, 4, 3),
        (2, 7, 3),
    ]
    assert collect_by_key(numbered.rows, "position", "id")[7] == 2


def test_count_greater_matches_brute_force(spark):
    rng = random.Random(1)
    candidates = [rng.randrange(-(1 << 20), 1 << 20) for _ in range(60)] + [
        -1,
        0,
        1 << 17,
    ] * 10
    rows = [(rng.choice("ab"), rng.choice(candidates)) for _ in range(900)]
    probes = [
        (rng.choice("abc"), rng.choice(candidates) - rng.randrange(2))
        for _ in range(200)
    ]
    dfs = (
        spark.createDataFrame(data, "kind string, value bigint")
        for data in (rows, probes)
    )
    assert values(count_greater(*dfs, "kind", "value"), "kind", "value", "greater") == [
        (
            kind,
            probe,
            sum(kind == row_kind and value > probe for row_kind, value in rows),
        )
        for kind, probe in sorted(set(probes))
    ]


def test_count_greater_aggregates_by_band_before_group_window(spark):
    df = spark.range(10).selectExpr("'a' AS kind", "id AS value")
    plan = get_physical_plan(count_greater(df, df, "kind", "value"))
    window_subplan = plan.partition("AS above_band")[2]
    assert re.search(r"HashAggregate\(keys=\[kind#\d+, band#\d+L\]", window_subplan)
    assert "value#" not in window_subplan


def test_range_join_matches_rows_across_chunks(spark):
    numbered_df = spark.range(200_000).withColumnRenamed("id", "position")
    ranges = [(0, 0), (5, 4), (3, 150_000), (199_990, 300_000)]
    result_df = range_join(
        spark.createDataFrame(ranges, "first bigint, last bigint"), numbered_df, 1
    )
    counts_df = result_df.groupBy("first").count()
    assert collect_by_key(counts_df, "first", "count") == {
        0: 1,
        3: 149_998,
        199_990: 10,
    }


def test_id_positions_match_global_sort(spark, monkeypatch):
    monkeypatch.setattr(id_order, "_BUCKET_BITS", 8)
    ids_df = create_skewed_df(spark, 30_000).selectExpr(
        "'all' AS kind", "md5(string(key)) AS sourcedId"
    )
    expected = list(enumerate(values(ids_df, "sourcedId")))
    numbered_df = id_order.with_positions(id_order.sort_by_id(ids_df))
    assert values(numbered_df, "position", "sourcedId") == expected
    positions_df = spark.range(0, 30_000, 97).selectExpr(
        "'all' AS kind", "id AS position"
    )
    result_df = id_order.bucket_ids(ids_df, "kind").ids_at(positions_df)
    assert values(result_df, "position", "sourcedId") == expected[::97]
    assert (
        1
        < estimate_sort_partitions(ids_df)
        < estimate_sort_partitions(spark.range(10**9))
        < estimate_sort_partitions(spark.range(10**10))
    )


def test_diff_rows_uses_null_safe_equality(spark):
    def create_df(rows):
        return spark.createDataFrame(rows, "id int, time int, note string")

    target_df = create_df([(1, None, "old"), (2, None, "old"), (3, 1, "old")])
    source_df = create_df([(1, None, "new"), (2, 1, "new"), (4, 1, "new")])
    assert values(
        diff_rows(target_df, source_df, ["id"], ["time"]), "id", "change", "note"
    ) == [
        (1, "same", "old"),
        (2, "update", "new"),
        (3, "stale", "old"),
        (4, "insert", "new"),
    ]


def test_ancestors_handles_long_chains_and_cycles(spark):
    parents = {node: node + 1 for node in range(40)} | {
        40: 34,
        50: 50,
        60: None,
        70: 71,
        71: 70,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        expected += [
            (node, depth, ancestor) for depth, ancestor in enumerate(path) if depth
        ]
    result_df = ancestors(
        spark.createDataFrame(parents.items(), "node bigint, parent bigint")
    )
    assert values(result_df, "node", "depth", "ancestor") == sorted(expected)


@pytest.mark.parametrize("edges_per_task", [50, 1_000_000])
def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("rollbook.operators.graphs._EDGES_PER_TASK", edges_per_task)
    chain = [(node, node + 1) for node in range(300)]
    star = [(-1, node) for node in range(1000, 1300)]
    pairs = [(node, node + 1) for node in range(2000, 2100, 2)] * 2
    edges_df = spark.createDataFrame(
        chain + star + pairs, "a bigint, b bigint"
    ).repartition(8)
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == sorted(
        [list(range(301)), [-1, *range(1000, 1300)], *map(list, set(pairs))]
    )
