"""Compare the skew-safe operators with equivalent plain Spark or Python implementations."""

import math
import random
import statistics
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelworks.operators.graphs import (
    find_ancestors,
    connected_components,
    resolve_roots,
)
from panelworks.operators.neighbours import find_nearest_neighbours
from panelworks.operators.ordered import (
    compute_exact_medians,
    with_window_lags,
    with_lags,
)
from panelworks.operators.panel import (
    outer_join_measures,
    split_skewed_entities,
    stack_measures,
)
from panelworks.operators.pruning import selective_join, split_by_key_bitmap
from panelworks.operators.skew import MAX_GROUP_ROWS_SETTING, lookup_join
from tests.support import assert_same_rows


def constant_key():
    """Return a key column that is the same for every row of a range but is not constant-folded by Spark."""
    return F.least("id", F.lit(0)).alias("key")


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_huge, how):
    key = (
        F.when(F.col("id") % 3 == 0, 1)
        .when(F.col("id") % 5 == 0, 99)
        .when(F.col("id") % 7 > 0, F.col("id") % 40)
    )
    df = spark.range(400, numPartitions=8).select(key.alias("key"))
    lookup_df = spark.range(30).select((F.col("id") % 20).alias("key"), "id")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_identical_rows_across_partitions(spark, as_if_huge):
    df = spark.range(4000, numPartitions=8).select(constant_key())
    joined_df = lookup_join(
        df, spark.range(5).toDF("key").withColumn("label", F.col("key") + 1), ["key"]
    )
    assert max_partition_fraction(joined_df) <= 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_join_matches_plain_join(spark, as_if_huge, how):
    df = spark.range(400).select(F.nullif(F.col("id") % 200, F.lit(7)).alias("key"))
    lookup_df = spark.range(0, 300, 7).select(
        F.nullif(F.col("id"), F.lit(14)).alias("key"), "id"
    )
    assert_same_rows(
        selective_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_key_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    splits = split_by_key_bitmap(spark.range(5000), spark.range(0, 5000, 50), ["id"])
    candidate_ids, pruned_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + pruned_ids) == list(range(5000))
    assert set(candidate_ids) >= set(range(0, 5000, 50)) and len(candidate_ids) < 500


def test_small_lookup_is_broadcast(spark, capsys):
    lookup_join(spark.range(10**10), spark.range(5), ["id"], "left").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("heavy_rows", [12, 300])
def test_range_partitioned_lags_match_window_lags(spark, as_if_huge, heavy_rows):
    rng = random.Random(heavy_rows)
    sizes = {"heavy": heavy_rows, "nearly": 8, "single": 1}
    rows = [
        (key, pos, rng.choice([None, rng.random()]))
        for key, size in sizes.items()
        for pos in range(size)
    ]
    args = (
        spark.createDataFrame(rows, "key string, at int, v double"),
        ["key"],
        ["at"],
        ["v"],
        3,
    )
    assert_same_rows(with_lags(*args), with_window_lags(*args))


def test_exact_medians(spark, as_if_huge):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randint(0, 30)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 200, 201)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key int, v double",
    )
    assert_same_rows(
        compute_exact_medians(df, ["key"], "v"),
        [(key, statistics.median(v)) for key, v in groups.items()],
    )


@pytest.mark.parametrize("limit", [8, 10**6])
def test_outer_join_matches_chained_full_joins(spark, configure, limit):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    rng = random.Random(2)
    counts_per_key = [
        (1, 1, 1),
        (0, 0, 1),
        (2, 0, 2),
        (7, 5, 3),
        (60, 1, 0),
        (0, 30, 2),
        (0, 0, 25),
    ]
    rows = [
        (key, measure, rng.choice([None, 1.0, rng.random()]))
        for key, counts in enumerate(counts_per_key)
        for measure, count in zip("abc", counts, strict=True)
        for _ in range(count)
    ]
    series_df = spark.createDataFrame(rows, "key int, measure string, value double")
    measure_dfs = (
        series_df.filter(F.col("measure") == name).select(
            "key", F.col("value").alias(name)
        )
        for name in "abc"
    )
    expected_df = reduce(
        lambda left, right: left.join(right, "key", "full"), measure_dfs
    )
    assert_same_rows(outer_join_measures(series_df, ["key"], list("abc")), expected_df)


def test_outer_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 200,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    measure = F.when(F.col("id") < 2, "b").otherwise("a").alias("measure")
    series_df = spark.range(5000).select(
        constant_key(), measure, F.lit(1.0).alias("value")
    )
    assert (
        max_partition_fraction(outer_join_measures(series_df, ["key"], ["a", "b"]))
        < 0.35
    )


def test_entity_skew_is_measured_by_joined_rows_not_input_rows(spark, configure):
    configure({MAX_GROUP_ROWS_SETTING: 20})
    years = {"long": range(20), "repeated": [1, 1, 1], "short": [1]}
    rows = [
        (name, year, measure, 1.0)
        for name in years
        for year in years[name]
        for measure in "abc"
    ]
    stacked_df = stack_measures(
        spark.createDataFrame(
            rows, "name string, year int, measure string, value double"
        ),
        "abc",
    )
    splits = split_skewed_entities(stacked_df, ["name"], "year", "abc")
    assert [{row.name for row in split_df.collect()} for split_df in splits] == [
        {"long", "short"},
        {"repeated"},
    ]


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(150, leaf) for leaf in range(100, 150)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:], strict=False), *star, *cycle, (300, 300)],
        "a int, b int",
    )
    expected = [
        (node, node // 100 * 100)
        for node in (*range(1, 100), *range(101, 151), 201, 202)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_find_ancestors_handles_long_chain_ending_in_cycle(spark):
    edges_df = spark.createDataFrame(
        [*((node, node + 1) for node in range(20)), (20, 15)], "node int, parent int"
    )
    start_nodes_df = spark.createDataFrame([(0,), (18,), (50,)], "node int")
    expected = [
        *((0, ancestor) for ancestor in range(21)),
        *((18, ancestor) for ancestor in range(15, 21)),
        (50, 50),
    ]
    assert_same_rows(find_ancestors(start_nodes_df, edges_df), expected)


def test_resolve_roots_excludes_cycles_and_orphans(spark):
    chain = [(1, node, node - 1 if node else None, 2.0) for node in range(20)]
    unreachable = [
        (1, 30, 31, 1.0),
        (1, 31, 30, 1.0),
        (1, 32, 30, 1.0),
        (1, 33, 33, 1.0),
        (2, 1, 0, 1.0),
        (2, 2, 1, 1.0),
    ]
    nodes_df = spark.createDataFrame(
        [*chain, *unreachable], "scope int, node int, parent int, weight double"
    )
    resolved_df = resolve_roots(nodes_df, "scope").select(
        "scope", "node", "root", "depth", "weight"
    )
    assert_same_rows(
        resolved_df, [(1, node, 0, node, 2.0 ** (node + 1)) for node in range(20)]
    )


@pytest.mark.parametrize("count, cell_size", [(1, 16), (4, 16), (400, 16), (400, 1024)])
def test_nearest_neighbours_match_brute_force(spark, count, cell_size):
    rng = random.Random(count)
    samplers = [
        lambda: [rng.gauss(0, 1) for _ in range(3)],
        lambda: [float(rng.randint(0, 3)) for _ in range(3)],
        lambda: [0.0, rng.choice([0.0, -0.0]), 0.0],
        lambda: [rng.expovariate(0.01) for _ in range(3)],
    ]
    points = {f"p{i}": rng.choices(samplers, [10, 5, 5, 1])[0]() for i in range(count)}
    points_df = spark.createDataFrame(
        points.items(), "name string, vector array<double>"
    )
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(3, 3)))[0]

    def distance(left, right):
        return math.sqrt(
            sum((a - b) ** 2 for a, b in zip(points[left], points[right], strict=True))
        )

    expected = [
        (name, rank, neighbour, dist)
        for name in points
        for rank, (dist, neighbour) in enumerate(
            sorted((distance(name, o), o) for o in points if o != name)[:5], start=1
        )
    ]
    assert_same_rows(find_nearest_neighbours(points_df, 5, axes, cell_size), expected)


def test_approximate_nearest_neighbours_recall_exceeds_90_percent(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 10)) / np.arange(1, 11)
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(rows, "name string, vector array<double>")
    neighbours = find_nearest_neighbours(
        points_df, 5, np.eye(10), cell_size=128, closest_cells=6
    ).collect()
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors
    ]
    assert len(neighbours) == 5 * len(vectors)
    assert (
        np.mean(
            [row.distance <= kth_distances[int(row.name)] + 1e-9 for row in neighbours]
        )
        > 0.9
    )


def test_lookup_join_splits_hot_key_from_single_input_partition(spark, as_if_huge):
    df = spark.range(4000, numPartitions=1).select((F.col("id") < 0).alias("key"))
    joined_df = lookup_join(
        df, spark.createDataFrame([(False, "hot")], "key boolean, name string"), ["key"]
    )
    sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 2000
