"""Tests that compare the generic operators with brute-force results on small random datasets."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id

from chartlake.operators import graph, keyed, ordered
from chartlake.operators.overlap import count_common_members
from chartlake.operators.sessions import merge_sessions
from chartlake.operators.voting import evidence, predict_by_votes, words
from tests.support.cda import at
from tests.support.compare import collect_row_counts

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_versioned_df(spark, *records):
    return spark.createDataFrame(records, "key string, version int, note string")


def test_latest_per_key_treats_null_as_a_key(spark):
    df = make_versioned_df(
        spark, ("a", 1, "x"), ("a", 2, None), (None, 1, "z"), (None, 1, "y")
    )
    latest_df = keyed.latest_per_key(df, ["key"], ["version"], then_least=["note"])
    assert collect_row_counts(latest_df) == Counter([("a", 2, None), (None, 1, "y")])


def test_change_feed_emits_all_change_types(spark):
    old_df = make_versioned_df(
        spark, ("same", 1, None), ("gone", 1, "x"), (None, 1, "x")
    )
    new_df = make_versioned_df(
        spark, ("same", 2, None), ("new", 1, None), (None, 2, None)
    )
    assert collect_row_counts(
        keyed.compute_change_feed(old_df, new_df, ["key"], ignored=["version"])
    ) == Counter(
        [
            ("delete", "gone", 1, "x"),
            ("insert", "new", 1, None),
            ("update_preimage", None, 1, "x"),
            ("update_postimage", None, 2, None),
        ]
    )


def test_merge_reports_outcome_per_key(spark):
    target_df = make_versioned_df(
        spark, ("a", 2, "old"), ("b", 2, "old"), ("c", 2, "old"), (None, 2, "old")
    )
    batch_df = make_versioned_df(
        spark, ("a", 1, "new"), ("b", 2, "new"), ("d", 1, "new"), (None, 3, "new")
    )
    merged_df = keyed.merge_with_outcomes(target_df, batch_df, ["key"], ["version"])
    assert {key: rest for key, _, *rest in merged_df.collect()} == {
        "a": ["old", "ignored"],
        "b": ["old", "ignored"],
        "c": ["old", "untouched"],
        "d": ["new", "inserted"],
        None: ["new", "updated"],
    }


def generate_grouped_values():
    rng = random.Random(1)
    sizes = {"hot": 200, None: 120, "small": 3, "single": 1}
    values = [None, *range(-9, 9)]
    return {group: [rng.choice(values) for _ in range(n)] for group, n in sizes.items()}


def make_series_df(spark, groups):
    records = [
        (g, step, v) for g, values in groups.items() for step, v in enumerate(values)
    ]
    random.Random(2).shuffle(records)
    return spark.createDataFrame(records, "group string, step int, value int")


@pytest.mark.parametrize("hot_rows", ["3", "1000"])
def test_window_columns_match_with_and_without_hot_key_splitting(
    spark, settings, hot_rows
):
    groups = generate_grouped_values()
    value_col = col("value")
    with settings({ordered.HOT_ROWS_SETTING: hot_rows}):
        windowed_df = ordered.add_window_columns(
            make_series_df(spark, groups),
            ["group"],
            ["step"],
            last=ordered.previous_row("value"),
            next=ordered.next_row("value"),
            sum=ordered.sum_before(value_col),
            max=ordered.max_before(value_col),
            size=ordered.group_sum(lit(1)),
        )
    expected = Counter()
    for group, values in groups.items():
        padded = [None, *[(v,) for v in values], None]
        for step, value in enumerate(values):
            preceding = [v for v in values[:step] if v is not None]
            aggregates = (sum(preceding), max(preceding, default=None), len(values))
            expected[
                group, step, value, padded[step], padded[step + 2], *aggregates
            ] += 1
    assert collect_row_counts(windowed_df) == expected


def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("group", lit("hot"))
    windowed_df = ordered.add_window_columns(
        skewed_df, ["group"], ["id"], task=ordered.max_before(col("id"))
    )
    partition_counts = windowed_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) <= 2000


def test_medians_are_exact(spark):
    groups = generate_grouped_values()
    non_null = {g: [v for v in values if v is not None] for g, values in groups.items()}
    expected = {
        g: statistics.median(values) for g, values in non_null.items() if values
    }
    assert (
        dict(
            ordered.compute_exact_medians(
                make_series_df(spark, groups), ["group"], "value"
            ).collect()
        )
        == expected
    )


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 20)]
    cycles = [(50, 50), (60, 61), (61, 62), (62, 60), (63, 62)]
    edges_df = spark.createDataFrame(chain + cycles, "node int, parent int")
    assert collect_row_counts(graph.find_roots(edges_df)) == Counter(
        (n, 0, n) for n in range(1, 20)
    )


def test_find_ancestors_returns_each_cycle_member_once(spark):
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 2), (4, 99), (5, None)], ["node", "parent"]
    )
    actual = defaultdict(list)
    for node, ancestor in graph.find_ancestors(edges_df).collect():
        actual[node].append(ancestor)
    expected = {1: [1, 2, 3], 2: [2, 3], 3: [2, 3], 4: [4], 5: [5]}
    assert {node: sorted(ancestors) for node, ancestors in actual.items()} == expected


def test_connected_components(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(150, n) for n in range(100, 150)], (200, 200)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    )
    expected = [*[(n, 0) for n in range(1, 40)], *[(n, 100) for n in range(101, 151)]]
    assert collect_row_counts(components_df) == Counter(expected)


@pytest.mark.parametrize("block_size", [2, 256])
def test_count_common_members(spark, block_size):
    rng = random.Random(4)
    sizes = [1, 2, 3, 9] * 15
    sets_by_member = {
        n: sorted(rng.sample("abcdefghi", size)) for n, size in enumerate(sizes)
    }
    records = [
        (member, name) for member, names in sets_by_member.items() for name in names
    ]
    memberships_df = spark.createDataFrame(records, "member int, name string")
    actual = count_common_members(
        memberships_df, ["member"], "name", block_size
    ).collect()
    expected = Counter(
        pair for names in sets_by_member.values() for pair in combinations(names, 2)
    )
    assert {(a, b): count for a, b, count in actual} == expected


def test_late_arriving_row_merges_two_sessions(spark):
    def make_intervals_df(*minutes):
        records = [("s", at(minutes=m), at(minutes=m), 1) for m in minutes]
        schema = "sender string, started_at timestamp, ended_at timestamp, loads bigint"
        return spark.createDataFrame(records, schema)

    def sessionize(df):
        return merge_sessions(df, ["sender"], timedelta(minutes=30), ["loads"])

    initial_df = sessionize(make_intervals_df(0, 30, 90, 121))
    assert [row.loads for row in initial_df.orderBy("started_at").collect()] == [
        2,
        1,
        1,
    ]
    merged_df = sessionize(initial_df.unionByName(make_intervals_df(60)))
    assert [row.loads for row in merged_df.orderBy("started_at").collect()] == [4, 1]


def test_predict_by_votes_uses_features_and_falls_back_to_majority_label(spark):
    samples = [
        ("red pear", "a"),
        ("blue sea", "b"),
        ("blue sky", "b"),
        ("Pear!", None),
        (None, None),
    ]
    examples_df = spark.createDataFrame(
        [(i, *sample) for i, sample in enumerate(samples)],
        "id int, text string, label string",
    ).withColumn("features", array(evidence("word", words(col("text")), 1.0)))
    predictions_df = predict_by_votes(examples_df, ["id"], col("label")).orderBy("id")
    assert [row.prediction for row in predictions_df.collect()] == [
        "a",
        "b",
        "b",
        "a",
        "b",
    ]
