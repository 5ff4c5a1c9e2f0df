"""Tests for the permutation index, compared against brute-force nearest neighbour search."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from chartlake.llm import neighbours, queries
from tests.support.compare import get_physical_plan, collect_row_counts


def exact_neighbours(vectors, query_ids, k=10):
    """Yield (query_id, rank, vec_id, score) for each query's exact top k in an ID-to-vector map."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), float)
    for query_id in query_ids:
        scores = np.sqrt(((matrix - vectors[query_id]) ** 2).sum(axis=1))
        candidates = sorted(
            (score, n) for n, score in zip(ids, scores.tolist()) if n != query_id
        )
        yield from (
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(candidates[:k], 1)
        )


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    assert len(actual) == len(ground_truth)
    return sum(
        (query_id, *neighbour) in ground_truth for query_id, _, *neighbour in actual
    ) / len(ground_truth)


def make_embeddings_df(spark, ids, vectors):
    columns = {"vec_id": pa.array(ids, pa.int64()), "embedding": pa.array(vectors)}
    conflicting_columns = {
        name: lit("extra") for name in ("vector", "part", "shard", "score", "rank")
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(conflicting_columns)


def test_recall_is_at_least_90_percent_with_exact_distances(spark, sample_dir):
    columns = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        recall(
            collect_row_counts(queries.nearest_neighbours(spark, sample_dir)), expected
        )
        >= 0.9
    )


def test_shallow_multi_shard_search_handles_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1000)
    matrix = np.random.default_rng(0).normal(size=(6000, 12))
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, range(len(matrix)), matrix.tolist())
    index = neighbours.build_index(embeddings_df, pivots=512, prefix=32)
    assert index.shard_count == 6 and index.depth < 0.1
    actual = collect_row_counts(
        index.search(embeddings_df.filter("vec_id % 100 = 0"), 10)
    )
    expected = list(exact_neighbours(dict(enumerate(matrix)), range(0, 6000, 100)))
    assert recall(actual, expected) >= 0.9
    assert all(row in actual for row in expected if row[0] % 3 == 0)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {0: [1.0, 0.0], 1: [0.0, 2.0], 2: [0.0, -2.0], 3: [1.0, 0.0], 4: [5.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    ids = [0, 1, 2, 3, 3, 3, 4, None, *range(10, 16)]
    vectors = [
        *list(valid.values())[:4],
        [1.0, 0.0],
        [7.0, 7.0],
        [5.0],
        [1.0, 1.0],
        *invalid,
    ]
    embeddings_df = make_embeddings_df(spark, ids, vectors)
    index = replace(neighbours.build_index(embeddings_df), depth=0.01)
    assert sorted(
        collect_row_counts(index.search(embeddings_df, 10)).elements()
    ) == list(exact_neighbours(valid, valid))


def test_joins_shards_to_query_blocks_without_broadcast_or_shuffle(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    matrix = np.random.default_rng(1).normal(size=(600, 4))
    embeddings_df = make_embeddings_df(spark, range(len(matrix)), matrix.tolist())
    index = replace(
        neighbours.build_index(embeddings_df, pivots=32, prefix=8, probes=20), depth=1.0
    )
    assert len(index.shards.inputFiles()) == index.shard_count == 12
    result_df = index.search(embeddings_df.filter("vec_id % 5 = 0"), 10)
    operators = re.findall(r"(?m)^\(\d+\) (\w+)", get_physical_plan(result_df))
    assert not {"Exchange", "BroadcastExchange"} & set(
        operators[: operators.index("MapInArrow")]
    )
    expected = exact_neighbours(dict(enumerate(matrix)), range(0, 600, 5))
    assert sorted(collect_row_counts(result_df).elements()) == list(expected)
