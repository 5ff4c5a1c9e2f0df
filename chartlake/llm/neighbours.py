"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots by distance in nearly the same order. Each vector is added to
the posting lists of its nearest pivots, along with each pivot's rank. A query reads the posting
lists of its own nearest pivots, ranks vectors by Spearman's footrule, and reranks only the top
candidates by exact distance.

The index is split into bounded shards, each with its own inverted index, so neither a hot pivot nor
a heavily duplicated vector can overload a task. Queries run against the shards in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    greatest,
    isnull,
    lit,
    percentile,
    pmod,
    row_number,
    xxhash64,
)

from chartlake.llm.texts import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
)
from chartlake.sources.scratch import materialize, materialize_large_rows

# Target vector count and approximate element limit for each shard or query block.
SHARD_VECTORS = 8192
MAX_SHARD_ELEMENTS = 2**20
# The postings of pivot p are the ``rows`` and ``positions`` from starts[p] to starts[p + 1].
SHARD_ARRAYS = ("ids", "vectors", "starts", "rows", "positions")
BLOCK_ARRAYS = ("query_ids", "queries", "orders")
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, depth double"


@dataclass(frozen=True)
class PermutationIndex:
    """An index of a table's valid vectors, stored as ``shard_count`` rows of ``shards``."""

    shards: DataFrame
    shard_count: int
    pivots: Broadcast
    prefix: int
    # Fraction of each shard, in footrule order, that a search reranks by exact distance.
    depth: float

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find ``k`` neighbours per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the Euclidean distance in double precision, ties go to the smaller id, and a
        query's own id is excluded. Queries are cleaned as in ``build_index``; one with more
        dimensions than the index raises an error. With ``depth`` 1 the search is exact.
        """
        return self._nearest(_filter_valid_embeddings(queries), k).drop("depth")

    def tuned(self, probes: DataFrame, k: int, recall: float) -> "PermutationIndex":
        """Return a copy of this index with the smallest depth that reaches ``recall`` on probes."""
        ground_truth = replace(self, depth=1.0)._nearest(
            _filter_valid_embeddings(probes), k
        )
        required_depth = ground_truth.agg(percentile("depth", recall)).first()[0]
        return replace(self, depth=required_depth or 1.0)

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        pivots = self.pivots
        prefix = self.prefix
        depth = self.depth
        width = pivots.value.shape[1]

        def build_query_block(rows: pa.Table) -> pa.Table:
            ids, vectors = _to_deduplicated_matrix(rows, width)
            permutations = _find_nearest_pivots(vectors, pivots.value, prefix)
            return _serialize_arrays(
                query_ids=ids, queries=vectors, orders=permutations
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    yield _search_shard(
                        batch.slice(row_idx, 1).to_pylist()[0], k, depth
                    )

        queries = materialize(queries)
        grouped_queries = _group_by_hash_partition(
            queries, _get_partition_count(queries.count(), width)
        )
        blocks = materialize_large_rows(
            grouped_queries.applyInArrow(
                build_query_block, _build_binary_schema(BLOCK_ARRAYS)
            )
        )
        # Each task reads a few materialized shards and blocks, avoiding a broadcast or shuffle.
        shard_block_pairs = self.shards.crossJoin(blocks.hint("shuffle_replicate_nl"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = (
            shard_block_pairs.mapInArrow(search_partition, SEARCH_RESULT_SCHEMA)
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
        return ranked.select("query_id", "rank", "vec_id", "score", "depth")


def build_index(
    embeddings: DataFrame,
    pivots: int = 2048,
    prefix: int = 64,
    k: int = 10,
    recall: float = 0.98,
    probes: int = 200,
) -> PermutationIndex:
    """Index every row (``vec_id``, ``embedding``) by its ``prefix`` nearest pivots.

    The pivots are a sample of at most ``pivots`` distinct vectors. The search depth is then tuned
    on a sample of at most ``probes`` rows, whose ``k`` nearest neighbours are found by brute force,
    so that the expected ``recall`` is independent of the size and distribution of the data.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Shorter vectors are zero-padded to the longest. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored, and searching
    an empty index returns no rows.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    rows = _filter_valid_embeddings(embeddings)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1

    def sample_rows(size: int, seed: int) -> DataFrame:
        return rows.orderBy(xxhash64(lit(seed), "vec_id"), "vector").limit(size)

    pivot_vectors = np.unique(
        _to_deduplicated_matrix(sample_rows(pivots, seed=0).toArrow(), width)[1], axis=0
    )
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivot_vectors)

    def build_shard(shard: pa.Table) -> pa.Table:
        ids, vectors = _to_deduplicated_matrix(shard, width)
        permutations = _find_nearest_pivots(vectors, broadcast_pivots.value, prefix)
        posting_rows, positions = np.divmod(
            np.argsort(permutations, None, "stable"), permutations.shape[1]
        )
        return _serialize_arrays(
            ids=ids,
            vectors=vectors,
            starts=lengths_to_offsets(
                np.bincount(permutations.ravel(), minlength=len(broadcast_pivots.value))
            ),
            rows=posting_rows.astype(np.int32),
            positions=positions.astype(np.int16),
        ).add_column(0, "shard", shard["part"][:1])

    shard_count = _get_partition_count(count, width)
    schema = f"shard long, {_build_binary_schema(SHARD_ARRAYS)}"
    shards = materialize_large_rows(
        _group_by_hash_partition(rows, shard_count).applyInArrow(build_shard, schema)
    )
    index = PermutationIndex(shards, shard_count, broadcast_pivots, prefix, depth=1.0)
    return index.tuned(
        sample_rows(probes, seed=1).toDF("vec_id", "embedding"), k, recall
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so checking the min and max catches all non-finite values.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = ~exists(vector, isnull)
    is_valid = (
        col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _get_partition_count(count: int, width: int) -> int:
    return max(-(-count // SHARD_VECTORS), -(-count * width // MAX_SHARD_ELEMENTS), 1)


def _group_by_hash_partition(rows: DataFrame, num_partitions: int) -> GroupedData:
    return rows.withColumn(
        "part", pmod(xxhash64("vec_id"), lit(num_partitions))
    ).groupBy("part")


def _serialize_arrays(**arrays: np.ndarray) -> pa.Table:
    buffers = {name: BytesIO() for name in arrays}
    for name, values in arrays.items():
        np.save(buffers[name], values)
    return pa.table({name: [buffer.getvalue()] for name, buffer in buffers.items()})


def _build_binary_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} binary" for name in column_names)


def _to_deduplicated_matrix(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    list_array = rows["vector"].combine_chunks()
    ids = rows["vec_id"].to_numpy()
    lengths = list_array.value_lengths().to_numpy()
    if lengths.max(initial=0) > width:
        raise ValueError(f"a vector has more than the index's {width} numbers")
    vectors = np.zeros((len(ids), width))
    vectors[np.arange(width) < lengths[:, None]] = list_array.flatten().to_numpy()
    order = np.lexsort((*vectors.T[::-1], ids))
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    prefix = min(prefix, len(pivots))
    squared_norms = (pivots**2).sum(axis=1)
    permutations = []
    for chunk in np.array_split(
        vectors, len(vectors) * len(pivots) // MAX_SHARD_ELEMENTS + 1
    ):
        distances = squared_norms - 2 * chunk @ pivots.T
        nearest = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
        permutations.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(permutations).astype(np.int32)


def _search_shard(shard_block_pair: dict, k: int, depth: float) -> pa.RecordBatch:
    """Return a query block's nearest neighbours in one shard, with the depth needed to find each."""
    query_ids, queries, permutations = (
        np.load(BytesIO(shard_block_pair[name])) for name in BLOCK_ARRAYS
    )
    ids, vectors, starts, rows, positions = (
        np.load(BytesIO(shard_block_pair[name])) for name in SHARD_ARRAYS
    )
    shard_size = len(ids)
    prefix = permutations.shape[1]
    num_candidates = min(max(int(np.ceil(depth * shard_size)), k + 1), shard_size)
    results = []
    for query_id, query, permutation in zip(query_ids, queries, permutations):
        # A pivot missing from either prefix is ranked just past its end. The footrule distance is
        # then prefix * (prefix + 1) - 2 * overlap_scores, which only sums over shared pivots.
        lengths = starts[permutation + 1] - starts[permutation]
        postings = concat_ranges(starts[permutation], lengths)
        max_positions = np.maximum(
            positions[postings], np.repeat(np.arange(prefix), lengths)
        )
        overlap_scores = np.bincount(rows[postings], prefix - max_positions, shard_size)
        sort_keys = np.arange(shard_size) - overlap_scores.astype(np.int64) * shard_size
        candidates = (
            np.sort(np.partition(sort_keys, num_candidates - 1)[:num_candidates])
            % shard_size
        )
        non_self = np.flatnonzero(ids[candidates] != query_id)
        scores = np.sqrt(((vectors[candidates[non_self]] - query) ** 2).sum(axis=1))
        top_k_with_ties = np.flatnonzero(scores <= np.sort(scores)[:k].max(initial=0))
        top_k = top_k_with_ties[
            np.lexsort(
                (candidates[non_self[top_k_with_ties]], scores[top_k_with_ties])
            )[:k]
        ]
        results.append(
            (
                ids[candidates[non_self[top_k]]],
                scores[top_k],
                (non_self[top_k] + 1) / shard_size,
            )
        )
    vec_ids, scores, depths = map(np.concatenate, zip(*results))
    result_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids, _, _ in results]
    )
    return pa.record_batch(
        dict(query_id=result_query_ids, vec_id=vec_ids, score=scores, depth=depths)
    )
