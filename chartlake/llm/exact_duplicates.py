"""Exact deduplication using polynomial fingerprints, with matches verified byte by byte.

The fingerprint of bytes b is the sum of b[i] * base**i modulo a prime, for two bases. A long text's
fingerprint is the sum of its chunks' fingerprints, each multiplied by base**(chunk byte offset),
so chunks can be hashed by different tasks and summed in any order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from chartlake.llm.corpus import (
    document_key,
    filter_kept_documents,
    get_shuffle_partitions,
    text_or_empty,
)
from chartlake.llm.texts import make_sliced_udf, cache_per_worker, make_struct_array
from chartlake.sources.scratch import materialize_lookup, materialize, temporary_steps

ASCII_WHITESPACE = b" \t\n\v\f\r"
CHUNKS_TYPE = pa.list_(pa.binary())
LANES_TYPE = pa.list_(pa.int64())


@dataclass(frozen=True)
class PolynomialHash:
    """The fingerprint function. Hash collisions cost time but never affect results."""

    chunk_bytes: int = 2**16
    modulus: int = 2**31 - 1
    bases: tuple[int, ...] = (742_938_285, 950_706_376)

    def __post_init__(self):
        if self.modulus > 2**31 or self.chunk_bytes > 2**24:
            raise ValueError("the sum over a chunk must fit in 64 bits")

    def cut(self, data: bytes) -> list[bytes]:
        return [
            data[i : i + self.chunk_bytes]
            for i in range(0, len(data), self.chunk_bytes)
        ]

    def hasher(self) -> Callable[[bytes, int], list[int]]:
        """Return a function that computes the n-th chunk's contribution to a text's fingerprint."""

        def compute_powers(base: int) -> list[int]:
            factors = repeat(base, self.chunk_bytes)
            return list(
                accumulate(factors, lambda acc, x: acc * x % self.modulus, initial=1)
            )

        powers = np.array([compute_powers(base) for base in self.bases])

        def hash_chunk(chunk: bytes, chunk_index: int) -> list[int]:
            sums = powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
            shifts = (
                pow(base, chunk_index * self.chunk_bytes, self.modulus)
                for base in self.bases
            )
            return [
                value * shift % self.modulus
                for value, shift in zip(sums.tolist(), shifts)
            ]

        return hash_chunk


def group_exact_duplicates(
    documents_df: DataFrame,
    poly_hash: PolynomialHash = PolynomialHash(),
    label: Callable[[bytes], str | None] = lambda normalised: None,
) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns each row's ``doc_id``, ``key``, ``group_size``, ``kept`` flag and ``keep_id``, the id of
    the group's representative: the row with the most code points, with ties going to the smallest id.
    ``label`` is any function of the normalised text; its result is output but does not affect grouping.

    Null, empty and blank texts form one group. Long texts are compared across all chunks. Null ids
    rank last in ties. Repeated rows all count towards the group size, but only one is kept. Extra
    columns are ignored, and empty input produces empty output.
    """
    texts_df = documents_df.select(document_key(), text_or_empty().alias("text"))
    pending_df = _compute_fingerprints(texts_df, poly_hash, label)
    verified_dfs = []
    while True:
        candidates_df = _add_group_representatives(pending_df)
        with temporary_steps() as retain:
            collisions_df = retain(
                _find_hash_collisions(texts_df, candidates_df, poly_hash)
            )
        if collisions_df.isEmpty():
            break
        # These rows match their representative only by hash collision, so regroup them separately.
        verified_dfs.append(
            _add_group_representatives(
                pending_df.join(collisions_df, "key", "left_anti")
            )
        )
        pending_df = materialize(pending_df.join(collisions_df, "key", "left_semi"))
    return reduce(DataFrame.unionByName, verified_dfs, candidates_df).select(
        "key.doc_id",
        "key",
        col("leader.key.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("leader.row")).alias("kept"),
        "label",
    )


def drop_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents using ``group_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(documents_df, group_exact_duplicates(documents_df))


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [
        text.translate(None, ASCII_WHITESPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _compute_fingerprints(
    texts_df: DataFrame, poly_hash: PolynomialHash, label: Callable
) -> DataFrame:
    """Fingerprint each text, hashing single-chunk texts map-side and repartitioning the rest by chunk."""
    get_hasher = cache_per_worker(texts_df.sparkSession, poly_hash.hasher)

    def hash_or_split(batch: pa.Array) -> pa.Array:
        hash_chunk = get_hasher()
        texts = _remove_whitespace(batch)
        limit = poly_hash.chunk_bytes
        return make_struct_array(
            label=pa.array(map(label, texts), pa.string()),
            size=pa.array(map(len, texts), pa.int64()),
            lanes=pa.array(
                [hash_chunk(t, 0) if len(t) <= limit else None for t in texts],
                LANES_TYPE,
            ),
            chunks=pa.array(
                [poly_hash.cut(t) if len(t) > limit else None for t in texts],
                CHUNKS_TYPE,
            ),
        )

    @arrow_udf("array<long>")
    def hash_chunks(chunks: pa.Array, chunk_indices: pa.Array) -> pa.Array:
        return pa.array(
            map(get_hasher(), chunks.to_pylist(), chunk_indices.to_pylist()), LANES_TYPE
        )

    hash_udf = make_sliced_udf(
        hash_or_split,
        "label string, size long, lanes array<long>, chunks array<binary>",
    )
    prepared_df = materialize(
        texts_df.select(
            "key", length("text").alias("code_points"), hash_udf("text").alias("found")
        )
        .select("key", "code_points", "found.*")
        .withColumn("row", monotonically_increasing_id())
    )
    lanes = range(len(poly_hash.bases))
    chunks_df = prepared_df.select("row", posexplode("chunks").alias("number", "chunk"))
    hashed_df = chunks_df.repartition("row", "number").withColumn(
        "term", hash_chunks("chunk", "number")
    )
    sums = array(*[F.sum(col("term")[lane]) % poly_hash.modulus for lane in lanes])
    combined_df = materialize_lookup(hashed_df.groupBy("row").agg(sums.alias("sums")))
    hash_cols = [
        coalesce("lanes", "sums")[lane].alias(f"lane_{lane}") for lane in lanes
    ]
    return prepared_df.join(combined_df, "row", "left").select(
        "row",
        "key",
        "code_points",
        "label",
        struct(*hash_cols, "size").alias("fingerprint"),
    )


def _add_group_representatives(df: DataFrame) -> DataFrame:
    """Add the representative row (``leader``) and ``group_size`` of each row's fingerprint group."""
    sort_key = struct((-col("code_points")).alias("shortness"), "key", "row")
    groups_df = df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("best"), count("*").alias("rows")
    )
    return df.join(
        materialize_lookup(groups_df.filter(col("rows") > 1)), "fingerprint", "left"
    ).withColumns(
        {"leader": coalesce("best", sort_key), "group_size": coalesce("rows", lit(1))}
    )


def _find_hash_collisions(
    texts_df: DataFrame, candidates_df: DataFrame, poly_hash: PolynomialHash
) -> DataFrame:
    """Return keys whose text differs from their representative's, using a sort-merge join on chunks.

    To limit skew, a group of n rows is salted into up to sqrt(n) buckets, and the representative's
    chunks are replicated to each bucket.
    """
    num_salts = least(floor(sqrt("group_size")), lit(get_shuffle_partitions(texts_df)))
    duplicates_df = candidates_df.filter(col("group_size") > 1)
    keys_df = duplicates_df.select(
        "key", col("leader.key").alias("leader"), num_salts.alias("slices")
    )
    chunk_udf = make_sliced_udf(
        lambda batch: pa.array(
            map(poly_hash.cut, _remove_whitespace(batch)), CHUNKS_TYPE
        ),
        "array<binary>",
    )
    chunks_df = materialize(
        texts_df.join(materialize_lookup(keys_df.distinct()), "key").select(
            "key",
            "leader",
            "slices",
            posexplode(chunk_udf("text")).alias("number", "chunk"),
        )
    )
    is_representative = col("key") == col("leader")
    all_salts = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    expected_df = chunks_df.filter(is_representative).dropDuplicates(
        ["leader", "number"]
    )
    expected_df = expected_df.select(
        "leader", "number", col("chunk").alias("expected"), all_salts
    )
    salted_df = chunks_df.filter(~is_representative).withColumn(
        "slice", pmod(xxhash64("key"), col("slices"))
    )
    joined_df = salted_df.join(expected_df.hint("merge"), ["leader", "number", "slice"])
    return joined_df.filter(col("chunk") != col("expected")).select("key").distinct()
