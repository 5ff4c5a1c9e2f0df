"""Near-duplicate clustering: ProbMinHash LSH finds candidates, and exact similarity verifies them.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Each member is
first compared with the bucket's centre, which resolves a group of duplicates in linear time. If a
bucket still holds several clusters, the remaining members are compared exactly in bounded tiles.
"""

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from chartlake.llm import minhash
from chartlake.llm.corpus import document_key, filter_kept_documents, text_or_empty
from chartlake.llm.texts import (
    make_sliced_udf,
    limit_arrow_batch_size,
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
)
from chartlake.operators.graph import connected_components
from chartlake.sources.scratch import materialize_lookup, materialize, temporary_steps

# Words and shingles use about 20 times the memory of the raw text, so keep batches small.
SHINGLE_BATCH_BYTES = 2**20
# Texts per signature batch, chosen so that their slots fit in the CPU cache.
SIGNATURE_BATCH_SIZE = 256
# For tile sizing, a text's load is its shingle count divided by this value, with a minimum of 1.
SHINGLES_PER_LOAD_UNIT = 4096


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s**band_slots)**bands. With the
    defaults, this false-negative rate is 6e-5 at the threshold, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    # Approximate texts per bucket slice; a tile compares two slices. Does not affect results.
    slice_texts: int = 256


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster rows into the connected components of the near-duplicate graph.

    Returns each row's ``doc_id``, ``key``, ``class_size``, ``kept`` flag and ``class_id``. The
    ``class_id`` is the smallest id in the cluster and identifies the row that is kept.

    Null, empty and blank texts form one cluster, and a text of under five words matches only texts
    with the same words. Long texts are not truncated. Null ids sort last, and only one copy of a
    duplicate row is kept. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    with temporary_steps() as persist_result:
        sketches = _compute_lsh_buckets(texts, config)
        return persist_result(
            _assign_clusters(
                sketches,
                connected_components(_find_duplicate_edges(texts, sketches, config)),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(documents, cluster_near_duplicates(documents, config))


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) between nodes to connect each cluster."""
    members = _find_shared_buckets(sketches.filter(col("node") == col("row")))
    candidates = sketches.select(col("row").alias("node"), "key").join(
        members, "node", "left_semi"
    )
    node_shingles = _shingle_candidates(texts, candidates, config)

    centre_pairs = _assign_bucket_centres(members)
    verified_pairs = materialize(
        _verify_candidate_pairs(
            centre_pairs.select("node", "centre").distinct(), node_shingles, config
        )
    )
    labels = verified_pairs.groupBy("node").agg(F.max("centre")["node"].alias("label"))
    labelled_members = centre_pairs.join(
        materialize_lookup(labels), "node", "left"
    ).select("bucket", "node", "load", coalesce("label", "node").alias("label"))
    centre_edges = verified_pairs.select(
        col("node").alias("a"), col("centre.node").alias("b")
    )
    return centre_edges.unionByName(
        _find_remaining_edges(materialize(labelled_members), node_shingles, config)
    )


def _compute_lsh_buckets(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each ``row`` with its LSH ``buckets``; rows with equal shingles share a ``node``."""

    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingled_texts = minhash.compute_weighted_shingles(batch, config.shingle_words)
        num_slots = config.bands * config.band_slots
        chunks = batched(shingled_texts, SIGNATURE_BATCH_SIZE)
        signatures = np.concatenate(
            [minhash.compute_signatures(chunk, num_slots) for chunk in chunks]
        )
        buckets = minhash.compute_band_buckets(signatures, config.bands)
        return make_struct_array(
            content=pa.array(
                [xxh3_128_digest(b"".join(text)) for text in shingled_texts]
            ),
            load=pa.array(
                [
                    max(len(text.hashes) / SHINGLES_PER_LOAD_UNIT, 1.0)
                    for text in shingled_texts
                ]
            ),
            buckets=make_list_array(
                buckets.ravel(), np.arange(len(batch) + 1) * config.bands
            ),
        )

    sketch_udf = make_sliced_udf(
        compute_sketches,
        "content binary, load double, buckets array<long>",
        SHINGLE_BATCH_BYTES,
    )
    sketches = materialize(
        texts.select("key", sketch_udf("text").alias("sketch"))
        .select("key", "sketch.*")
        .withColumn("row", monotonically_increasing_id())
    )
    content_groups = sketches.groupBy("content").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    with_nodes = sketches.join(
        materialize_lookup(content_groups.filter(col("copies") > 1)), "content", "left"
    )
    return with_nodes.withColumn("node", coalesce("node", "row"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return members of multi-node buckets; ``reach`` is the total size of a node's such buckets."""
    memberships = nodes.select("node", "load", explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("reach")
    members = memberships.join(materialize_lookup(shared_buckets), "bucket")
    return materialize(members.select("bucket", "node", "load", total_bucket_size))


def _shingle_candidates(
    texts: DataFrame, candidates: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compute ``shingles`` for the candidate nodes only, using a second scan of the texts."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        hashes, weights = zip(
            *minhash.compute_weighted_shingles(batch, config.shingle_words)
        )
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        return make_struct_array(
            hashes=make_list_array(np.concatenate(hashes), offsets),
            weights=make_list_array(np.concatenate(weights), offsets),
        )

    shingle_udf = make_sliced_udf(
        compute_shingles,
        "hashes array<long>, weights array<double>",
        SHINGLE_BATCH_BYTES,
    )
    candidate_texts = texts.join(materialize_lookup(candidates), "key").dropDuplicates(
        ["node"]
    )
    return materialize(
        candidate_texts.select("node", shingle_udf("text").alias("shingles"))
    )


def _unpack_shingles(shingles: pa.Array) -> list[minhash.WeightedShingles]:
    hashes, weights = shingles.flatten()
    split_indices = np.cumsum(hashes.value_lengths().to_numpy())[:-1]
    fields = (
        np.split(list_array.flatten().to_numpy(), split_indices)
        for list_array in (hashes, weights)
    )
    return list(map(minhash.WeightedShingles, *fields))


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its likely original: its bucket's node with the highest ``reach``."""
    centres = members.groupBy("bucket").agg(
        F.max(struct("reach", "node")).alias("centre")
    )
    return members.join(materialize_lookup(centres), "bucket").filter(
        col("node") != col("centre.node")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_shingles: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(minhash.similarity, _unpack_shingles(left), _unpack_shingles(right)),
            pa.float64(),
        )

    centre_shingles = node_shingles.toDF("other", "other_shingles")
    joined = pairs.join(node_shingles, "node").join(
        centre_shingles, col("centre.node") == col("other")
    )
    is_similar = (
        similarity_udf("shingles", "other_shingles")
        >= config.threshold - minhash.TOLERANCE
    )
    return joined.filter(is_similar).select("node", "centre")


def _find_remaining_edges(
    members: DataFrame, node_shingles: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting similar nodes with different labels in a bucket."""
    multi_label_buckets = _find_multi_label_buckets(members)
    large_bucket_members = members.join(
        multi_label_buckets.filter(col("rest") > config.slice_texts), "bucket"
    )
    if not large_bucket_members.isEmpty():
        isolated_nodes = _find_isolated_nodes(
            node_shingles.join(large_bucket_members, "node", "left_semi"),
            config.threshold,
        )
        pruned_members = materialize_lookup(
            large_bucket_members.join(isolated_nodes, "node").select("bucket", "node")
        )
        members = materialize(
            members.join(pruned_members, ["bucket", "node"], "left_anti")
        )
        multi_label_buckets = _find_multi_label_buckets(members)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        texts = _unpack_shingles(tile["shingles"].combine_chunks())
        edges = minhash.find_spanning_edges(
            texts, tile["label"].to_numpy(), config.threshold
        )
        node_pairs = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"a": node_pairs[:, 0], "b": node_pairs[:, 1]})

    tiles = _assign_tiles(
        members.join(multi_label_buckets, "bucket"), config.slice_texts
    ).join(node_shingles, "node")
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _find_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Return multi-label buckets with the largest label (``main``) and remaining load (``rest``)."""
    label_loads = members.groupBy("bucket", "label").agg(F.sum("load").alias("load"))
    buckets = label_loads.groupBy("bucket").agg(
        F.max(struct("load", "label")).alias("main"),
        (F.sum("load") - F.max("load")).alias("rest"),
    )
    return materialize_lookup(buckets.filter(col("rest") > 0))


def _find_isolated_nodes(node_shingles: DataFrame, threshold: float) -> DataFrame:
    """Return nodes with too much weight on unique shingles to be similar to any other node.

    This prunes buckets that are large only because their texts share long boilerplate.
    """
    exploded = node_shingles.select(
        "node", inline(arrays_zip("shingles.hashes", "shingles.weights"))
    )
    shingle_counts = exploded.groupBy("hashes").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("weights").alias("weight"),
    )
    unique_weights = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("node")
        .agg(F.sum("weight").alias("own"))
    )
    return unique_weights.filter(1 - col("own") < threshold - minhash.TOLERANCE).select(
        "node"
    )


def _assign_tiles(members: DataFrame, slice_size: int) -> DataFrame:
    """Replicate each member to the tiles (``low``, ``high``) that pair its slice with another one.

    A main label larger than one slice gets dedicated slices, which are not paired with each other.
    """
    split_main = col("main.load") > slice_size
    num_mixed_slices = ceil(
        (col("rest") + when(split_main, 0).otherwise(col("main.load"))) / slice_size
    )
    num_main_slices = when(split_main, ceil(col("main.load") / slice_size)).otherwise(0)
    in_main_slice = split_main & (col("label") == col("main.label"))
    node_hash = xxhash64("node")
    slice_id = when(
        in_main_slice, num_mixed_slices + pmod(node_hash, num_main_slices)
    ).otherwise(pmod(node_hash, num_mixed_slices))
    partner_slices = sequence(
        lit(0),
        when(in_main_slice, num_mixed_slices).otherwise(
            num_mixed_slices + num_main_slices
        )
        - 1,
    )
    slice_pairs = members.select(
        "*", slice_id.alias("own"), explode(partner_slices).alias("partner")
    )
    return slice_pairs.filter(
        (col("own") != col("partner")) | (num_mixed_slices + num_main_slices == 1)
    ).select(
        "bucket",
        least("own", "partner").alias("low"),
        greatest("own", "partner").alias("high"),
        "node",
        "label",
    )


def _assign_clusters(sketches: DataFrame, components: DataFrame) -> DataFrame:
    assignments = sketches.join(materialize_lookup(components), "node", "left").select(
        struct("key", "row").alias("own"),
        coalesce("component", "node").alias("component"),
    )
    clusters = assignments.groupBy("component").agg(
        F.min("own").alias("best"), count("*").alias("rows")
    )
    representative = coalesce("best", "own")
    return assignments.join(
        materialize_lookup(clusters.filter(col("rows") > 1)), "component", "left"
    ).select(
        "own.key.doc_id",
        "own.key",
        representative["key"]["doc_id"].alias("class_id"),
        coalesce("rows", lit(1)).alias("class_size"),
        (representative["row"] == col("own.row")).alias("kept"),
    )
