"""Bin-pack tokenized documents into as few fixed-length sequences as possible."""

import re
from array import array
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartlake.llm.corpus import get_shuffle_partitions, text_or_empty
from chartlake.llm.segments import SEGMENT_BATCH_BYTES, make_segment_reader
from chartlake.llm.texts import (
    make_sliced_udf,
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_byte_buffers,
    make_struct_array,
)
from chartlake.sources.scratch import materialize_with_metrics

# Token ids are stored as little-endian unsigned integers of this width.
TOKEN_ID_BYTES = 4
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level BPE maps printable bytes to themselves, and the rest to code points from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_SYMBOLS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# Maximum number of steps for the Fekete-Schepers rounding functions used in the lower bound.
ROUNDING_STEPS = 20
PLACEMENT_SCHEMA = """item long, tie long, length long, sequence_id long, offset long, certified boolean,
    settled boolean, saved long"""


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of up to ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and the token ``ids`` as
    bytes. Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields one piece containing the EOS token, and long texts are never truncated. Rows with null
    ids and duplicate rows each get their own pieces. Other columns are ignored, and empty input
    returns no rows.
    """
    read_segments = make_segment_reader(
        documents.sparkSession, tokenizer_path, id_encoder, pa.binary()
    )

    def split_into_pieces(texts: pa.Array) -> pa.Array:
        segments, segment_token_ids = read_segments(texts)
        encoded = segments.join(
            segment_token_ids, eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")
        )
        data, doc_offsets = get_byte_buffers(encoded)
        doc_offsets = doc_offsets // TOKEN_ID_BYTES
        list_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = offsets_to_parent_indices(list_offsets)
        remaining_pieces = (
            list_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
        )
        piece_offsets = np.concatenate(
            [[0], doc_offsets[doc_indices + 1] - remaining_pieces * capacity]
        )
        pieces = make_struct_array(
            start=piece_offsets[:-1] - doc_offsets[doc_indices],
            ids=make_binary_array(data, piece_offsets * TOKEN_ID_BYTES),
        )
        return make_list_array(pieces, list_offsets)

    split_udf = make_sliced_udf(
        split_into_pieces,
        "array<struct<start: long, ids: binary>>",
        SEGMENT_BATCH_BYTES,
    )
    exploded_pieces = posexplode(split_udf(text_or_empty())).alias("piece", "cut")
    return documents.select("doc_id", exploded_pieces).select(
        "doc_id",
        "piece",
        "cut.start",
        expr(f"length(cut.ids) DIV {TOKEN_ID_BYTES}").alias("length"),
        "cut.ids",
    )


def id_encoder(definition: str) -> Callable[[str], bytes]:
    """Build a function that encodes text to token id bytes, given a tokenizer's JSON definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenize_word = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    # Under these conditions a plain word reaches the model unsplit, so calling the model directly
    # returns the same ids.
    supports_fast_path = (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and not any(token.content.strip().isalpha() for token in added_tokens)
    )

    def encode(text: str) -> bytes:
        if supports_fast_path and PLAIN_WORD.fullmatch(text):
            symbols, _ = charmap_decode(text.encode(), "strict", BYTE_SYMBOLS)
            return array("I", [token.id for token in tokenize_word(symbols)]).tobytes()
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    return encode


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding ``sequence_id``, ``offset``, ``certified``.

    Pieces (``doc_id``, ``piece``, ``length``) are hashed into partitions of about
    ``pieces_per_partition`` rows, and each partition is packed with best-fit decreasing. A
    partition is certified optimal if its sequence count equals the lower bound. Partially filled
    sequences from uncertified partitions are reshuffled and repacked up to ``max_repack_rounds``
    times, and a new packing is kept only if it uses fewer sequences. Packing runs on lengths only;
    the other columns are joined back once at the end. Existing columns with the same names as the
    added ones are overwritten.

    Ties in length are broken by a hash of the piece's id. Rows with null ids and duplicate rows
    are all placed, and empty input returns no rows. Raises ``ValueError`` if any length is null or
    outside 1..capacity.
    """
    length = col("length").cast("long")
    indexed_df, metrics = materialize_with_metrics(
        pieces.select(
            monotonically_increasing_id().alias("item"),
            xxhash64("doc_id", "piece").alias("tie"),
            length.alias("length"),
            struct("*").alias("row"),
        ),
        open=count("*"),
        fitting=count_if(length.between(1, capacity)),
    )
    if metrics["fitting"] < metrics["open"]:
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")

    # A sequence takes the id of its first piece. Each piece starts in its own sequence.
    pending_df = indexed_df.drop("row").withColumn("sequence_id", col("item"))
    finalized_dfs = []
    for round_index in range(max_repack_rounds + 1):
        num_partitions = max(-(-metrics["open"] // pieces_per_partition), 1)
        partition_id = pmod(
            xxhash64(lit(round_index), "sequence_id"), lit(num_partitions)
        )
        assigned_df = pending_df.withColumn("partition", partition_id.cast("int"))
        partitioned_df = assigned_df.repartitionById(
            min(num_partitions, get_shuffle_partitions(assigned_df)), "partition"
        )
        packed_df, metrics = materialize_with_metrics(
            partitioned_df.groupBy("partition").applyInArrow(
                _make_repacker(capacity), PLACEMENT_SCHEMA
            ),
            open=count_if(~col("settled")),
            saved=F.max("saved"),
        )
        finalized_dfs.append(packed_df.filter("settled"))
        pending_df = packed_df.filter("NOT settled")
        if num_partitions == 1 or not metrics["open"] or not metrics["saved"]:
            break

    added_columns = ("sequence_id", "offset", "certified")
    placements_df = reduce(DataFrame.unionByName, finalized_dfs, pending_df).select(
        "item", *added_columns
    )
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)), added_columns, col("row")
    )
    return (
        indexed_df.join(placements_df, "item").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` as bytes and piece ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )


def _make_repacker(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def repack(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("tie", "ascending"), ("item", "ascending")])
        item_ids = partition["item"].to_numpy()
        lengths = partition["length"].to_numpy()
        _, previous_bins = np.unique(
            partition["sequence_id"].to_numpy(), return_inverse=True
        )
        bins = min(previous_bins, best_fit_decreasing(lengths, capacity), key=np.max)
        order = np.argsort(bins, kind="stable")
        items_per_bin = np.bincount(bins)
        bin_offsets = lengths_to_offsets(items_per_bin)
        token_offsets = lengths_to_offsets(lengths[order])
        offsets = np.empty_like(lengths)
        offsets[order] = token_offsets[:-1] - np.repeat(
            token_offsets[bin_offsets[:-1]], items_per_bin
        )
        is_optimal = len(items_per_bin) == bin_count_lower_bound(lengths, capacity)
        is_full = np.diff(token_offsets[bin_offsets]) == capacity
        return pa.table(
            {
                "item": item_ids,
                "tie": partition["tie"],
                "length": lengths,
                "sequence_id": item_ids[order[bin_offsets[:-1]]][bins],
                "offset": offsets,
                "certified": np.full(len(item_ids), is_optimal),
                "settled": is_full[bins] | is_optimal,
                "saved": np.full(len(item_ids), previous_bins.max() - bins.max()),
            }
        )

    return repack


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing items longest first in the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    # Index bins by free space. Bit r of the mask is set if any bin has exactly r free.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins using dual feasible functions.

    A dual feasible function transforms lengths so that any items that fit in one bin still fit, so
    the sum of the transformed lengths gives a bound. Two families are composed here: thresholding
    (ignore items below a threshold, and count items that leave less free space than the threshold
    as a full bin) and rounding down to k steps.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    lower_thresholds = np.arange(capacity // 2 + 1)
    upper_thresholds = capacity - lower_thresholds + 1
    num_large_items = len(lengths) - lengths_to_offsets(counts)[upper_thresholds]

    def compute_bound(weights: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = lengths_to_offsets(counts * weights)
        return int(
            (
                num_large_items
                - (prefix_sums[lower_thresholds] - prefix_sums[upper_thresholds])
                // scaled_capacity
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, steps * capacity)

    rounded_bounds = (
        compute_bound(round_sizes(k), capacity * k)
        for k in range(1, ROUNDING_STEPS + 1)
    )
    return max(compute_bound(sizes, capacity), *rounded_bounds)
