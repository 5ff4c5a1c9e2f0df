"""Count BPE tokens without materializing them."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartlake.llm.corpus import text_or_empty
from chartlake.llm.segments import SEGMENT_BATCH_BYTES, make_segment_reader
from chartlake.llm.texts import make_sliced_udf

# BPE options under which the token count no longer equals the symbol count minus the merge count.
UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, in one scan with no shuffle.

    The tokenizer must be a byte-level BPE in the ``tokenizers`` library's JSON format. No special
    tokens are added, but one that appears literally in a text counts as a single token. A null or
    empty text has zero bytes and tokens, and long texts are never truncated. Rows with null ids and
    duplicate rows are counted normally. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    read_segments = make_segment_reader(
        spark,
        tokenizer_path,
        lambda definition: BpeTokenCounter(definition).count,
        pa.int64(),
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        segments, counts = read_segments(texts)
        return pa.array(segments.sum(counts.to_numpy()))

    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_sliced_udf(count_batch, "long", SEGMENT_BATCH_BYTES)(
            text_or_empty()
        ).alias("n_tokens"),
    )


class BpeTokenCounter:
    """Count tokens by splitting with the tokenizer's own pre-tokenizer and counting BPE merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, UNSUPPORTED_OPTIONS)
        )
        if not is_plain_bpe or not model["vocab"].keys() >= set(ByteLevel.alphabet()):
            raise ValueError("only a plain byte-level BPE can be counted by its merges")
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merge_pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        num_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._split(self._normalise(part)):
                symbols = [*word[:-1], word[-1] + self._word_end]
                num_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return num_tokens


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges in O(n log n), applying the lowest rank first and the leftmost on ties.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Pairs invalidated
    by an earlier merge are deleted lazily: they stay in the heap and are skipped when popped.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    # The trailing None is a sentinel for both the tail and, as index -1, the head of the list.
    nodes = [*symbols, None]
    next_indices = list(range(1, len(nodes)))
    prev_indices = list(range(-1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((nodes[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, nodes[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_merges
