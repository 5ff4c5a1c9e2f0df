"""Split texts into segments and cache the tokenization of each distinct segment.

A BPE tokenizer pre-tokenizes text into words and never merges across word boundaries. A text can
therefore be split at any guaranteed word boundary, and its tokens are the concatenation of its
segments' tokens. Most segments repeat, so each worker caches their results.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartlake.llm.texts import (
    Words,
    make_binary_array,
    cache_per_worker,
    get_byte_buffers,
)

# Per-worker cache limits: the number of segments, and the size of each in bytes.
REMEMBERED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_BYTES = 48
# Segments use many times more memory than the source text, so keep slices small.
SEGMENT_BATCH_BYTES = 2**21

# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
SPACE, LETTER, MARK = 1, 2, 3
BYTE_CLASSES = np.zeros(256, np.uint8)
BYTE_CLASSES[list(b" \t\n\v\f\r")] = SPACE
BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalpha()]] = LETTER
BYTE_CLASSES[list(b".,;:!?")] = MARK

PROBE_TEXT = "It's a test.\n\nOf two,  spaced\tlines: 12.5 é! \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_segments(texts: pa.Array) -> Words:
    """Split before each whitespace run, and between an ASCII letter and sentence punctuation."""
    data, offsets = get_byte_buffers(texts)
    byte_classes = BYTE_CLASSES[data]
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (current == SPACE) & (previous != SPACE) | (current == MARK) & (
        previous == LETTER
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.numbered(
        make_binary_array(data, boundaries), boundaries.searchsorted(offsets)
    )


class SegmentCache:
    """LRU cache of a function's per-segment results, stored compactly in Arrow arrays."""

    def __init__(self, compute: Callable[[str], object], kind: pa.DataType):
        self._compute = compute
        self._segments = pa.array([], pa.string())
        self._results = pa.array([], kind)

    def results(self, distinct_segments: pa.Array) -> pa.Array:
        """Return the result for each distinct segment, computing only the cache misses."""
        batch_indices = pc.index_in(self._segments, distinct_segments)
        result_indices = np.full(len(distinct_segments), -1)
        result_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(result_indices < 0)
        result_indices[miss_indices] = len(self._results) + np.arange(len(miss_indices))
        uncached_segments = distinct_segments.take(miss_indices).to_numpy(
            zero_copy_only=False
        )
        new_results = pa.array(
            map(self._compute, uncached_segments), self._results.type
        )
        results = pa.concat_arrays([self._results, new_results]).take(result_indices)

        is_cacheable = (
            pc.binary_length(distinct_segments).to_numpy() <= MAX_CACHED_SEGMENT_BYTES
        )
        is_unused = batch_indices.is_null()
        self._segments, self._results = (
            pa.concat_arrays([recent.filter(is_cacheable), cached.filter(is_unused)])[
                :REMEMBERED_SEGMENTS
            ]
            for recent, cached in (
                (distinct_segments, self._segments),
                (results, self._results),
            )
        )
        return results


def make_segment_reader(
    spark: SparkSession,
    path: str,
    compute_factory: Callable[[str], Callable],
    kind: pa.DataType,
) -> Callable[[pa.Array], tuple[Words, pa.Array]]:
    """Build a worker-side function that returns text segments and one result per distinct segment.

    ``compute_factory`` receives the JSON definition of the tokenizer at ``path``, and returns a
    function that maps a segment to a result of Arrow type ``kind``.
    """
    definition = Path(path).read_text(encoding="utf-8")
    _validate_word_splitting(Tokenizer.from_str(definition), path)
    broadcast_definition = spark.sparkContext.broadcast(definition)
    get_cache = cache_per_worker(
        spark, lambda: SegmentCache(compute_factory(broadcast_definition.value), kind)
    )

    def read_segments(texts: pa.Array) -> tuple[Words, pa.Array]:
        segments = split_segments(texts)
        return segments, get_cache().results(segments.distinct)

    return read_segments


def _validate_word_splitting(tokenizer: Tokenizer, path: str) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    segments = split_segments(pa.array([PROBE_TEXT]))
    parts = segments.distinct.take(segments.codes).to_pylist()
    if [token for part in parts for token in encode(part)] != encode(PROBE_TEXT):
        raise ValueError(f"the tokens of {path} reach across the ends of words")
