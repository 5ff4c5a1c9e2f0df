"""Vectorized Arrow and NumPy helpers for processing batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Texts are processed in slices of about this size to bound each task's memory usage.
SLICE_BYTES = 8 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``SLICE_BYTES``, unless the session already sets a limit.

    Both the JVM and Python hold each batch off-heap, and Spark's default is eight times larger.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each batch one slice at a time.

    ``func`` takes non-null string or binary values and returns one result per value.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(text_slice) for text_slice in slices(texts, slice_bytes)]
        )
        # The worker is reused by other operators, which cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return values

    return arrow_udf(apply_in_slices, return_type)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each within ``slice_bytes`` bar its last text."""
    _, offsets = get_byte_buffers(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    for start, end in zip([0, *starts], [*starts, len(texts)]):
        yield texts[start:end]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker and caches it across tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and value offsets of a string or binary array."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.Array:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once."""

    distinct: pa.Array
    # ``codes`` holds each word's index into ``distinct``; ``offsets`` marks where each text starts.
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    def sum(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word) over the words of each text."""
        sums = np.zeros(len(self.offsets) - 1, word_values.dtype)
        has_words = np.diff(self.offsets) > 0
        sums[has_words] = np.add.reduceat(
            word_values.take(self.codes), self.offsets[:-1][has_words]
        )
        return sums

    def join(self, word_values: pa.Array, suffix: bytes) -> pa.Array:
        """Concatenate the binary values of each text's words in order, then append ``suffix``."""
        data, offsets = get_byte_buffers(word_values.take(self.codes))
        return pc.binary_join_element_wise(
            make_binary_array(data, offsets[self.offsets]), suffix, b""
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy()
    # Arrow emits an empty string for an empty text, and for leading or trailing whitespace.
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets = offsets - np.flatnonzero(is_empty).searchsorted(offsets)
    return Words.numbered(words, offsets)
