"""Weighted word shingles, their ProbMinHash signatures, and their exact similarity.

The similarity is the probability Jaccard index of Moulton and Jiang (2018), which equals the
standard Jaccard index when no shingle repeats. Signatures follow ProbMinHash1a of Ertl (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chartlake.llm.texts import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Allowance for floating-point error when comparing a similarity with the threshold.
TOLERANCE = 1e-9
# Maximum number of cells in each dense matrix chunk used to compare texts.
MAX_MATRIX_CELLS = 2**19


class WeightedShingles(NamedTuple):
    """A text's distinct shingles as sorted hashes, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def compute_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> list[WeightedShingles]:
    """Return each text's shingles of ``shingle_size`` lower-cased words; a shorter text yields one.

    A shingle that occurs n times has weight 1 + ln(n), so a repeated line cannot dominate a text.
    """
    words = split_words(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(
        words.codes
    )
    multipliers = _generate_odd_multipliers(shingle_size)
    results = []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        hashes = word_hashes[start:end]
        hashes = (
            hashes
            if len(hashes) >= shingle_size
            else np.pad(hashes, (0, shingle_size - len(hashes)))
        )
        shingles, counts = np.unique(
            np.convolve(hashes, multipliers, "valid"), return_counts=True
        )
        weights = 1 + np.log(counts)
        results.append(
            WeightedShingles(shingles.view(np.int64), weights / weights.sum())
        )
    return results


def compute_signatures(texts: Sequence[WeightedShingles], num_slots: int) -> np.ndarray:
    """Return a ProbMinHash signature of ``num_slots`` shingle hashes for each text.

    Two texts match in a slot with probability equal to their similarity. Each shingle arrives at
    random slots in a Poisson process whose rate is its weight, and each slot keeps its earliest
    arrival. Random draws are seeded by the shingle alone, so they are consistent across texts. A
    shingle is dropped once its arrival time exceeds that of every slot, which takes one arrival in
    a long text. The cost is about shingles + slots * ln(slots) rather than shingles * slots.
    """
    text_ids = offsets_to_parent_indices(
        lengths_to_offsets([len(text.hashes) for text in texts])
    )
    shingles = np.concatenate([text.hashes for text in texts]).view(np.uint64)
    rates = np.concatenate([text.weights for text in texts])
    last_times = np.zeros(len(shingles))
    min_times = np.full(len(texts) * num_slots, np.inf)
    signatures = np.zeros(len(texts) * num_slots, np.uint64)
    num_draws = 0
    while len(shingles):
        # Shingles of short texts need many arrivals, so grow the batch of draws geometrically.
        draw_ids = np.arange(num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64)
        num_draws += len(draw_ids)
        random_bits = splitmix64(shingles + draw_ids[:, None] * GOLDEN_RATIO_64)
        wait_times = -np.log(((random_bits >> 32) + 0.5) / 2**32) / rates
        arrival_times = last_times + wait_times.cumsum(axis=0)
        slot_ids = text_ids * num_slots + (
            (random_bits & 0xFFFFFFFF) * num_slots >> 32
        ).view(np.int64)
        draw_idx, shingle_idx = np.nonzero(arrival_times < min_times[slot_ids])
        candidate_slots = slot_ids[draw_idx, shingle_idx]
        candidate_times = arrival_times[draw_idx, shingle_idx]
        np.minimum.at(min_times, candidate_slots, candidate_times)
        is_earliest = candidate_times == min_times[candidate_slots]
        signatures[candidate_slots[is_earliest]] = shingles[shingle_idx[is_earliest]]
        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_ids]
        )
        shingles, rates, text_ids, last_times = (
            a[active] for a in (shingles, rates, text_ids, arrival_times[-1])
        )
    return signatures.reshape(-1, num_slots)


def compute_band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket id, so that equal bands share a bucket."""
    slot_hashes = splitmix64(signatures) * _generate_odd_multipliers(
        signatures.shape[1]
    )
    return (
        slot_hashes.reshape(len(slot_hashes), num_bands, -1).sum(axis=2).view(np.int64)
    )


def similarity(a: WeightedShingles, b: WeightedShingles) -> float:
    """Return the exact probability Jaccard index of two texts.

    This is the sum over shared shingles i of 1 / sum over all j of max(a[j] / a[i], b[j] / b[i]).
    """
    _, a_indices, b_indices = np.intersect1d(
        a.hashes, b.hashes, assume_unique=True, return_indices=True
    )
    p, q = a.weights[a_indices], b.weights[b_indices]
    # After sorting by p / q, the max is the second ratio for j <= i and the first ratio for j > i.
    order = np.argsort(p / q)
    p, q = p[order], q[order]
    return float((1 / ((1 - p.cumsum()) / p + (1 - q.sum() + q.cumsum()) / q)).sum())


def find_spanning_edges(
    texts: list[WeightedShingles], cluster_labels: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return a spanning forest of the similarity graph, treating known clusters as connected."""
    # If two texts have weights a and b on shared shingles, similarity <= 1 / (1/a + 1/b - 1).
    overlap = _compute_overlap_weights(texts)
    overlap_product = overlap * overlap.T
    is_candidate = (overlap_product > 0) & (
        overlap_product
        >= (threshold - TOLERANCE) * (overlap + overlap.T - overlap_product)
    )
    cluster_labels, edges = cluster_labels.copy(), []
    for i in range(len(texts)):
        for j in np.flatnonzero(
            is_candidate[i, :i] & (cluster_labels[:i] != cluster_labels[i])
        ):
            labels_differ = cluster_labels[i] != cluster_labels[j]
            if (
                labels_differ
                and similarity(texts[i], texts[j]) >= threshold - TOLERANCE
            ):
                edges.append((i, j))
                cluster_labels[cluster_labels == cluster_labels[i]] = cluster_labels[j]
    return edges


def _compute_overlap_weights(texts: list[WeightedShingles]) -> np.ndarray:
    """Return a matrix whose [i, j] entry is text i's weight on shingles shared with text j != i."""
    hashes = np.concatenate([text.hashes for text in texts])
    order = np.argsort(hashes)
    equals_next = np.diff(hashes[order]) == 0
    order = order[np.append(equals_next, False) | np.append(False, equals_next)]
    columns = lengths_to_offsets(np.diff(hashes[order]) != 0)[: len(order)]
    rows = offsets_to_parent_indices(
        lengths_to_offsets([len(text.hashes) for text in texts])
    )[order]
    weights = np.concatenate([text.weights for text in texts])[order]
    overlap = np.zeros((len(texts), len(texts)))
    chunk_width = max(MAX_MATRIX_CELLS // len(texts), 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        matrix = np.zeros((len(texts), columns[chunk][-1] - start + 1))
        matrix[rows[chunk], columns[chunk] - start] = weights[chunk]
        overlap += matrix @ np.sign(matrix).T
    return overlap
