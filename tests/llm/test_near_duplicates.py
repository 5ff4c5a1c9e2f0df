"""Test ProbMinHash and near-duplicate clustering against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm import minhash, queries
from chartlake.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from tests.llm.corpora import make_corpus_df, nulls_last_key, random_text, stored_rows
from tests.support.compare import collect_row_counts


def shingle_weights(text, size=5):
    words = (text or "").lower().encode().split()
    counts = Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )
    return {shingle: 1 + log(count) for shingle, count in counts.items()}


def reference_similarity(a, b):
    weight_pairs = Counter(
        (a.get(shingle, 0), b.get(shingle, 0)) for shingle in a.keys() | b.keys()
    )
    return sum(
        count / sum(n * max(x / p, y / q) for (x, y), n in weight_pairs.items())
        for (p, q), count in weight_pairs.items()
        if p and q
    )


def expected_clusters(records):
    weights = [shingle_weights(text) for _, text, _ in records]
    shingle_hashes = [frozenset(map(hash, doc_weights)) for doc_weights in weights]
    clusters = [{i} for i in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        is_candidate = b not in clusters[a] and not shingle_hashes[a].isdisjoint(
            shingle_hashes[b]
        )
        if is_candidate and reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    canonical = [
        min(members, key=lambda n: (nulls_last_key(records[n][0]), n))
        for members in clusters
    ]
    return Counter(
        (record[0], records[canonical[n]][0], len(clusters[n]), canonical[n] == n)
        for n, record in enumerate(records)
    )


def mutate_text(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_all_pairs_reference(spark, corpus_dir):
    expected = expected_clusters(stored_rows(corpus_dir))
    assert collect_row_counts(queries.near_duplicates(spark, corpus_dir)) == expected


def test_oversized_buckets_preserve_cluster_connectivity(spark):
    original = random_text("original", 200)
    passage = random_text("passage", 150)
    long_text = random_text("line", 400)
    texts = [
        original,
        *[mutate_text(original, i % 8, i) for i in range(80)],
        *[mutate_text(mutate_text(original, 9, "rival"), 1, i) for i in range(20)],
        *[f"{passage} {random_text(i // 2, 45)} {i}" for i in range(40)],
        *[
            " ".join(long_text.split()[start : start + 100])
            for start in range(0, 300, 8)
        ],
        # The first two are exactly at the 0.8 similarity threshold; the third is just below it.
        *[random_text("edge", num_words) for num_words in (84, 104, 130)],
    ]
    records = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, records), NearDuplicateConfig(slice_texts=6)
    )
    assert collect_row_counts(clusters_df.drop("key")) == expected_clusters(records)


@pytest.mark.parametrize("seed", range(5))
def test_similarity_and_signature_estimate_match_reference(seed):
    texts = [
        random_text(f"{seed} {i}", 20 + 60 * seed, vocabulary=40) for i in range(2)
    ]
    shingled = minhash.compute_weighted_shingles(pa.array(texts), 1)
    expected = reference_similarity(*(shingle_weights(text, 1) for text in texts))
    assert minhash.similarity(*shingled) == pytest.approx(expected)
    first, second = minhash.compute_signatures(shingled, 8192)
    assert (first == second).mean() == pytest.approx(expected, abs=0.02)
    assert minhash.find_spanning_edges(shingled, np.arange(2), expected) == [(1, 0)]
    assert minhash.find_spanning_edges(shingled, np.arange(2), expected + 1e-6) == []


def test_signature_is_independent_of_other_texts_in_batch():
    shingled = minhash.compute_weighted_shingles(
        pa.array(["", random_text(1, 12), random_text(2, 5000)]), 5
    )
    unbatched = [minhash.compute_signatures([text], 64)[0] for text in shingled]
    assert (minhash.compute_signatures(shingled, 64) == unbatched).all()
    assert all(
        np.isin(row.view(np.int64), text.hashes).all()
        for row, text in zip(unbatched, shingled)
    )
