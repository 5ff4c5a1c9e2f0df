"""Tests for sequence packing: pieces against the tokenizers library, bins against brute force."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from chartlake.llm import packing, queries
from chartlake.llm.segments import resolve_tokenizer_path
from tests.llm.corpora import make_corpus_df, random_text, stored_rows, tricky_texts
from tests.support.compare import rows


@cache
def library_and_encoder():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    return tokenizer, packing.id_encoder(tokenizer.to_str())


def expected_pieces(records, capacity):
    tokenizer, _ = library_and_encoder()
    for doc_id, text, _ in records:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


def make_pieces_df(spark, lengths):
    records = [(doc_id, 0, length, "extra") for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(
        records, "doc_id long, piece int, length long, offset string"
    )


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [n for n, load in enumerate(loads) if load + first <= capacity]
    choices = [(*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins]
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in [*choices, (*loads, first)]
    )


def test_packs_every_token_once_with_near_optimal_sequence_count(spark, corpus_dir):
    packed_rows = rows(queries.packed_sequences(spark, corpus_dir))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    expected = expected_pieces(stored_rows(corpus_dir), 2048)
    assert Counter(
        tuple(row[name] for name in columns) for row in packed_rows
    ) == Counter((*piece, zlib.crc32(ids)) for *piece, ids in expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= sum(row["length"] for row in packed_rows) / 2048 * 1.005 + 1
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=tricky_texts | strategies.from_regex(packing.PLAIN_WORD, fullmatch=True))
def test_encoder_matches_reference_tokenizer_on_plain_words_and_edge_cases(text):
    tokenizer, encode = library_and_encoder()
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode(text) == np.array(ids, "<u4").tobytes()


def test_assembled_sequences_round_trip_every_piece(spark):
    records = [(doc_id, random_text(doc_id, doc_id), None) for doc_id in range(30)]
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(make_corpus_df(spark, records), path, 16, 0), 16
    )
    actual = [
        piece.tobytes()
        for sequence in packing.assemble_sequences(packed_df).collect()
        for piece in np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    ]
    assert Counter(actual) == Counter(ids for *_, ids in expected_pieces(records, 16))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(data=strategies.data(), capacity=strategies.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = data.draw(
        strategies.lists(strategies.integers(1, capacity), min_size=1, max_size=8)
    )
    bins = packing.best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = packing.bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert packing.bin_count_lower_bound(np.array([51] * 10), 100) == 10
    assert packing.bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert packing.bin_count_lower_bound(np.array([80] * 5 + [25] * 4), 100) == 6


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    assert packing.best_fit_decreasing(np.array([7, 5, 4, 1]), 10).tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_exchange_rounds_reduce_sequence_count_for_partitions_with_optimality_gap(
    spark,
):
    rng = random.Random(1)
    pieces_df = make_pieces_df(
        spark, [rng.randrange(15, 55) for _ in range(3000)]
    ).coalesce(1)
    baseline, exchanged = (
        rows(packing.pack_pieces(pieces_df, 100, 60, rounds)) for rounds in (0, 2)
    )
    assert sorted(row["doc_id"] for row in exchanged) == list(range(3000))
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert {row["certified"] for row in baseline} == {True, False}


@pytest.mark.parametrize("length", [None, 101])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        packing.pack_pieces(make_pieces_df(spark, [5, length]), 100)
