"""Tests for token counting, compared against the tokenizers library."""

from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from chartlake.llm import queries
from chartlake.llm.segments import SegmentCache, split_segments, resolve_tokenizer_path
from chartlake.llm.token_counts import BpeTokenCounter, count_merges, count_tokens
from tests.llm.corpora import make_corpus_df, stored_rows, tricky_texts
from tests.support.compare import get_physical_plan, collect_row_counts


@cache
def library_and_counter(name):
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), BpeTokenCounter(
        Path(path).read_text(encoding="utf-8")
    )


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    tokenizer, _ = library_and_counter(queries.COUNTING_TOKENIZER)
    expected = Counter()
    for doc_id, text, _ in stored_rows(corpus_dir):
        token_count = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected[
            doc_id, len((text or "").encode()), token_count, token_count > 2048
        ] += 1
    assert collect_row_counts(queries.token_counts(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=strategies.lists(tricky_texts, min_size=1, max_size=4))
def test_segmentation_preserves_token_ids_and_bpe_counts(name, texts):
    tokenizer, counter = library_and_counter(name)
    segments = split_segments(pa.array(texts))
    all_segments = segments.distinct.take(segments.codes).to_pylist()
    for text, start, end in zip(texts, segments.offsets, segments.offsets[1:]):
        ids, text_segments = (
            tokenizer.encode(text, add_special_tokens=False).ids,
            all_segments[start:end],
        )
        ids_per_segment = [
            tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in text_segments
        ]
        assert [
            token for segment_ids in ids_per_segment for token in segment_ids
        ] == ids
        assert sum(map(counter.count, text_segments)) == counter.count(text) == len(ids)


def test_segment_cache_computes_only_new_or_evicted_segments(monkeypatch):
    monkeypatch.setattr("chartlake.llm.segments.REMEMBERED_SEGMENTS", 3)
    cache_misses = []
    segment_cache = SegmentCache(
        lambda text: cache_misses.append(text) or text.upper(), pa.string()
    )
    for letters in ("abc", "", "cd", "dab"):
        actual = segment_cache.results(pa.array(list(letters), pa.string()))
        assert actual.to_pylist() == list(letters.upper())
    assert cache_misses == list("abcdb")


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges(["a"], {}) == 0


def test_merges_very_long_word_without_splitting():
    tokenizer, counter = library_and_counter(queries.COUNTING_TOKENIZER)
    word = "thereandback" * 10_000
    assert counter.count(word) == len(tokenizer.encode(word, add_special_tokens=False))


def test_count_tokens_does_not_shuffle(spark, odd_corpus_dir):
    documents_df = spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    plan = get_physical_plan(
        count_tokens(documents_df, resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    assert "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="across"):
        count_tokens(make_corpus_df(spark, []), str(tmp_path / "t.json"))
