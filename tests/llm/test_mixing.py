"""Test temperature mixing: solving for the exponent and sampling by the resulting weights."""

from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chartlake.llm import queries
from chartlake.llm.mixing import MixtureConfig, mix_documents, build_mix_schedule
from tests.llm.corpora import make_corpus_df, edge_case_records, stored_rows
from tests.support.compare import rows, collect_row_counts

SIZES = np.array([10.0, 10.0, 100.0, 5000.0])


def mixture_weights(exponent, sizes=SIZES):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(weights):
    return -(weights * np.log(weights)).sum()


def solve_exponent(config):
    return config.exponent(*np.unique(SIZES, return_counts=True))


@pytest.mark.parametrize("evenness", [0, 0.3, 0.75, 1])
def test_exponent_achieves_target_entropy(evenness):
    exponent = solve_exponent(MixtureConfig(evenness, max_repeats=1000))
    target = (1 - evenness) * entropy(mixture_weights(1)) + evenness * np.log(
        len(SIZES)
    )
    assert entropy(mixture_weights(exponent)) == pytest.approx(target)


def test_max_repeats_takes_precedence_over_target_entropy():
    exponent = solve_exponent(MixtureConfig(evenness=1, max_repeats=3, budget=0.5))
    assert (
        0.5 * mixture_weights(exponent) / mixture_weights(1)
    ).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(max_repeats=1, budget=2)


def test_each_source_meets_token_quota_with_full_and_partial_epochs(spark, corpus_dir):
    input_counts = Counter(
        (source, doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, source in stored_rows(corpus_dir)
    )
    source_sizes = Counter()
    for source, _, n_tokens in input_counts.elements():
        source_sizes[source] += n_tokens
    samples = rows(queries.source_mix(spark, corpus_dir))
    sample_counts = Counter(map(itemgetter("source", "doc_id", "n_tokens"), samples))
    assert sample_counts.keys() <= input_counts.keys()
    assert 0 < samples[0]["exponent"] < 1
    weights = mixture_weights(
        samples[0]["exponent"], np.array(list(source_sizes.values()))
    )
    for (source, size), weight in zip(source_sizes.items(), weights):
        quota, source_rows = weight * source_sizes.total(), [
            row for row in input_counts if row[0] == source
        ]
        assert (
            abs(sum(row[2] * sample_counts[row] for row in source_rows) - quota)
            <= max(r[2] for r in source_rows) / 2
        )
        assert all(
            abs(sample_counts[row] / input_counts[row] - quota / size) <= 1
            for row in source_rows
        )
        assert all(sample_counts[row] <= 4 * input_counts[row] for row in source_rows)


def test_blocks_are_reshuffled_each_epoch_independently_of_partitioning(spark):
    records = [
        (doc_id, "a b", "large" if doc_id % 4 else "small") for doc_id in range(400)
    ]
    config = MixtureConfig(evenness=1, block_tokens=100)
    first, second = (
        build_mix_schedule(
            make_corpus_df(spark, records, num_partitions), config, tokens=lit(10)
        ).drop("key")
        for num_partitions in (1, 5)
    )
    assert collect_row_counts(first) == collect_row_counts(second)
    small_source_rows = rows(first.filter("source = 'small'").orderBy("position"))
    epoch_blocks = [
        key for key, _ in groupby(small_source_rows, itemgetter("epoch", "block"))
    ]
    block_orders = [
        [block for epoch, block in epoch_blocks if epoch == i] for i in (0, 1)
    ]
    assert sorted(block_orders[0]) == sorted(block_orders[1]) == list(range(10))
    assert block_orders[0] != block_orders[1]


def test_mix_documents_matches_schedule_and_preserves_schema(spark):
    documents = make_corpus_df(spark, edge_case_records())
    mixed_df = mix_documents(documents)
    assert mixed_df.dtypes == documents.dtypes
    expected = collect_row_counts(
        build_mix_schedule(documents).select("doc_id", "source")
    )
    assert collect_row_counts(mixed_df.select("doc_id", "source")) == expected
