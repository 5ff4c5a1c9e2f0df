"""Test the attention network, and scoring against a brute-force baseline and held-out texts."""

import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from chartlake.llm import queries
from chartlake.llm.attention import Network, ForwardPass, ModelConfig, AdamTrainer
from chartlake.llm.language_model import TrainingSchedule, SubwordModel, score_documents
from chartlake.llm.segments import resolve_tokenizer_path
from tests.llm.corpora import make_corpus_df, nulls_last_key, random_text, stored_rows
from tests.support.compare import rows

SMALL_SHAPE = ModelConfig(width=4, stride=3, overlap=2, groups=2)
BASELINE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def random_network(config=SMALL_SHAPE):
    return Network(
        config, np.random.default_rng(0).normal(0, 0.7, len(Network(config).flat))
    )


def make_windows(config, *texts):
    return config.windows(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))


def log_probabilities(network, text):
    return (
        ForwardPass(network, make_windows(network.shape, text)[0])
        .log_probabilities()
        .ravel()
    )


def assert_matches_baseline(scored_rows, records, is_held_out):
    docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text, _ in records
    ]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in docs:
        score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        expected.append(
            (doc_id, is_held_out(doc_id), len(tokens), n_known, total, score)
        )
    actual = [tuple(row[name] for name in BASELINE_COLUMNS) for row in scored_rows]
    for results in (actual, expected):
        results.sort(key=lambda row: (nulls_last_key(row[0]), row[2:]))
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in expected
    ]


def test_gradient_matches_finite_differences():
    network, (windows, _) = random_network(), make_windows(
        SMALL_SHAPE, [0, 1, 2, 3, 3, 1, 0], [2, 2]
    )
    grads = random_network()
    ForwardPass(network, windows).backward(grads)

    def loss(params):
        return (
            -ForwardPass(Network(SMALL_SHAPE, params), windows)
            .log_probabilities()
            .sum()
        )

    steps = np.eye(len(network.flat)) * 1e-6
    expected = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6 for step in steps
    ]
    assert grads.flat == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("part", ["output", "bias"])
@pytest.mark.parametrize("factor", [-400, 400])
def test_network_with_extreme_logits_is_numerically_stable_and_trainable(part, factor):
    network = Network(SMALL_SHAPE, random_network().flat.astype(np.float32))
    getattr(network, part)[:] *= factor
    windows, text_ids = make_windows(
        SMALL_SHAPE, *product(range(SMALL_SHAPE.symbols), repeat=4)
    )
    log_probs = ForwardPass(network, windows).log_probabilities()
    assert np.isfinite(log_probs).all()
    assert np.exp(np.bincount(text_ids, log_probs.sum(axis=1))).sum() == pytest.approx(
        1, rel=1e-4
    )
    trainer = AdamTrainer(SMALL_SHAPE, network.flat, rate=0.04)
    for _ in range(10):
        trainer.step(windows)
    assert (
        ForwardPass(trainer.network, windows).log_probabilities().sum()
        > log_probs.sum()
    )


def test_odds_rescaling_preserves_probabilities_and_gradients(monkeypatch):
    def run_forward_backward():
        forward = ForwardPass(
            random_network(),
            make_windows(SMALL_SHAPE, [0, 1, 2, 3, 3, 1, 0], [2, 2])[0],
        )
        log_probs = forward.log_probabilities()
        grads = random_network()
        forward.backward(grads)
        return np.concatenate([log_probs.ravel(), grads.flat])

    expected = run_forward_backward()
    monkeypatch.setattr("chartlake.llm.attention.ODDS_LIMIT", 1.0)
    assert run_forward_backward() == pytest.approx(expected)


def test_overlapping_windows_score_each_symbol_once():
    texts = list(product(range(SMALL_SHAPE.symbols), repeat=5))
    windows, text_ids = make_windows(SMALL_SHAPE, *texts)
    totals = np.bincount(
        text_ids, ForwardPass(random_network(), windows).log_probabilities().sum(axis=1)
    )
    assert np.exp(totals).sum() == pytest.approx(1)


def test_attention_is_causal_and_carries_context_across_windows():
    first, second = (
        log_probabilities(random_network(), [0, n, 1, 2, 3, 0]) for n in (1, 2)
    )
    assert first[0] == second[0]
    assert (first[1:] != second[1:]).all()


def test_attention_learns_repeating_pattern_from_context():
    config = ModelConfig(width=8, stride=8, overlap=4, groups=2)
    rng = np.random.default_rng(0)
    trainer = AdamTrainer(
        config, Network.initial(config, np.full(4, 0.25), seed=0).flat, rate=0.03
    )
    for _ in range(300):
        texts = np.tile(rng.integers(0, 4, (16, 3)), 8)
        trainer.step(make_windows(config, *texts)[0])
    assert (
        np.exp(log_probabilities(trainer.network, np.tile([1, 1, 3], 8))[8:]).min()
        > 0.8
    )


def test_subwords_that_share_a_symbol_split_its_probability():
    counts = np.array([9.0, 0, 4, 1, 7, 0, 2])
    model = SubwordModel.untrained(counts, np.arange(7) % 2, SMALL_SHAPE, seed=0)
    unigrams = pa.array([np.uint16(subword).tobytes() for subword in range(7)])
    assert (
        10 ** model.log10_probabilities(unigrams).to_numpy()
    ).sum() == pytest.approx(1)


def test_baseline_uses_add_one_smoothing_and_scores_are_bounded(spark, corpus_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    scored_rows = rows(queries.language_model_scores(spark, corpus_dir))
    assert_matches_baseline(scored_rows, stored_rows(corpus_dir), is_held_out)
    assert all(-12 * row["n_subwords"] < row["score"] < 0 for row in scored_rows)


def test_held_out_texts_are_excluded_from_training_and_scored_by_word_order(spark):
    cycle = "one two three four five six seven".split() * 20
    train = [
        (n, " ".join(cycle[n % 7 :]) + " " + random_text(n, 2, 50), None)
        for n in range(200)
    ]
    held_out = [(-1, " ".join(cycle), None), (-2, " ".join(reversed(cycle)), None)]

    def compute_scores(records, num_partitions):
        scored_df = score_documents(
            make_corpus_df(spark, records, num_partitions),
            col("doc_id") < 0,
            resolve_tokenizer_path(queries.SCORING_TOKENIZER),
            schedule=TrainingSchedule(
                rates=(0.04, 0.02), step_windows=16, task_subwords=6000
            ),
            frequent_words=3,
        )
        assert_matches_baseline(rows(scored_df), records, lambda doc_id: doc_id < 0)
        return dict(scored_df.select("doc_id", "score").collect())

    train_scores = compute_scores(train, 1)
    all_scores = compute_scores(train + held_out, 4)
    assert {doc_id: all_scores[doc_id] for doc_id in train_scores} == pytest.approx(
        train_scores, rel=1e-4
    )
    assert all_scores[-1] > 0.2 * len(cycle) * log10(1 / 7) > all_scores[-2]
