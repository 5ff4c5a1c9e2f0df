"""Tests for the toxicity classifier. The abusive sentences here are synthetic test data."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32

from chartlake.llm import queries
from chartlake.llm.logistic import L2Penalty, SparseColumnMatrix, fit_paired_logistic
from chartlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from tests.llm.corpora import make_corpus_df, edge_case_records, random_text
from tests.support.compare import rows, table, collect_row_counts


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels with one identity term only in toxic text, another only in clean."""
    insults = ["idiots", "morons", "clowns", "losers"]
    toxic = [f"Gay people are {insults[n % 4]}! {random_text(n, 5)}" for n in range(60)]
    clean = [f"Straight people are here. {random_text(-n, 5)}" for n in range(1, 140)]
    documents_df = make_corpus_df(
        spark, [(n, text, None) for n, text in enumerate(toxic + clean)]
    )
    return documents_df, documents_df.select(
        "doc_id", (col("doc_id") < 60).cast("int").alias("toxic")
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_classifier(*biased)


def scores(spark, model, *texts):
    scored_df = score_toxicity(
        make_corpus_df(spark, [(n, text, None) for n, text in enumerate(texts)]), model
    )
    return [score for _, score in sorted(collect_row_counts(scored_df))]


def test_predicts_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    scored_rows = rows(queries.toxicity_scores(spark, data_dir))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in scored_rows if r["held_out"]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_excludes_held_out_labels_from_training(biased, tmp_path):
    documents_df, labels_df = biased
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels_df.filter(is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(documents_df, str(tmp_path)).weights == {}


def test_identity_term_swapping_debiases_neutral_mentions_and_still_flags_abuse(
    spark, biased, model
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "Those MORONS, those clowns",
    ]
    neutral_score, _, _ = scores(
        spark, train_classifier(*biased, TrainingConfig(fairness=0)), *texts
    )
    assert neutral_score > 0.5
    neutral_score, swapped_score, abuse_score = scores(spark, model, *texts)
    assert neutral_score == pytest.approx(swapped_score, abs=0.01)
    assert neutral_score < 0.1 < 0.9 < abuse_score


def test_long_text_does_not_dilute_score_of_trailing_insult(spark, model):
    short_score, long_score = scores(
        spark, model, "idiots", "harmless " * 100_000 + "idiots"
    )
    assert short_score == long_score > 0.5


def test_drops_toxic_rows_and_keeps_edge_cases(spark, model):
    documents_df = make_corpus_df(
        spark, [*edge_case_records(), (9, "you losers", None), (None, "idiots", "web")]
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert collect_row_counts(
        filtered_df.select("doc_id", "text", "source")
    ) == Counter(edge_case_records())


def test_flags_nothing_without_toxic_training_examples(spark, odd_corpus_dir):
    predictions_df = queries.toxicity_scores(spark, odd_corpus_dir).select(
        "doc_id", "predicted"
    )
    assert collect_row_counts(predictions_df) == Counter(
        (doc_id, 0) for doc_id, _, _ in edge_case_records()
    )


def test_fit_is_independent_of_initial_feature_set(spark):
    feature_mask = np.random.default_rng(0).random((300, 5)) < 0.3
    records = [
        (n, bool(row[0] or row[1]), np.flatnonzero(row).tolist())
        for n, row in enumerate(feature_mask)
    ]
    examples_df = spark.createDataFrame(
        records, "lot long, label boolean, features array<int>"
    )
    empty_pairs = SparseColumnMatrix.of(5, pa.chunked_array([], pa.list_(pa.int32())))
    penalty = L2Penalty(np.ones(5), empty_pairs, np.zeros(0))
    subset_weights, full_weights = (
        fit_paired_logistic(examples_df, penalty, np.arange(5) < n)[0] for n in (1, 5)
    )
    assert subset_weights == pytest.approx(full_weights, abs=1e-3)
    assert full_weights[:2].min() > 3 > 0.5 > full_weights[2:].max()
