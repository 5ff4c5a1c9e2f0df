"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on binary word and word-prefix features. Labelled data tends to
mention some groups mostly in abusive text, so a naive fit would flag any mention of them. To
counter this, identity terms in each labelled sentence are swapped for others in the same category,
and any change in the logit is penalised. This is counterfactual logit pairing (Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from chartlake.llm.corpus import text_or_empty
from chartlake.llm.logistic import (
    L2Penalty,
    SparseColumnMatrix,
    predict_probabilities,
    fit_paired_logistic,
)
from chartlake.llm.texts import (
    make_sliced_udf,
    limit_arrow_batch_size,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slices,
    split_words,
)
from chartlake.sources.scratch import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

# Identity terms by category. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary transgender trans cisgender",
    "gay lesbian bisexual queer homosexual heterosexual straight",
    "gays lesbians bisexuals homosexuals heterosexuals",
    "christian muslim jewish jew hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european hispanic latino arab indigenous",
    "blacks whites asians africans europeans hispanics latinos arabs",
    "american mexican chinese indian nigerian german french spanish russian turkish",
    "americans mexicans indians nigerians germans russians turks",
    "immigrant refugee citizen",
    "immigrants refugees citizens",
    "blind deaf disabled autistic elderly young",
)
# Prefixes of these lengths are used as features alongside whole words, to cover inflections.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
# Features use many times more memory than the source text, so keep slices small.
FEATURIZE_BATCH_BYTES = 2**21
SWAPS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier."""

    # Limits on the deterministic sample of labelled rows and on the number of features.
    max_examples: int = 100_000
    max_features: int = 20_000
    # L2 strength relative to the summed log loss, for a feature with even odds of being toxic.
    # It is divided by the squared odds, so that weight goes to the most predictive features.
    shrinkage: float = 0.2
    # Per-example penalty on the mean squared change in the logit under an identity swap.
    fairness: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Per-feature weights and a bias. Whole-word features end in a space; prefixes do not.

    Weights are non-negative, so no amount of benign text around an insult can lower the score.
    """

    weights: dict[str, float]
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that the text as a whole is toxic."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            feature_ids = _extract_feature_ids(
                texts, pa.array(broadcast_weights.value.keys(), pa.string())
            )
            return pa.array(
                predict_probabilities(
                    feature_ids,
                    np.fromiter(broadcast_weights.value.values(), float),
                    bias,
                )
            )

        return make_sliced_udf(score_batch, "double", FEATURIZE_BATCH_BYTES)(text)


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and labels with a null id are ignored. Texts are deduplicated, and a text is toxic
    if any of its labels is. With no toxic examples, the model flags nothing.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with temporary_steps():
        return _fit_model(
            _build_training_examples(documents, labels, config.max_examples), config
        )


def _fit_model(sample_df: DataFrame, config: TrainingConfig) -> ToxicityModel:
    examples_df, counts = materialize_with_metrics(
        sample_df, total=count("*"), toxic=count_if("toxic")
    )
    feature_stats = _select_features(
        examples_df, counts["toxic"], counts["total"], config.max_features
    )
    vocabulary = feature_stats["feature"].combine_chunks().cast(pa.string())
    featurize_udf = make_sliced_udf(
        lambda texts: _extract_feature_ids(texts, vocabulary),
        "array<int>",
        FEATURIZE_BATCH_BYTES,
    )
    labelled_df = examples_df.select(
        xxhash64("text").alias("lot"), col("toxic").alias("label"), "text"
    )
    feature_diffs = _build_counterfactuals(
        examples_df, config.identity_terms, vocabulary
    )
    feature_diffs = feature_diffs.groupBy("lost", "won").count().toArrow()
    diff_counts = feature_diffs["count"].to_numpy()
    odds = feature_stats["odds"].to_numpy()
    penalty = L2Penalty(
        config.shrinkage / odds**2,
        SparseColumnMatrix.of(
            len(vocabulary), plus=feature_diffs["won"], minus=feature_diffs["lost"]
        ),
        config.fairness * counts["total"] * diff_counts / max(diff_counts.sum(), 1),
    )
    training_df = materialize(
        labelled_df.withColumn("features", featurize_udf("text")).drop("text")
    )
    weights, bias = fit_paired_logistic(training_df, penalty, likely=odds >= 1)
    feature_weights = zip(vocabulary.to_pylist(), weights.tolist())
    return ToxicityModel(
        {feature: weight for feature, weight in feature_weights if weight > 0}, bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` in [0, 1] from its text alone, with no shuffle.

    A null or empty text gets the model's minimum score, and long texts are never truncated. Rows
    with null ids and duplicate rows are scored normally, so identical texts get the same score.
    Other columns are ignored, and empty input returns no rows.
    """
    score = model.score(documents.sparkSession, text_or_empty())
    return documents.select("doc_id", score.alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return documents.filter(
        model.score(documents.sparkSession, text_or_empty()) < threshold
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    grouped_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels_df = grouped_labels.agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_df = doc_labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample_df = materialize_lookup(
        matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        sample_df, "doc_id"
    )
    return texts_df.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _extract_token_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of token indices and features for whitespace-delimited tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", " "
    )
    parts = pc.split_pattern(pc.ascii_trim_whitespace(normalized), " ")
    # A prefix longer than its word includes the trailing space, so it equals the whole word.
    words = pc.binary_join_element_wise(parts.flatten(), " ", "")
    features = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in PREFIX_LENGTHS),
    ]
    return np.tile(
        offsets_to_parent_indices(parts.offsets.to_numpy()), len(features)
    ), pa.concat_arrays(features)


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct feature ids, and the vocabulary they index into."""
    words = split_words(texts)
    token_indices, features = _extract_token_features(words.distinct)
    vocabulary = features.unique() if vocabulary is None else vocabulary
    feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    vocab_size = max(len(vocabulary), 1)
    token_indices, feature_ids = _deduplicate_pairs(
        token_indices[feature_ids >= 0], feature_ids[feature_ids >= 0], vocab_size
    )
    feature_counts = np.bincount(token_indices, minlength=len(words.distinct))
    matched_positions = np.flatnonzero(feature_counts.take(words.codes))
    text_indices = words.offsets.searchsorted(matched_positions, "right") - 1
    text_indices, codes = _deduplicate_pairs(
        text_indices, words.codes[matched_positions], max(len(feature_counts), 1)
    )
    text_feature_ids = feature_ids[
        concat_ranges(lengths_to_offsets(feature_counts)[codes], feature_counts[codes])
    ]
    text_indices, text_feature_ids = _deduplicate_pairs(
        np.repeat(text_indices, feature_counts[codes]), text_feature_ids, vocab_size
    )
    return (
        make_list_array(
            text_feature_ids.astype(np.int32),
            text_indices.searchsorted(np.arange(len(texts) + 1)),
        ),
        vocabulary,
    )


def _extract_feature_ids(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    return _extract_features(texts, vocabulary)[0]


def _deduplicate_pairs(
    major: np.ndarray, minor: np.ndarray, stride: int
) -> tuple[np.ndarray, ...]:
    pair_keys = np.sort(major.astype(np.int64) * stride + minor)
    return np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], stride)


def _select_features(
    examples_df: DataFrame, num_toxic: int, num_examples: int, limit: int
) -> pa.Table:
    """Select the features most significantly over-represented in toxic texts, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for texts in slices(batch["text"], FEATURIZE_BATCH_BYTES):
                (id_lists, vocabulary), (slice_labels, labels) = _extract_features(
                    texts
                ), np.split(labels, [len(texts)])
                feature_ids = id_lists.flatten().to_numpy()
                text_indices = offsets_to_parent_indices(id_lists.offsets.to_numpy())
                toxic_counts = np.bincount(
                    feature_ids[slice_labels[text_indices]], minlength=len(vocabulary)
                )
                total_counts = np.bincount(feature_ids, minlength=len(vocabulary))
                yield pa.record_batch(
                    {"feature": vocabulary, "hits": toxic_counts, "seen": total_counts}
                )

    partial_counts_df = examples_df.mapInArrow(
        count_features, "feature string, hits long, seen long"
    )
    toxic_count = F.sum("hits")
    total_count = F.sum("seen")
    base_rate = (num_toxic + 0.5) / (num_examples + 1)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(observed / expected), lit(0))

    log_likelihood_ratio = g_test_term(
        toxic_count, total_count * base_rate
    ) + g_test_term(total_count - toxic_count, total_count * (1 - base_rate))
    is_overrepresented = (toxic_count >= 2) & (toxic_count > total_count * base_rate)
    stats_df = partial_counts_df.groupBy("feature").agg(
        when(is_overrepresented, log_likelihood_ratio).alias("evidence"),
        (toxic_count / (total_count - toxic_count + 1)).alias("odds"),
        total_count.alias("texts"),
    )
    ranked_df = stats_df.filter(col("evidence") > 1).orderBy(
        desc("evidence"), "feature"
    )
    return _drop_redundant_prefixes(ranked_df.limit(limit).toArrow())


def _drop_redundant_prefixes(feature_stats: pa.Table) -> pa.Table:
    """Drop prefixes with the same document frequency as a longer feature that extends them."""
    doc_freqs = list(
        zip(feature_stats["feature"].to_pylist(), feature_stats["texts"].to_pylist())
    )
    redundant = {
        (feature[:n], doc_freq)
        for feature, doc_freq in doc_freqs
        for n in PREFIX_LENGTHS
        if n < len(feature)
    }
    return feature_stats.filter(
        pa.array([pair not in redundant for pair in doc_freqs], pa.bool_())
    )


def _build_counterfactuals(
    examples_df: DataFrame, identity_terms: Sequence[str], vocabulary: pa.Array
) -> DataFrame:
    """Return the feature ids removed (``lost``) and added (``won``) by each identity term swap."""
    term_groups = {
        term: line.split() for line in identity_terms for term in line.split()
    }
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, term_groups))})\b"

    def featurize_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matching_texts = batch["text"].filter(
                pc.match_substring_regex(batch["text"], pattern)
            )
            swaps = (
                pair
                for text in matching_texts.to_pylist()
                for pair in _generate_identity_swaps(text, term_groups)
            )
            for swap_batch in batched(swaps, SWAPS_PER_BATCH):
                columns = [
                    _extract_feature_ids(pa.array(sentences), vocabulary)
                    for sentences in zip(*swap_batch)
                ]
                yield pa.record_batch(columns, ["stated", "swapped"])

    pairs_df = examples_df.select("text").mapInArrow(
        featurize_swaps, "stated array<int>, swapped array<int>"
    )
    removed = array_except("stated", "swapped")
    added = array_except("swapped", "stated")
    return pairs_df.select(removed.alias("lost"), added.alias("won"))


def _generate_identity_swaps(
    text: str, term_groups: dict[str, list[str]]
) -> Iterator[tuple[str, str]]:
    """Yield an (original, swapped) sentence pair for each identity term substitution.

    Sentences, and words within a sentence, are deduplicated because repeats add no features.
    """
    for sentence in set(re.split(r"[.!?\n]+", text.lower())):
        words = dict.fromkeys(re.findall(r"[^\W_]+", sentence))
        for term in term_groups.keys() & words:
            for replacement in set(term_groups[term]) - {term}:
                swapped = (replacement if word == term else word for word in words)
                yield " ".join(words), " ".join(swapped)
