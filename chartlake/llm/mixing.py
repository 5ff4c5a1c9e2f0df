"""Temperature-based source mixing: downsample large sources and upsample small ones."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    try_divide,
)

from chartlake.llm.corpus import (
    document_key,
    replicate_documents,
    seeded_fraction,
    text_or_empty,
)
from chartlake.llm.offsets import add_cumulative_offsets
from chartlake.sources.scratch import materialize_lookup, materialize

BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for temperature-based source mixing."""

    # Target entropy of the source weights, from the corpus distribution (0) to uniform (1).
    evenness: float = 0.75
    # Maximum number of epochs per source. Takes precedence over the target entropy.
    max_repeats: float = 4.0
    # Token budget of the mix, as a multiple of the corpus token count.
    budget: float = 1.0
    # Approximate number of tokens in each shuffle block of a source.
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.evenness <= 1 or not 0 < self.budget <= self.max_repeats:
            raise ValueError(
                "evenness must be in [0, 1], and budget in (0, max_repeats]"
            )

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the token-share exponent that meets the target, given a source size histogram.

        Lowering it from 1 raises both the entropy and the repeat count of the smallest source.
        """
        shares = sizes / (sizes @ source_counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ source_counts)

        def compute_entropy(exponent: float) -> float:
            return (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ source_counts
            )

        target_entropy = compute_entropy(1) + self.evenness * (
            compute_entropy(0) - compute_entropy(1)
        )

        def is_within_limits(exponent: float) -> bool:
            repeats = self.budget * (compute_weights(exponent) / shares).max()
            return (
                compute_entropy(exponent) <= target_entropy
                and repeats <= self.max_repeats
            )

        return _bisect_lower_bound(is_within_limits)


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def build_mix_schedule(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row for each time a document is sampled into the mix.

    A source's ``weight`` is its token share raised to ``exponent`` and normalised, and its quota is
    that fraction of the budget. Each ``epoch`` of a source reads its blocks in a new seeded order,
    and the last epoch stops within half a document of the quota. Sorting by ``position``, the
    fraction of the quota used so far, interleaves the sources in proportion to their weights. The
    other columns are ``doc_id``, ``key``, ``source``, ``n_tokens`` and ``block``.

    ``tokens`` is a document's token count, by default its word count plus an end-of-document token.
    Counts that are null or below 1 are treated as 1, so null and empty texts are sampled too. Long
    texts are never truncated. Null sources form their own group. Duplicate rows and rows with null
    ids count as separate documents, and ties are broken by id. Other columns are ignored, and empty
    input returns no rows.
    """
    return _sample_to_quota(_get_document_sizes(documents, tokens), config)


def mix_documents(
    documents: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return each document, with all its columns, as often as ``build_mix_schedule`` samples it."""
    doc_sizes = _get_document_sizes(documents, tokens)
    copy_counts = (
        _sample_to_quota(doc_sizes, config, "row")
        .groupBy("row")
        .agg(count("*").alias("copies"))
    )
    return replicate_documents(
        documents, doc_sizes.join(copy_counts, "row", "left").fillna({"copies": 0})
    )


def _get_document_sizes(documents: DataFrame, tokens: Column | None) -> DataFrame:
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(r"\S+")) + 1
    token_count = greatest(tokens.cast("long"), lit(1)).alias("n_tokens")
    row_id = monotonically_increasing_id().alias("row")
    return materialize(documents.select(row_id, document_key(), "source", token_count))


def _compute_source_weights(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source with its ``size``, sampling ``weight`` and token ``quota``."""
    totals = materialize(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    )
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = totals.groupBy("size").count().toArrow().sort_by("size")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = config.exponent(sizes, source_counts) if len(sizes) else 1.0
    weight = try_divide(
        F.pow("size", exponent), lit(float(sizes**exponent @ source_counts))
    )
    quota = weight * config.budget * float(sizes @ source_counts)
    return totals.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _sample_to_quota(
    doc_sizes: DataFrame, config: MixtureConfig, *passthrough_cols: str
) -> DataFrame:
    size, quota = col("size"), col("quota")
    random_fraction = seeded_fraction(config.seed, "key")
    candidates = doc_sizes.join(
        materialize_lookup(
            _compute_source_weights(doc_sizes, config).withColumnRenamed(
                "source", "weighed"
            )
        ),
        col("source").eqNullSafe(col("weighed")),
    ).select(
        "*",
        random_fraction.alias("lot"),
        floor(random_fraction * ceil(size / config.block_tokens)).alias("block"),
        explode(sequence(lit(0), ceil(quota / size).cast("int") - 1)).alias("epoch"),
    )
    block_sort_key = seeded_fraction(config.seed, "source", "epoch", "block")
    tiebreak_cols = ["block", "lot", "key"]
    with_offsets = add_cumulative_offsets(
        candidates.drop("weighed"),
        ["source", "epoch"],
        block_sort_key,
        tiebreak_cols,
        col("n_tokens"),
    )
    tokens_used = col("epoch") * size + col("before")
    return with_offsets.filter(tokens_used + col("n_tokens") / 2 <= quota).select(
        "key.doc_id",
        "key",
        "source",
        "n_tokens",
        "epoch",
        "block",
        (tokens_used / quota).alias("position"),
        "weight",
        "exponent",
        *passthrough_cols,
    )
