"""A multiclass voting classifier, trained on feature-label counts and applied with a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    try_divide,
)

from chartlake.operators.keyed import join_on

# Minimum share of a feature's training rows that must have a label for the feature to vote for it.
MIN_SHARE = 0.05
# Votes are scaled to integers so that their sum does not depend on summation order.
_VOTE_SCALE = 1_000_000


def evidence(family: str, values: Column, weight: float) -> Column:
    """Build a feature family from a string array; its distinct values share ``weight`` equally."""
    distinct_values = array_distinct(array_compact(coalesce(values, array())))
    return struct(
        lit(family).alias("family"),
        distinct_values.alias("values"),
        lit(weight).alias("weight"),
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def predict_by_votes(
    examples: DataFrame, keys: Sequence[str], label: Column
) -> DataFrame:
    """Replace the ``features`` column, an array of ``evidence`` structs, with a ``prediction``.

    Rows with a non-null ``label`` form the training set. Each feature votes for labels in
    proportion to how often they co-occur, with smoothing that down-weights rare features. The
    highest score wins, with ties going to the smallest label; rows without votes fall back to the
    most frequent label. ``examples`` is read several times and should be materialized.
    """
    labelled = examples.withColumn("_label", label)
    families = labelled.select(*keys, "_label", inline("features"))
    features = families.select(
        *keys,
        "_label",
        "family",
        try_divide("weight", size("values")).alias("weight"),
        explode("values").alias("value"),
    )
    feature_key = ["family", "value"]
    label_counts = (
        features.filter(col("_label").isNotNull())
        .groupBy(*feature_key, "_label")
        .count()
    )
    feature_totals = label_counts.groupBy(*feature_key).agg(
        F.sum("count").alias("total")
    )
    model = join_on(label_counts, feature_totals, feature_key).filter(
        col("count") >= MIN_SHARE * col("total")
    )

    vote = col("weight") * col("count") / (col("total") + 1)
    scores = (
        join_on(features.drop("_label"), model, feature_key)
        .groupBy(*keys, "_label")
        .agg(F.sum((vote * _VOTE_SCALE).cast("bigint")).alias("count"))
    )
    top_label = F.min(struct(-col("count"), "_label"))["_label"].alias("prediction")
    fallback_label = (
        labelled.filter(col("_label").isNotNull())
        .groupBy("_label")
        .count()
        .agg(top_label)
    )
    predictions = examples.drop("features").join(
        scores.groupBy(*keys).agg(top_label), [*keys], "left"
    )
    return predictions.withColumn(
        "prediction", coalesce("prediction", fallback_label.scalar())
    )
