"""Running totals in a seeded order, for skewed groups that may hold most of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from chartlake.llm.corpus import get_shuffle_partitions
from chartlake.sources.scratch import materialize_lookup, materialize

RANGES_PER_TASK = 8


def add_cumulative_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreak_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add each group's exclusive running sum of ``amount`` as ``before``, and its sum as ``total``.

    Rows are ordered by ``sort_key`` and then ``tiebreak_cols``. The sort key must be uniform over
    [0, 1), so that equal-width ranges spread even the largest group across all tasks. Only a
    group's per-range sums are shuffled to one partition. Nulls in ``group_cols`` compare equal.
    """
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(df)
    range_key = struct(*group_cols, floor(sort_key * num_ranges).alias("number"))
    temp_cols = {"_stretch": range_key, "_place": sort_key, "_amount": amount}
    df = materialize(df.withColumns(temp_cols).drop("before", "total"))

    def sum_preceding(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(running_window) - col("_amount")

    range_sums = df.groupBy("_stretch").agg(F.sum("_amount").alias("_amount"))
    group_window = Window.partitionBy(col("_stretch").withField("number", lit(0)))
    range_offsets = range_sums.select(
        "_stretch",
        sum_preceding(group_window.orderBy("_stretch.number")).alias("_start"),
        F.sum("_amount").over(group_window).alias("total"),
    )
    offset_in_range = sum_preceding(
        Window.partitionBy("_stretch").orderBy("_place", *tiebreak_cols)
    )
    with_offsets = df.join(materialize_lookup(range_offsets), "_stretch").withColumn(
        "before", col("_start") + offset_in_range
    )
    return with_offsets.drop("_start", *temp_cols)
