"""Skew-tolerant lag, lead and running aggregates over groups of any size.

A plain window processes each group in a single task, so it is used only for groups that fit in
one. Hot groups are range-partitioned into slices that are processed in parallel, and each slice's
results are then combined with the aggregates of the group's other slices.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from chartlake.operators.keyed import join_on, order_keys_for_sort
from chartlake.sources.scratch import materialize, materialize_with_metrics

# A group is hot if its row count exceeds both this setting and the average shuffle partition size.
HOT_ROWS_SETTING = "spark.chartlake.hotGroupRows"
DEFAULT_HOT_ROWS = 50_000


@dataclass(frozen=True)
class WindowColumn:
    """A window expression that can be evaluated over a whole group or slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    # Computes a slice's partial aggregate from the value and the sort key of its rows.
    summarise: Callable[[Column, Column], Column]
    # Combines the result within the row's own slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str | Column) -> WindowColumn:
    """Return ``columns`` from the previous row as a struct, or null for the first row."""
    return WindowColumn(
        struct(*columns), lambda v, rows: lag(v).over(rows), max_by, coalesce
    )


def next_row(*columns: str | Column) -> WindowColumn:
    """Return ``columns`` from the next row as a struct, or null for the last row."""
    return WindowColumn(
        struct(*columns), lambda v, rows: lead(v).over(rows), min_by, coalesce
    )


def sum_before(value: Column) -> WindowColumn:
    """Return the running sum over all preceding rows, or 0 for the first row."""
    return WindowColumn(
        value,
        lambda v, rows: coalesce(F.sum(v).over(_preceding_rows_frame(rows)), lit(0)),
        lambda v, _: F.sum(v),
        operator.add,
    )


def max_before(value: Column) -> WindowColumn:
    """Return the maximum over all preceding rows, or null if they have no non-null value."""
    return WindowColumn(
        value,
        lambda v, rows: F.max(v).over(_preceding_rows_frame(rows)),
        lambda v, _: F.max(v),
        greatest,
    )


def group_sum(value: Column) -> WindowColumn:
    """Return the sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowColumn(
        value,
        lambda v, rows: F.sum(v).over(rows.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda _, group_total: group_total,
    )


def _preceding_rows_frame(rows: WindowSpec) -> WindowSpec:
    return rows.rowsBetween(Window.unboundedPreceding, -1)


# Adds named window columns to a DataFrame, with the grouping and ordering already bound.
WindowColumnAdder = Callable[[DataFrame, Mapping[str, WindowColumn]], DataFrame]


def add_window_columns(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **columns: WindowColumn
) -> DataFrame:
    """Add the window ``columns``. ``order`` must be unique within each group."""
    return apply_with_skew_handling(
        rows, group, order, lambda df, add_columns: add_columns(df, columns)
    )


def apply_with_skew_handling(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowColumnAdder], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to regular and hot groups separately, each with its own column adder.

    Regular groups are shuffled once, no matter how often ``transform`` adds window columns.
    """
    rows, metrics = materialize_with_metrics(rows, total=F.count("*"))
    group = order_keys_for_sort(rows, group)
    hot_hashes = _find_hot_groups(rows, group, metrics["total"])
    by_window = partial(_add_columns_by_window, group, order)
    by_slice = partial(_add_columns_by_slice, group, order)
    if not hot_hashes:
        return transform(rows, by_window)
    is_hot = xxhash64(*group).isin(hot_hashes)
    return transform(rows.filter(~is_hot), by_window).unionByName(
        transform(rows.filter(is_hot), by_slice)
    )


def _find_hot_groups(
    rows: DataFrame, group: Sequence[str], total_rows: int
) -> list[int]:
    """Return the key hashes of the hot groups, which never outnumber the shuffle partitions."""
    min_threshold = int(
        rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
    )
    threshold = max(total_rows // _get_shuffle_partitions(rows), min_threshold)
    if total_rows <= threshold:
        return []
    group_sizes = rows.groupBy(xxhash64(*group).alias("hash")).count()
    return [
        row["hash"] for row in group_sizes.filter(col("count") > threshold).collect()
    ]


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _add_columns_by_window(
    group: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: c.over(c.value, window) for name, c in columns.items()}
    )


def _add_columns_by_slice(
    group: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    # Range boundaries are non-deterministic, so materialize to give both reads the same slices.
    num_partitions = _get_shuffle_partitions(rows)
    partitioned = rows.repartitionByRange(num_partitions, *group, *order)
    rows = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_key = [*group, "_slice"]
    slice_aggregates = rows.groupBy(*slice_key).agg(
        *[
            c.summarise(c.value, struct(*order)).alias(name)
            for name, c in columns.items()
        ]
    )
    slice_window = Window.partitionBy(*group).orderBy("_slice")
    cross_slice = slice_aggregates.select(
        *slice_key,
        struct(
            *[c.over(col(n), slice_window).alias(n) for n, c in columns.items()]
        ).alias("_rest"),
    )
    within_slice = _add_columns_by_window(
        slice_key, order, rows.repartitionById(num_partitions, "_slice"), columns
    )
    combined_columns = {
        name: c.combine(col(name), col("_rest")[name]) for name, c in columns.items()
    }
    return (
        join_on(within_slice, cross_slice, slice_key)
        .withColumns(combined_columns)
        .drop("_slice", "_rest")
    )


def compute_exact_medians(
    rows: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values without collecting them.

    Counts each distinct value first, then uses cumulative counts to find the middle one or two.
    """
    value_counts = rows.filter(col(value).isNotNull()).groupBy(*group, value).count()
    count = col("count")
    below = col("below")
    total = col("total")
    cumulative = add_window_columns(
        value_counts, group, [value], below=sum_before(count), total=group_sum(count)
    )
    middle_values = cumulative.filter(
        (2 * below <= total) & (2 * (below + count) >= total)
    )
    return middle_values.groupBy(*group).agg(avg(value).alias("median"))
