"""Gap-based sessionization: inactivity longer than a given gap starts a new session."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from chartlake.functions.times import add_duration, time_bucket


def sessionize_buckets(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, totals: Sequence[str] = ()
) -> DataFrame:
    """Aggregate spans by key and time ``bucket``, and assign each bucket a ``session_no``.

    A span runs from ``started_at`` to ``ended_at``. Buckets are one gap wide, so spans that start
    in the same bucket share a session. The window sees one row per bucket, so its size is bounded
    by the time range rather than by the number of rows per key.
    """
    bucket = time_bucket(col("started_at"), gap).alias("bucket")
    buckets = spans.groupBy(*keys, bucket).agg(*span_aggregates(totals))
    window = Window.partitionBy(*keys).orderBy("bucket")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prior_end.isNull() | (
        col("started_at") > add_duration(max_prior_end, gap)
    )
    flagged = buckets.withColumn("_opens", is_new_session)
    return flagged.withColumn("session_no", count_if("_opens").over(window)).drop(
        "_opens"
    )


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, totals: Sequence[str] = ()
) -> DataFrame:
    """Return one span per session. The output can be merged again with late-arriving spans."""
    sessions = sessionize_buckets(spans, keys, gap, totals).groupBy(*keys, "session_no")
    return sessions.agg(*span_aggregates(totals)).drop("session_no")


def span_aggregates(totals: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return [*bounds, *[F.sum(name).alias(name) for name in totals]]
