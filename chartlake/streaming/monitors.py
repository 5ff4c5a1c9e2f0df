"""Operational ingestion metrics per sender.

State is kept in a merged table rather than Spark's state store: a watermark would drop late loads,
and without one the store could never evict state.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chartlake.functions.times import elapsed_units, utc_date
from chartlake.functions.values import sender
from chartlake.functions.xml_variant import is_corrupt
from chartlake.operators.sessions import merge_sessions
from chartlake.sources.datasets import stream_documents, stream_table
from chartlake.sources.merged_table import MergedTable
from chartlake.sources.scratch import new_scratch_path
from chartlake.streaming import flow

LATE_THRESHOLD = timedelta(days=1)
SESSION_GAP = timedelta(minutes=30)

_DAILY_KEY = ("sender", "load_day")
_COUNT_COLUMNS = ("loads", "total_bytes", "corrupt_loads", "late_loads")


def track_ingest(bronze: DataFrame, path: str) -> MergedTable:
    """Aggregate a stream of loads into daily volume, corruption and lag metrics at ``path``."""
    lag = elapsed_units(
        col("file_modification_time"), col("load_datetime"), timedelta(seconds=1)
    )
    loads = bronze.select(
        sender(col("file_path")).alias("sender"),
        utc_date(col("load_datetime")).alias("load_day"),
        lit(1).cast("bigint").alias("loads"),
        col("file_size").alias("total_bytes"),
        is_corrupt(col("value")).cast("bigint").alias("corrupt_loads"),
        (lag > LATE_THRESHOLD.total_seconds()).cast("bigint").alias("late_loads"),
        lag.alias("max_lag_seconds"),
    )
    table = MergedTable(
        bronze.sparkSession,
        path,
        _DAILY_KEY,
        _merge_daily_metrics,
        comment="Loads per sender",
    )
    flow.run(loads, table)
    return table


def _merge_daily_metrics(days: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return days.groupBy(*_DAILY_KEY).agg(
        *sums, F.max("max_lag_seconds").alias("max_lag_seconds")
    )


def track_sessions(bronze: DataFrame, path: str) -> MergedTable:
    """Sessionize a stream of loads by sender. A late load may merge two existing sessions."""
    loads = bronze.select(
        sender(col("file_path")).alias("sender"),
        col("load_datetime").alias("started_at"),
        col("load_datetime").alias("ended_at"),
        lit(1).cast("bigint").alias("loads"),
        col("file_size").alias("total_bytes"),
    )
    merge_fn = partial(
        merge_sessions,
        keys=["sender"],
        gap=SESSION_GAP,
        totals=["loads", "total_bytes"],
    )
    table = MergedTable(
        bronze.sparkSession, path, ["sender"], merge_fn, comment="Delivery sessions"
    )
    flow.run(loads, table)
    return table


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily volume, corrupt load counts and ingestion lag for each sender."""
    path = output or new_scratch_path(spark, "ingest_metrics")
    return track_ingest(stream_documents(spark, data_dir), path).read()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each sender's delivery sessions, split at inactivity gaps of over 30 minutes."""
    path = output or new_scratch_path(spark, "delivery_sessions")
    return track_sessions(stream_table(spark, data_dir, "bronze_files"), path).read()
