"""Gold table history, reconstructed from the change rows that were merged into each table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from chartlake.functions.times import utc_date
from chartlake.model import FEED_SEQUENCE, OBSERVATION_KEY, PROCEDURE_KEY
from chartlake.operators.keyed import (
    explode_change_images,
    latest_per_key,
    order_keys_for_sort,
)
from chartlake.operators.ordered import (
    WindowColumnAdder,
    next_row,
    apply_with_skew_handling,
    previous_row,
    sum_before,
)
from chartlake.sources.datasets import read_table
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.table import overwrite_table

OBSERVATION_STATE_COLUMNS = ("obs_code", "obs_value", "obs_unit", "obs_status")
PROCEDURE_STATE_COLUMNS = ("data_type", "proc_code", "proc_date", "proc_status")


def build_scd2_history(
    feed: DataFrame, keys: Sequence[str], state_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and period of unchanged ``state_columns``."""
    versions = latest_per_key(
        feed, [*keys, "file_modification_time"], ["change_id"]
    ).select(*keys, *state_columns, col("file_modification_time").alias("valid_from"))

    def build_periods(df: DataFrame, add_columns: WindowColumnAdder) -> DataFrame:
        with_previous = add_columns(df, {"earlier": previous_row(*state_columns)})
        changes = with_previous.filter(
            ~struct(*state_columns).eqNullSafe(col("earlier"))
        ).drop("earlier")
        return add_columns(
            changes, {"past": sum_before(lit(1)), "next": next_row("valid_from")}
        )

    return apply_with_skew_handling(
        versions, keys, ["valid_from"], build_periods
    ).select(
        *keys,
        (col("past") + 1).cast("int").alias("version_no"),
        *state_columns,
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def build_daily_change_feed(
    feed: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Build the change feed that results from merging each day's arrivals as one commit."""
    commit_day = utc_date(col("arrived_at")).alias("commit_day")
    sort_keys = order_keys_for_sort(feed, keys)
    daily_latest = feed.groupBy(*sort_keys, commit_day).agg(
        F.max(struct(*FEED_SEQUENCE, *value_columns)).alias("after")
    )
    pairs = daily_latest.withColumn(
        "before", _latest_from_prior_days("after", sort_keys, "commit_day")
    )
    applied_changes = pairs.filter(
        col("before").isNull() | (col("after") > col("before"))
    )
    return explode_change_images(applied_changes).select(
        "commit_day",
        "change_type",
        *keys,
        "change_id",
        "file_modification_time",
        *value_columns,
    )


def count_daily_merge_outcomes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows received and the keys inserted, updated and ignored per arrival day."""
    run_day = utc_date(col("arrived_at")).alias("run_day")
    sort_keys = order_keys_for_sort(feed, keys)
    daily_key_stats = feed.groupBy(*sort_keys, run_day).agg(
        F.max(struct(*FEED_SEQUENCE)).alias("best"),
        count("*").alias("rows"),
        count_distinct("change_id").alias("changes"),
    )
    incoming_sequence = col("best")
    stored_sequence = col("stored")
    run_metrics = (
        daily_key_stats.withColumn(
            "stored", _latest_from_prior_days("best", sort_keys, "run_day")
        )
        .groupBy("run_day")
        .agg(
            F.sum("rows").alias("received_rows"),
            F.sum(col("rows") - col("changes")).alias("repeated_rows"),
            count_if(stored_sequence.isNull()).alias("inserted_keys"),
            count_if(incoming_sequence > stored_sequence).alias("updated_keys"),
            count_if(incoming_sequence <= stored_sequence).alias("ignored_keys"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return run_metrics.withColumn(
        "table_rows", F.sum("inserted_keys").over(Window.orderBy("run_day"))
    )


def _latest_from_prior_days(
    column: str, keys: Sequence[str], day_column: str
) -> Column:
    """Return the maximum of ``column`` over the key's prior days.

    Expects one row per key and day, so even a hot key's window is bounded by the number of days.
    """
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy(day_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(prior_days)


def observation_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of observations, since gold keeps only the latest state."""
    feed = read_table(spark, data_dir, "observation_feed")
    history = build_scd2_history(feed, OBSERVATION_KEY, OBSERVATION_STATE_COLUMNS)
    path = output or new_scratch_path(spark, "observation_history")
    return overwrite_table(
        history, path, "Successive states of each observation", quality="gold"
    )


def procedure_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inserts and updates made to the procedures table by daily refreshes."""
    feed = read_table(spark, data_dir, "procedure_feed")
    return build_daily_change_feed(feed, PROCEDURE_KEY, PROCEDURE_STATE_COLUMNS)


def merge_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted, updated and ignored by each daily refresh of observations."""
    return count_daily_merge_outcomes(
        read_table(spark, data_dir, "observation_feed"), OBSERVATION_KEY
    )
