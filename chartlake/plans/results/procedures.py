"""Procedure frequency rankings and repeat rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lead,
    row_number,
)

from chartlake.functions.times import add_duration, time_bucket, utc_year
from chartlake.gold import read_current_procedures, filter_identified_patients
from chartlake.model import PATIENT_KEY
from chartlake.operators.keyed import join_on


def compute_repeat_rates(
    procedures: DataFrame, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Compute, per code, the share of completed procedures a patient repeated within ``max_gap``.

    Events are grouped into time buckets of width ``max_gap``. Every event in a bucket except the
    last counts as repeated; the last counts if the next bucket's first event is within ``max_gap``.
    The window runs over buckets rather than events, so the date range bounds its partition size.
    """
    series_keys = (*PATIENT_KEY, "proc_code")
    proc_date = col("proc_date")
    completed = filter_identified_patients(procedures).filter(
        (col("proc_status") == "completed") & proc_date.isNotNull()
    )
    buckets = completed.groupBy(
        *series_keys, time_bucket(proc_date, max_gap).alias("bucket")
    ).agg(
        count_distinct(proc_date).alias("events"),
        F.min(proc_date).alias("first"),
        F.max(proc_date).alias("last"),
    )
    next_event_date = lead("first").over(
        Window.partitionBy(*series_keys).orderBy("bucket")
    )
    last_is_repeated = col("next_first") <= add_duration(col("last"), max_gap)
    counts = (
        buckets.withColumn("next_first", next_event_date)
        .groupBy("proc_code")
        .agg(
            F.sum("events").alias("event_count"),
            count_if(col("next_first").isNull()).alias("patients"),
            (F.sum(col("events") - 1) + count_if(last_is_repeated)).alias(
                "repeated_events"
            ),
        )
    )
    return counts.withColumn("repeat_rate", col("repeated_events") / col("event_count"))


def most_frequent(procedures: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` codes per organisation and year, with their share of its procedures."""
    group_keys = ("author_org", "proc_year")
    with_year = procedures.withColumn("proc_year", utc_year(col("proc_date"))).dropna(
        subset=group_keys
    )
    counts = with_year.groupBy(*group_keys, "proc_code").agg(
        count("*").alias("procedure_count")
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("procedure_count").alias("total"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("procedure_count"), "proc_code"
    )
    top_codes = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return join_on(top_codes, totals, group_keys).select(
        *group_keys,
        "place",
        "proc_code",
        "procedure_count",
        (col("procedure_count") / col("total")).alias("year_share"),
    )


def repeat_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each procedure is repeated on the same patient within 30 days."""
    return compute_repeat_rates(read_current_procedures(spark, data_dir))


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent procedures per organisation and year."""
    return most_frequent(read_current_procedures(spark, data_dir))
