"""Chronological patient history: timelines, care episodes and pre-procedure labs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, struct, when

from chartlake.functions.times import elapsed_units, add_duration, time_bucket
from chartlake.gold import (
    read_current_items,
    read_current_observations,
    read_current_procedures,
    has_data_type,
    filter_identified_patients,
    count_rows_per_table,
)
from chartlake.model import LAB_RESULTS, PATIENT_KEY
from chartlake.operators.keyed import join_on
from chartlake.operators.ordered import (
    max_before,
    previous_row,
    sum_before,
    add_window_columns,
)
from chartlake.operators.sessions import sessionize_buckets, span_aggregates
from chartlake.sources.scratch import materialize


def build_timeline(items: DataFrame) -> DataFrame:
    """Number each patient's dated items chronologically and add the time since the previous one."""
    order_columns = ("event_time", "gold_table", "change_id")
    patient_items = filter_identified_patients(items).withColumnRenamed(
        "item_date", "event_time"
    )
    events = patient_items.dropna(subset="event_time").select(
        *PATIENT_KEY, *order_columns, "data_type", "item_code"
    )
    windowed = add_window_columns(
        events,
        PATIENT_KEY,
        order_columns,
        past=sum_before(lit(1)),
        last=previous_row("event_time"),
    )
    gap_seconds = elapsed_units(
        col("last.event_time"), col("event_time"), timedelta(seconds=1)
    )
    return windowed.select(
        *PATIENT_KEY,
        (col("past") + 1).alias("event_no"),
        *order_columns,
        "data_type",
        "item_code",
        gap_seconds.alias("seconds_since_previous"),
    )


def build_episodes(items: DataFrame, gap: timedelta = timedelta(days=30)) -> DataFrame:
    """Sessionize each patient's documents into episodes, split by inactivity longer than ``gap``."""
    date = col("document_date")
    dated_items = filter_identified_patients(items).filter(date.isNotNull())
    visits = materialize(
        dated_items.groupBy(
            *PATIENT_KEY, time_bucket(date, gap).alias("bucket"), "author_org"
        ).agg(
            F.min(date).alias("started_at"),
            F.max(date).alias("ended_at"),
            *count_rows_per_table(),
        )
    )
    episode_numbers = sessionize_buckets(visits, PATIENT_KEY, gap).select(
        *PATIENT_KEY, "bucket", col("session_no").cast("int").alias("episode_no")
    )
    return (
        join_on(visits, episode_numbers, [*PATIENT_KEY, "bucket"])
        .groupBy(*PATIENT_KEY, "episode_no")
        .agg(
            *span_aggregates(["observation_rows", "procedure_rows"]),
            count_distinct("author_org").alias("organisations"),
        )
    )


def summarise_labs_before_procedures(
    procedures: DataFrame,
    observations: DataFrame,
    lookback: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return the patient's lab count and latest lab in the ``lookback`` window of each procedure.

    To avoid a range join, each procedure adds a window-start and a window-end event to the
    patient's timeline. The result is the difference between the running lab counts at the two.
    """
    # On equal timestamps, sort window start < lab < window end so that both bounds are inclusive.
    start_kind, lab_kind, end_kind = 0, 1, 2
    lab_result = struct("obs_date", "change_id", "obs_code", "obs_value", "obs_unit")
    dated_labs = (
        filter_identified_patients(observations)
        .filter(has_data_type(LAB_RESULTS))
        .dropna(subset="obs_date")
    )
    lab_events = dated_labs.select(
        *PATIENT_KEY,
        "change_id",
        col("obs_date").alias("time"),
        lit(lab_kind).alias("kind"),
        lab_result.alias("result"),
    )
    date, kind = col("proc_date"), col("kind")
    boundary_events = procedures.select(
        *PATIENT_KEY,
        "change_id",
        "proc_code",
        date,
        explode(lit([start_kind, end_kind])).alias("kind"),
    ).withColumn(
        "time", when(kind == start_kind, add_duration(date, -lookback)).otherwise(date)
    )
    timeline = add_window_columns(
        lab_events.unionByName(boundary_events, allowMissingColumns=True),
        PATIENT_KEY,
        ["time", "kind", "change_id"],
        labs=sum_before((kind == lab_kind).cast("int")),
        last=max_before(col("result")),
    )
    summaries = (
        timeline.filter(kind != lab_kind)
        .groupBy("change_id", "proc_code", "proc_date")
        .agg(
            (F.max("labs") - F.min("labs")).alias("lab_results"),
            F.max("last").alias("last"),
        )
    )
    last_lab = when(col("lab_results") > 0, col("last"))
    last_lab_columns = {
        f"last_lab_{name}": last_lab[f"obs_{name}"]
        for name in ("code", "value", "unit", "date")
    }
    return summaries.withColumns(last_lab_columns).drop("last")


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations and procedures as one numbered timeline per patient."""
    return build_timeline(read_current_items(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's documents into care episodes, split at gaps of more than 30 days."""
    return build_episodes(read_current_items(spark, data_dir))


def pre_procedure_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lab results from any organisation in the 30 days before each procedure."""
    procedures = read_current_procedures(spark, data_dir)
    return summarise_labs_before_procedures(
        procedures, read_current_observations(spark, data_dir)
    )
