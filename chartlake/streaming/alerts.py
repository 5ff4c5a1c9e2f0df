"""Clinical alerts from correlating stream records, however far apart they arrive.

No watermark can bound that delay, so state is never evicted. Each batch still reads only the state
it needs: its keys in Spark's state store, or its month partitions in a stored table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when

from chartlake.functions.times import elapsed_units, add_duration, time_bucket
from chartlake.gold import has_data_type, filter_identified_patients
from chartlake.model import ALLERGIES, LAB_RESULTS, MEDICATIONS, PATIENT_KEY
from chartlake.operators.keyed import join_on
from chartlake.sources.datasets import stream_table
from chartlake.sources.merged_table import MergedTable
from chartlake.sources.scratch import materialize, new_scratch_path, temporary_steps
from chartlake.sources.table import Table, collect_distinct_months
from chartlake.streaming import flow

LAB_WINDOW = timedelta(hours=48)

_SUBSTANCE_KEY = (*PATIENT_KEY, "obs_code")
_SEEN_AT_DATA_TYPES = {"medication_seen_at": MEDICATIONS, "allergy_seen_at": ALLERGIES}
_PATIENT_ORG_KEY = (*PATIENT_KEY, "author_org")


def track_allergy_conflicts(observations_df: DataFrame, root: str) -> MergedTable:
    """Update ``root/alerts`` with patients reported as taking a substance they are allergic to."""
    spark = observations_df.sparkSession
    is_active = has_data_type(*_SEEN_AT_DATA_TYPES.values()) & (
        col("obs_status") == "active"
    )
    reports = filter_identified_patients(observations_df.filter(is_active)).select(
        *_SUBSTANCE_KEY,
        *[
            when(has_data_type(data_type), col("arrived_at")).alias(name)
            for name, data_type in _SEEN_AT_DATA_TYPES.items()
        ],
    )
    conflicts_df = _merge_earliest_alerts(reports).dropna(
        subset=list(_SEEN_AT_DATA_TYPES)
    )
    alerts_table = MergedTable(
        spark,
        f"{root}/alerts",
        _SUBSTANCE_KEY,
        _merge_earliest_alerts,
        comment="Drugs taken despite an allergy",
    )

    @temporary_steps()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compute a replayed batch even though the table skips it, or its state is not committed.
        alerts_table.append(materialize(batch_df), batch_id)

    flow.start(
        conflicts_df, alerts_table, write_batch, mode="update"
    ).awaitTermination()
    return alerts_table


def _merge_earliest_alerts(reports: DataFrame) -> DataFrame:
    first_seen_df = reports.groupBy(*_SUBSTANCE_KEY).agg(
        *[F.min(name).alias(name) for name in _SEEN_AT_DATA_TYPES]
    )
    return first_seen_df.withColumn("alert_at", greatest(*_SEEN_AT_DATA_TYPES))


def track_labs_after_procedures(
    procedures_df: DataFrame, observations_df: DataFrame, root: str
) -> Table:
    """Append to ``root/matches`` each lab taken soon after a procedure at the same organisation.

    Each batch is first deduplicated against all earlier events. A match is written by the batch
    that delivers the later-arriving of its two events, so it is written exactly once.
    """
    spark = procedures_df.sparkSession
    events_df = _select_events(procedures_df, "proc").unionByName(
        _select_events(observations_df.filter(has_data_type(LAB_RESULTS)), "obs")
    )
    events_table = Table(
        spark, f"{root}/events", "Distinct procedures and labs so far", by_month="date"
    )
    matches_table = Table(
        spark, f"{root}/matches", "Labs in the 48 hours after a procedure"
    )
    matches_table.create(join_labs_after_procedures(events_df, events_df).schema)

    @temporary_steps()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        window_bounds = [
            add_duration(col("date"), offset) for offset in (-LAB_WINDOW, LAB_WINDOW)
        ]
        history_df = events_table.read_months(
            collect_distinct_months(batch_df, *window_bounds)
        )
        existing_df = materialize(
            history_df.join(batch_df, list(_PATIENT_ORG_KEY), "left_semi")
        )
        new_df = batch_df.join(existing_df, batch_df.columns, "left_anti")
        matches_df = join_labs_after_procedures(
            new_df, existing_df.unionByName(new_df)
        ).unionByName(join_labs_after_procedures(existing_df, new_df))
        # Write matches first: after a failure between the writes, the events are still new on replay.
        matches_table.append(matches_df, batch_id)
        events_table.append(new_df, batch_id)

    flow.run(events_df, events_table, write_batch)
    return matches_table


def _select_events(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        *_PATIENT_ORG_KEY,
        lit(prefix).alias("kind"),
        col(f"{prefix}_code").alias("code"),
        col(f"{prefix}_date").alias("date"),
    ).dropna()


def join_labs_after_procedures(
    procedure_events_df: DataFrame, lab_events_df: DataFrame
) -> DataFrame:
    """Range-join procedures to labs on time buckets, so only events close in time are compared."""

    def select_bucketed_events(events_df: DataFrame, prefix: str) -> DataFrame:
        return events_df.filter(col("kind") == prefix).select(
            *_PATIENT_ORG_KEY,
            col("code").alias(f"{prefix}_code"),
            col("date").alias(f"{prefix}_date"),
            time_bucket(col("date"), LAB_WINDOW).alias("bucket"),
        )

    bucket = col("bucket")
    proc_date = col("proc_date")
    lab_date = col("obs_date")
    procedures_df = select_bucketed_events(procedure_events_df, "proc")
    exploded_df = procedures_df.withColumn("bucket", explode(array(bucket, bucket + 1)))
    candidates_df = join_on(
        exploded_df,
        select_bucketed_events(lab_events_df, "obs"),
        [*_PATIENT_ORG_KEY, "bucket"],
    ).drop("bucket")
    matches_df = candidates_df.filter(
        (lab_date > proc_date) & (lab_date <= add_duration(proc_date, LAB_WINDOW))
    )
    return matches_df.withColumn(
        "minutes_after", elapsed_units(proc_date, lab_date, timedelta(minutes=1))
    )


def stream_allergy_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one alert per patient and drug reported as both a medication and an allergy."""
    observations_df = stream_table(spark, data_dir, "observation_feed")
    return track_allergy_conflicts(
        observations_df, output or new_scratch_path(spark, "alerts")
    ).read()


def stream_post_procedure_labs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the labs taken within 48 hours after each procedure, regardless of arrival order."""
    procedures_df = stream_table(spark, data_dir, "procedure_feed")
    observations_df = stream_table(spark, data_dir, "observation_feed")
    root = output or new_scratch_path(spark, "post_procedure_labs")
    return track_labs_after_procedures(procedures_df, observations_df, root).read()
