"""Streaming upserts into gold from change feeds with late, duplicate and out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from chartlake import model
from chartlake.gold import GOLD_TAGS, GOLD_MONTHLY_OPTIONS, observation_table
from chartlake.operators.keyed import join_on, latest_per_key
from chartlake.sources.merged_table import KeyedTable, MergedTable
from chartlake.sources.scratch import new_scratch_path
from chartlake.streaming import flow

SUMMARY_KEY = ("author_org", "data_type", "obs_status")


def newest_issues(procedures: DataFrame) -> DataFrame:
    """Deduplicate procedures by key and keep only those in each document's latest version."""
    version_col = "file_modification_time"
    latest_versions = procedures.groupBy(*model.DOCUMENT_KEY).agg(
        F.max(version_col).alias(version_col)
    )
    deduplicated_df = latest_per_key(
        procedures, model.PROCEDURE_KEY, model.FEED_SEQUENCE
    )
    return join_on(
        deduplicated_df, latest_versions, latest_versions.columns, "left_semi"
    )


def get_summary_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the summary table, which sums count deltas and drops groups with all-zero counts."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("gold_rows", "valued_rows")]
        return (
            counts.groupBy(*SUMMARY_KEY)
            .agg(*sums)
            .filter("gold_rows != 0 OR valued_rows != 0")
        )

    comment = "Current observations by organisation, type and status"
    return MergedTable(
        spark,
        f"{root}/summary",
        SUMMARY_KEY,
        sum_counts,
        comment=comment,
        tags=GOLD_TAGS,
    )


def update_summary(summary: MergedTable, observations: KeyedTable) -> None:
    """Incrementally apply observation changes made since the summary was last updated.

    For each affected key, the old row is subtracted from the counts and the new row is added. The
    source version is committed together with the counts, so no change is applied twice.
    """
    applied_version = summary.commit().source_version
    latest_version = observations.version()
    before, after = observations.touched(applied_version, latest_version)
    signed_df = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    non_null_delta = when(col("obs_value").isNotNull(), col("sign")).otherwise(0)
    deltas = signed_df.withColumns(
        {"gold_rows": col("sign"), "valued_rows": non_null_delta}
    )
    summary.append(deltas, source_version=latest_version)


def upsert_with_summary(
    changes: DataFrame, observations: KeyedTable, summary: MergedTable
) -> None:
    """Upsert a stream of changes, and update the summary after every micro-batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations.append(batch_df, batch_id)
        update_summary(summary, observations)

    flow.run(changes, observations, write_batch)
    if not summary.version():
        update_summary(summary, observations)


def observation_stream_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the observation change stream into a table that keeps the latest row per key."""
    output = output or new_scratch_path(spark, "observation_upsert")
    changes = flow.stream_feed_in_batches(spark, data_dir, "observation_feed", output)
    table = observation_table(spark, output, stamps=["insert_date"])
    flow.run(
        changes.drop("arrived_at").withColumn("insert_date", current_timestamp()), table
    )
    return table.read()


def document_replace_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the procedure stream by document, deleting entries absent from the latest version."""
    output = output or new_scratch_path(spark, "document_merge")
    changes = flow.stream_feed_in_batches(spark, data_dir, "procedure_feed", output)
    table = MergedTable(
        spark,
        f"{output}/issued_procedures",
        model.DOCUMENT_KEY,
        newest_issues,
        comment="The procedures in the newest issue of each document",
        **GOLD_MONTHLY_OPTIONS,
    )
    flow.run(changes.drop("arrived_at"), table)
    return table.read()


def stream_summary_upkeep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain counts of the current observations as rows are upserted."""
    output = output or new_scratch_path(spark, "observation_summary")
    changes = flow.stream_feed_in_batches(spark, data_dir, "observation_feed", output)
    columns = (
        *model.OBSERVATION_KEY,
        *model.FEED_SEQUENCE,
        "data_type",
        "obs_status",
        "obs_value",
    )
    summary = get_summary_table(spark, output)
    upsert_with_summary(
        changes.select(*columns), observation_table(spark, output), summary
    )
    return summary.read()
