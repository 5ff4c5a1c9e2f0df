"""Batch upserts into persisted gold tables, and the resulting change feeds."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartlake.gold import observation_table, procedure_table
from chartlake.operators.keyed import latest_per_key, merge_with_outcomes
from chartlake.sources.datasets import read_table
from chartlake.sources.merged_table import KeyedTable
from chartlake.sources.scratch import materialize_lookup, materialize, new_scratch_path

HALF_YEAR_CUTOFFS = tuple(
    datetime(*month, 1, tzinfo=UTC) for month in [(2023, 7), (2024, 1), (2024, 7)]
)


def merge_backlog(table: KeyedTable, backlog: DataFrame) -> DataFrame:
    """Upsert one batch and return the full table with each key's ``outcome``.

    Only existing rows that match a batch key are ranked, and only inserts and updates are written.
    Other rows are not rewritten, and the merge is idempotent: replaying a batch commits nothing.
    """
    table.create(backlog.schema)
    latest = materialize_lookup(latest_per_key(backlog, table.keys, table.sequence))
    matched, unmatched = table.split(latest)
    merged = materialize(
        merge_with_outcomes(matched, latest, table.keys, table.sequence)
    )
    table.append(
        merged.filter(col("outcome").isin("inserted", "updated")).drop("outcome")
    )
    return merged.unionByName(unmatched.withColumn("outcome", lit("untouched")))


def get_version_as_of_batch(table: KeyedTable, batch_id: int) -> int:
    """Return the latest table version that contains no batch after ``batch_id``."""
    commits = map(table.commit, range(table.version(), -1, -1))
    return next(commit.version for commit in commits if commit.batch_id <= batch_id)


def read_commit_feed(
    table: KeyedTable, after: int = 0, until: int | None = None
) -> DataFrame:
    """Return the changes made by each batch in (``after``, ``until``], using only table versions.

    ``commit_version`` is the batch ID, so it is unaffected by compactions and empty batches.
    """
    end_version = (
        table.version() if until is None else get_version_as_of_batch(table, until)
    )
    commits = map(
        table.commit, range(get_version_as_of_batch(table, after) + 1, end_version + 1)
    )
    version_ranges = [
        (c.batch_id, c.version - 1, c.version) for c in commits if c.new_rows
    ]

    def read_changes(batch_id: int, old_version: int, new_version: int) -> DataFrame:
        commit_version = lit(batch_id).cast("bigint").alias("commit_version")
        return table.changes(old_version, new_version, table.keys).select(
            commit_version, "*"
        )

    return reduce(
        DataFrame.unionByName,
        [read_changes(*r) for r in version_ranges or [(0, end_version, end_version)]],
    )


def split_by_arrival(feed: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split change rows into those that arrived before ``cutoff`` and those at or after it."""
    is_before_cutoff = col("arrived_at") < cutoff
    return feed.filter(is_before_cutoff).drop("arrived_at"), feed.filter(
        ~is_before_cutoff
    ).drop("arrived_at")


def procedure_batch_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backlog_from: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert a backlog into a persisted procedures table and report the outcome for every key."""
    table = procedure_table(
        spark, output or new_scratch_path(spark, "procedure_batch_merge")
    )
    initial_load, backlog = split_by_arrival(
        read_table(spark, data_dir, "procedure_feed"), backlog_from
    )
    table.append(initial_load, batch_id=0)
    return merge_backlog(table, backlog)


def observation_change_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_sync: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the inserts and updates needed to sync a consumer's copy of gold observations."""
    table = observation_table(
        spark, output or new_scratch_path(spark, "observation_change_feed")
    )
    synced, pending = split_by_arrival(
        read_table(spark, data_dir, "observation_feed"), last_sync
    )
    table.append(synced, batch_id=0)
    table.append(pending, batch_id=1)
    return table.changes(get_version_as_of_batch(table, 0), table.version(), table.keys)


def procedure_commit_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = HALF_YEAR_CUTOFFS,
) -> DataFrame:
    """Merge procedures in one commit per arrival period and return each commit's changes."""
    table = procedure_table(
        spark, output or new_scratch_path(spark, "procedure_commit_feed")
    )
    remaining = read_table(spark, data_dir, "procedure_feed")
    for batch_id, cutoff in enumerate(cutoffs, 1):
        table.append(split_by_arrival(remaining, cutoff)[0], batch_id=batch_id)
        remaining = remaining.filter(col("arrived_at") >= cutoff)
    table.append(remaining.drop("arrived_at"), batch_id=len(cutoffs) + 1)
    return read_commit_feed(table)
