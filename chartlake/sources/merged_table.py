"""Merge-on-read tables whose upsert cost scales with the batch size, not the table size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, raise_error

from chartlake.operators.keyed import join_on, latest_per_key
from chartlake.sources.scratch import get_broadcast_row_limit
from chartlake.sources.table import Commit, Table, Transform, collect_distinct_months


class MergedTable(Table):
    """A table that combines rows with the same ``keys`` using ``merge_fn``.

    The function must be associative and commutative, such as last-write-wins or a sum. Each batch
    is pre-merged and stored alongside the table's base, and the merge is completed on read. Once
    the appended batches outgrow the base they are compacted into a new one, so each row is
    rewritten only a few times on average, regardless of the number of batches.

    If ``by_month`` is set, it must be one of the keys, and a batch is compared only with the month
    partitions that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_fn: Transform,
        **description,
    ):
        super().__init__(spark, path, **description)
        if self._by_month and self._by_month not in keys:
            raise ValueError(
                f"{self._by_month} is no key, so a key's rows could lie in two months"
            )
        self.keys = tuple(keys)
        self._merge = merge_fn

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        source_version: int | None = None,
    ) -> None:
        """Atomically merge a batch into the table."""
        super().append(self._merge(df), batch_id, source_version)
        head = self.commit()
        if head.appended_rows > head.base_rows:
            self.compact()

    def replace(
        self, df: DataFrame, source_version: int = 0, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with the merged rows of ``df``."""
        super().replace(self._merge(df), source_version, partition_by)

    def compact(self) -> None:
        """Compact all batches into the base so that reads are plain scans. No data changes."""
        head = self.commit()
        if head.appended_rows:
            self._rebase(self.read(head.version), head)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the merged rows of a version.

        Month partitions that no uncompacted batch touches are scanned without merging. If the
        batches are small, rows with unaffected keys in the remaining partitions also skip the merge.
        """
        commit = self._existing(version)
        if commit.appended_rows == 0:
            return self._scan(commit)
        if commit.appended_rows > commit.base_rows // 4:
            return self._merge(self._scan(commit))
        appended_df = self._scan(commit, range(commit.base + 1, commit.version + 1))
        if commit.appended_rows <= get_broadcast_row_limit(self.spark):
            affected_df, unaffected_df = self._split(commit, broadcast(appended_df))
        else:
            affected_df, unaffected_df = self._split_by_month(commit, appended_df)
        return unaffected_df.unionByName(self._merge(affected_df))

    def unmerged(self) -> DataFrame:
        """Return all stored rows of the latest version, including those a merge would drop."""
        return super().read()

    def split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the merged rows into those that match the batch's keys and those that do not.

        The matching rows are read only from the batch's month partitions.
        """
        head = self._existing()
        unmatched_df = join_on(
            self.read(head.version), batch_df.select(*self.keys), self.keys, "left_anti"
        )
        return self._sharing_keys(head, batch_df), unmatched_df

    def _sharing_keys(self, commit: Commit, batch_df: DataFrame) -> DataFrame:
        matched_df, _ = self._split(commit, batch_df)
        return self._merge(matched_df) if commit.appended_rows else matched_df

    def _split(
        self, commit: Commit, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        batch_months_df, other_months_df = self._split_by_month(commit, batch_df)
        join_batch_keys = partial(
            join_on, batch_months_df, batch_df.select(*self.keys), self.keys
        )
        return join_batch_keys("left_semi"), other_months_df.unionByName(
            join_batch_keys("left_anti")
        )

    def _split_by_month(
        self, commit: Commit, batch_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        months = (
            collect_distinct_months(batch_df, col(commit.by_month))
            if commit.by_month
            else []
        )
        return self._scan(commit, months=months), self._scan(
            commit, months=months, outside=True
        )

    def _touched(
        self, old_commit: Commit, new_commit: Commit
    ) -> tuple[DataFrame, DataFrame]:
        versions = range(old_commit.version + 1, new_commit.version + 1)
        appended_df = self._scan(
            new_commit,
            [version for version in versions if self.commit(version).new_rows],
        )
        before_df = self._sharing_keys(old_commit, appended_df)
        return before_df, self._merge(before_df.unionByName(appended_df))


class KeyedTable(MergedTable):
    """A table that keeps the row with the highest ``sequence`` for each key (SCD type 1).

    ``stamps`` are processing-time columns. Among duplicate rows the one processed first is kept,
    so redelivery is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: Sequence[str],
        stamps: Sequence[str] = (),
        **description,
    ):
        keep_latest = partial(
            latest_per_key, keys=keys, sequence=sequence, then_least=stamps
        )
        super().__init__(spark, path, keys, keep_latest, **description)
        self.sequence = tuple(sequence)
        self.stamps = tuple(stamps)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        source_version: int | None = None,
    ) -> None:
        """Upsert a batch, rejecting it if the first ``sequence`` column is null in any row."""
        sequence_col = self.sequence[0]
        non_null_sequence = coalesce(
            sequence_col,
            raise_error(lit(f"cannot merge a row with null {sequence_col}")),
        )
        super().append(
            df.withColumn(sequence_col, non_null_sequence), batch_id, source_version
        )
