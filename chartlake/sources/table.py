"""A versioned Parquet table with atomic writes.

Each write goes to a staging folder, which a single rename commits as the next numbered version::

    versions/0000000002/_commit.json    schema, comment, tags and the writer's progress
    versions/0000000002/appended/       new rows; streams read only these folders
    versions/0000000003/rewritten/      rows that replace earlier files

A table partitioned by a timestamp column has one subfolder per UTC month in each data folder.

Like Spark's streaming checkpoints, this requires a file system with atomic renames and a single
writer at a time. Committed files are immutable, so an earlier version stays readable until its
files are removed.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    year,
)
from pyspark.sql.types import StructType

from chartlake.functions.times import utc_date
from chartlake.functions.xml_variant import hash_variant
from chartlake.operators.keyed import compute_change_feed, join_on
from chartlake.session import NO_FILE_AGE_LIMIT
from chartlake.sources.files import Location
from chartlake.sources.scratch import materialize_lookup

Transform = Callable[[DataFrame], DataFrame]

_APPENDED_DIR = "appended"
_REWRITTEN_DIR = "rewritten"
_DATA_DIRS_GLOB = f"{{{_APPENDED_DIR},{_REWRITTEN_DIR}}}"
_COMMIT_FILE = "_commit.json"
_FILE_NAME_COLUMN = "_metadata.file_name"
_MONTH_COLUMN = "stored_month"


def collect_distinct_months(df: DataFrame, *timestamp_cols: Column) -> list[int]:
    """Return the sorted distinct months in the columns. Low cardinality makes the collect safe."""
    months_df = df.select(
        explode(array(*map(_to_year_month, timestamp_cols)))
    ).distinct()
    return sorted(month for (month,) in months_df.collect())


def _to_year_month(instant: Column) -> Column:
    """Return the UTC year and month as an integer such as 202401, or 0 for null."""
    return coalesce(year(utc_date(instant)) * 100 + F.month(utc_date(instant)), lit(0))


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Version 0 means that the table does not exist yet."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    comment: str = ""
    tags: dict[str, str] = field(default_factory=dict)
    # The timestamp column used for monthly partitioning, if any.
    by_month: str = ""
    # Live data is in the folders of versions ``base`` to ``version``, excluding ``retired`` files.
    base: int = 1
    retired: list[str] = field(default_factory=list)
    # Row counts: in the base, appended since the base, and appended by this version.
    base_rows: int = 0
    appended_rows: int = 0
    new_rows: int = 0
    # The version of the last full overwrite; streaming checkpoints start over from there.
    replaced_at: int = 0
    # The last micro-batch written, and the upstream table version that the data reflects.
    batch_id: int = -1
    source_version: int = 0

    @property
    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A versioned table at ``path``. ``on_write`` is called after each write is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        comment: str = "",
        tags: Mapping[str, str] | None = None,
        on_write: Callable[["Table"], None] | None = None,
        by_month: str = "",
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._comment = comment
        self._tags = dict(tags or {})
        self._on_write = on_write
        self._by_month = by_month
        self._published: list[str] = []

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist yet."""
        return int(
            Location(self.spark, f"{self.path}/versions/[0-9]*").last_match() or 0
        )

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata of a version, by default the latest."""
        version = self.version() if version is None else version
        if version == 0:
            return Commit()
        commit_json = Location(
            self.spark, f"{self._folder(version)}/{_COMMIT_FILE}"
        ).read_bytes()
        return Commit(**json.loads(commit_json))

    def checkpoint(self) -> str:
        """Return the checkpoint location for the writing stream. It changes after ``replace``."""
        return f"{self.path}/checkpoints/{self.commit().replaced_at}"

    def files_pattern(self, commit: Commit) -> str:
        """Return a single glob matching all data folders of a version, for use in SQL."""
        versions = ",".join(f"{v:010d}" for v in range(commit.base, commit.version + 1))
        return f"{self.path}/versions/{{{versions}}}/{_DATA_DIRS_GLOB}{_month_partition_glob(commit)}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, by default the latest."""
        return self._scan(self._existing(version))

    def read_months(self, months: Sequence[int]) -> DataFrame:
        """Read the stored rows of the given month partitions, or all rows if unpartitioned.

        ``months`` has the format returned by ``collect_distinct_months``.
        """
        return self._scan(self._existing(), months=months)

    def ever_written(self) -> DataFrame:
        """Read the rows of all writes so far, including those later updated or deleted."""
        reader = self.spark.read.schema(self._existing().row_type)
        return reader.parquet(
            f"{self.path}/versions/*/{_DATA_DIRS_GLOB}", recursiveFileLookup=True
        )

    def obsolete_paths(self) -> list[str]:
        """Return globs for the paths that only earlier versions need, for cleanup or erasure."""
        head = self._existing()
        retired_globs = [
            f"{self.path}/versions/*/*{_month_partition_glob(head)}/{name}"
            for name in head.retired
        ]
        return [*map(self._folder, range(1, head.base)), *retired_globs]

    def remove_obsolete(self) -> list[str]:
        """Remove the obsolete paths written by this instance and return the remaining ones."""
        owned_prefixes = tuple(self._published)
        remaining_paths = []
        for pattern in self.obsolete_paths():
            for path in Location(self.spark, pattern).matches():
                if path.startswith(owned_prefixes):
                    Location(self.spark, path).remove()
                else:
                    remaining_paths.append(path)
        return remaining_paths

    def read_stream(self, after: int = 0, **options: str | int) -> DataFrame:
        """Stream the rows appended after a version. Updates and deletes are not reflected."""
        reader = self.spark.readStream.schema(self._existing().row_type).options(
            **options
        )
        stream_df = reader.options(**NO_FILE_AGE_LIMIT).parquet(
            f"{self.path}/versions/*/{_APPENDED_DIR}"
        )
        version = regexp_extract(
            "_metadata.file_path", rf"(\d+)/{_APPENDED_DIR}/[^/]*$", 1
        )
        return stream_df.filter(version > f"{after:010d}") if after else stream_df

    def touched(self, after: int, until: int) -> tuple[DataFrame, DataFrame]:
        """Return snapshots of two versions, excluding rows known to be identical in both."""
        old_commit = self.commit(after)
        new_commit = self._existing(until)
        if old_commit.base_rows == 0:
            return self._scan(new_commit, []), self.read(until)
        if new_commit.replaced_at > after:
            return self.read(after), self.read(until)
        return self._touched(old_commit, new_commit)

    def changes(
        self,
        after: int,
        until: int,
        keys: Sequence[str],
        ignored_cols: Collection[str] = (),
    ) -> DataFrame:
        """Return the change feed between two versions. ``keys`` must uniquely identify a row."""
        old_df, new_df = _drop_unchanged_variant_rows(
            *self.touched(after, until), keys, ignored_cols
        )
        return compute_change_feed(old_df, new_df, keys, ignored_cols)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.version() == 0:
            staging = self._staging()
            (staging / _REWRITTEN_DIR).make_folder()
            initial_commit = Commit(
                schema=schema.toNullable().jsonValue(), by_month=self._by_month
            )
            self._publish(staging, initial_commit)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        source_version: int | None = None,
    ) -> None:
        """Append rows, skipping the write if there are none or ``batch_id`` is already committed."""
        self.create(df.schema)
        head = self.commit()
        if batch_id is not None and batch_id <= head.batch_id:
            return
        if dict(df.dtypes) != {
            f.name: f.dataType.simpleString() for f in head.row_type
        }:
            raise ValueError(
                f"{self.path} holds {head.row_type.simpleString()}, not {df}"
            )
        staging, row_count = self._stage(df, head, _APPENDED_DIR)
        if row_count == 0:
            return
        if head.base_rows == 0:
            head = replace(head, base=head.version + 1, base_rows=row_count)
        else:
            head = replace(head, appended_rows=head.appended_rows + row_count)
        if batch_id is not None:
            head = replace(head, batch_id=batch_id)
        if source_version is not None:
            head = replace(head, source_version=source_version)
        self._write(staging, head, new_rows=row_count)

    def replace(
        self, df: DataFrame, source_version: int = 0, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table and reset its streaming progress in the same commit."""
        version = self.version()
        schema = df.schema.toNullable().jsonValue()
        reset_commit = replace(
            self.commit(version),
            schema=schema,
            by_month=self._by_month,
            replaced_at=version + 1,
            batch_id=-1,
            source_version=source_version,
        )
        self._rebase(df, reset_commit, partition_by)

    def rewrite(self, keys_df: DataFrame, transform: Transform) -> None:
        """Update or delete rows by rewriting the files that contain them with ``transform``.

        ``keys_df`` identifies the rows by a subset of their columns. Other files are not modified.
        """
        head = self._existing()
        df = self._scan(head)
        keys_with_file_df = df.select(
            *keys_df.columns, col(_FILE_NAME_COLUMN).alias("_file")
        )
        matched_files_df = (
            keys_with_file_df.join(keys_df, keys_df.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        # Safe to collect: this is a subset of the file listing Spark holds for any table scan.
        if file_names := sorted(name for (name,) in matched_files_df.collect()):
            rewritten_df = transform(df.filter(col(_FILE_NAME_COLUMN).isin(file_names)))
            staging, _ = self._stage(rewritten_df, head, _REWRITTEN_DIR)
            self._write(staging, replace(head, retired=head.retired + file_names))

    def _touched(
        self, old_commit: Commit, new_commit: Commit
    ) -> tuple[DataFrame, DataFrame]:
        if new_commit.base > old_commit.version:
            return self._scan(old_commit), self._scan(new_commit)
        retired_df = self._scan(old_commit).filter(
            col(_FILE_NAME_COLUMN).isin(new_commit.retired[len(old_commit.retired) :])
        )
        return retired_df, self._scan(
            new_commit, range(old_commit.version + 1, new_commit.version + 1)
        )

    def _existing(self, version: int | None = None) -> Commit:
        commit = self.commit(version)
        if commit.version == 0:
            raise FileNotFoundError(f"no table at {self.path}")
        return commit

    def _folder(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}"

    def _scan(
        self,
        commit: Commit,
        versions: Sequence[int] | None = None,
        months: Sequence[int] | None = None,
        outside: bool = False,
    ) -> DataFrame:
        """Read the stored rows, optionally only those in or ``outside`` the given months."""
        versions = (
            range(commit.base, commit.version + 1) if versions is None else versions
        )
        folders = [f"{self._folder(v)}/{_DATA_DIRS_GLOB}" for v in versions]
        schema = (
            commit.row_type.add(_MONTH_COLUMN, "integer")
            if commit.by_month
            else commit.row_type
        )
        # This option lets partition discovery treat multiple version folders as a single table.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*folders)
        if commit.retired:
            df = df.filter(~col(_FILE_NAME_COLUMN).isin(commit.retired))
        if months is not None:
            in_months = (
                col(_MONTH_COLUMN).isin(months) if commit.by_month else lit(True)
            )
            df = df.filter(~in_months if outside else in_months)
        return df.drop(_MONTH_COLUMN) if commit.by_month else df

    def _staging(self) -> Location:
        staging = Location(self.spark, f"{self.path}/staging/{uuid4().hex}")
        staging.make_temporary_folder()
        return staging

    def _stage(
        self, df: DataFrame, head: Commit, subdir: str, partition_by: Sequence[str] = ()
    ) -> tuple[Location, int]:
        staging = self._staging()
        observation = Observation()
        if head.by_month:
            df = df.withColumn(_MONTH_COLUMN, _to_year_month(col(head.by_month)))
            partition_by = [_MONTH_COLUMN]
            # Rebalance, or each task writes a file to every month. AQE splits skewed partitions.
            if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
                df = df.hint("rebalance", _MONTH_COLUMN)
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(*partition_by).parquet(f"{staging}/{subdir}")
        return staging, observation.get["rows"]

    def _rebase(
        self, df: DataFrame, head: Commit, partition_by: Sequence[str] = ()
    ) -> None:
        staging, row_count = self._stage(df, head, _REWRITTEN_DIR, partition_by)
        base_commit = replace(
            head,
            base=head.version + 1,
            retired=[],
            base_rows=row_count,
            appended_rows=0,
        )
        self._write(staging, base_commit)

    def _write(self, staging: Location, head: Commit, new_rows: int = 0) -> None:
        self._publish(staging, replace(head, new_rows=new_rows))
        if self._on_write:
            self._on_write(self)

    def _publish(self, staging: Location, head: Commit) -> None:
        commit = replace(
            head,
            version=head.version + 1,
            comment=self._comment or head.comment,
            tags={**head.tags, **self._tags},
        )
        (staging / _COMMIT_FILE).write_text(json.dumps(asdict(commit)))
        Location(self.spark, f"{self.path}/versions").make_folder()
        folder = Location(self.spark, self._folder(commit.version))
        staging.rename_folder(folder)
        self._published.append(folder.qualified())


def _drop_unchanged_variant_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignored_cols: Collection[str],
) -> tuple[DataFrame, DataFrame]:
    """Compare two snapshots using hashes of their VARIANT columns and keep only the changed keys.

    This avoids shuffling the unchanged VARIANTs of a rebuilt table or serializing them to JSON.
    """
    variant_cols = [
        name
        for name, dtype in new_df.dtypes
        if dtype == "variant" and (name, dtype) in old_df.dtypes
    ]
    if not variant_cols or old_df.isEmpty():
        return old_df, new_df
    hashes = {name: hash_variant(col(name)) for name in variant_cols}
    changes_df = compute_change_feed(
        old_df.withColumns(hashes), new_df.withColumns(hashes), keys, ignored_cols
    )
    changed_keys_df = materialize_lookup(changes_df.select(*keys).distinct())
    return join_on(old_df, changed_keys_df, keys, "left_semi"), join_on(
        new_df, changed_keys_df, keys, "left_semi"
    )


def _month_partition_glob(commit: Commit) -> str:
    return f"/{_MONTH_COLUMN}=*" if commit.by_month else ""


def overwrite_table(
    df: DataFrame,
    path: str,
    comment: str,
    partition_by: Sequence[str] = (),
    **tags: str,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = Table(df.sparkSession, path, comment, tags)
    table.replace(df, partition_by=partition_by)
    return table.read().select(*df.columns)
