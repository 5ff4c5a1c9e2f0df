"""Ingest whole files from a landing folder as bronze rows.

The folder is accessed through the session's Hadoop configuration, so it can be on any storage that
Spark is configured for. The listing is paginated and anti-joined against the files already loaded,
and Spark reads only the new file versions, in groups of bounded size. No single machine ever holds
the full listing. Unlike Spark's file stream source, this detects files that were overwritten in
place and never skips a file because of its name or age.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    lit,
    octet_length,
    pmod,
    substr,
    substring_index,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from chartlake.sources.files import FileVersion, Location, load_paths, read_local_file
from chartlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_parts,
)

INPUT_PATH_SETTING = "spark.chartlake.inputPath"
BRONZE_SCHEMA = """
    rel_path string, value string, file_path string, file_name string, file_size bigint,
    file_block_start bigint, file_block_length bigint, file_modification_time timestamp,
    load_datetime timestamp"""
# Columns that uniquely identify a file version.
FILE_VERSION_COLUMNS = ("rel_path", "file_modification_time")

FILES_PER_PAGE = 100_000
FILES_PER_GROUP = 100_000
HIDDEN_FILES_PER_GROUP = 256
BYTES_PER_BATCH = 2**20

_GLOB_CHAR_PATTERN = r"[\[\]{}*?\\]"
# Paths that Spark's file sources cannot read: names treated as hidden or metadata files, and paths
# with both a colon and a glob character. These are rare, so they are read one at a time.
_HIDDEN_PATH_PATTERN = rf"(^|/)[_.][^/]*$|\._COPYING_$|^(?=.*:).*{_GLOB_CHAR_PATTERN}"
_READ_OPTIONS = {
    "ignoreMissingFiles": "true",
    # Senders write no checksum files, and Hadoop cannot build a checksum path containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_input_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return the fully qualified landing folder, defaulting to the one in the session config."""
    folder = folder or spark.conf.get(INPUT_PATH_SETTING, None)
    if not folder:
        raise ValueError(f"give an input folder or set {INPUT_PATH_SETTING}")
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"no landing folder at {folder}")
    return location.qualified().rstrip("/")


def read_new_files(
    spark: SparkSession, folder: str | None = None, loaded_df: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield groups of bronze rows for all non-empty files that are not in ``loaded_df``.

    ``loaded_df`` has the ``FILE_VERSION_COLUMNS``, or only ``rel_path`` to load each path just
    once. A file modified or deleted between listing and reading is deferred to the next load.
    """
    root = resolve_input_folder(spark, folder)
    pages = batched(Location(spark, root).filled_files(), FILES_PER_PAGE)
    listing_df = materialize_parts(
        (_create_listing_df(spark, page) for page in pages),
        _create_listing_df(spark, []),
    )
    pending = _with_version_columns(listing_df, root)
    if loaded_df is not None:
        pending = pending.join(loaded_df, loaded_df.columns, "left_anti")
    read_groups = (
        _read_local_groups
        if Location(spark, root).is_mounted()
        else _read_hadoop_groups
    )
    for contents_df in read_groups(spark, pending):
        yield _to_bronze_rows(_with_version_columns(contents_df, root))


def _read_local_groups(spark: SparkSession, pending: DataFrame) -> Iterator[DataFrame]:
    """Read files directly in tasks, avoiding the per-file driver lookup of a Spark file source."""
    files = pending.select("path", unix_millis("modificationTime").alias("millis"))
    files, metrics = materialize_with_metrics(files, total=count("*"))
    num_groups = math.ceil(metrics["total"] / FILES_PER_GROUP)
    files = files.withColumn("group", pmod(xxhash64("path"), lit(num_groups)))
    if num_groups > 1:
        files = materialize(files.repartition("group").sortWithinPartitions("group"))
    for group_id in range(num_groups):
        group_df = files.filter(col("group") == group_id).drop("group")
        group_df = group_df.repartition(spark.sparkContext.defaultParallelism, "path")
        contents_df = group_df.mapInArrow(
            _read_file_contents, "path string, millis bigint, content binary"
        )
        unchanged_df = contents_df.filter(octet_length("content") > 0)
        yield unchanged_df.withColumn("modificationTime", timestamp_millis("millis"))


def _read_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, file in enumerate(zip(*batch.to_pydict().values()), 1):
            contents.append(read_local_file(*file) or b"")
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                chunk = batch[end - len(contents) : end]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_hadoop_groups(spark: SparkSession, pending: DataFrame) -> Iterator[DataFrame]:
    hidden_col = col("rel_path").rlike(_HIDDEN_PATH_PATTERN)
    files = pending.select(
        hidden_col.alias("hidden"), "path", unix_millis("modificationTime")
    )
    files, metrics = materialize_with_metrics(files, total=count("*"))
    partitioned_df = files.repartition(metrics["total"] // FILES_PER_GROUP + 1)
    sorted_rows = partitioned_df.sortWithinPartitions(
        "hidden", "path"
    ).toLocalIterator()
    for is_hidden, file_rows in groupby(sorted_rows, itemgetter(0)):
        read_files = _read_on_driver if is_hidden else _read_on_executors
        for group in batched(
            file_rows, HIDDEN_FILES_PER_GROUP if is_hidden else FILES_PER_GROUP
        ):
            yield read_files(spark, [row[1:] for row in group])


def _create_listing_df(
    spark: SparkSession, files: Sequence[FileVersion], **extra_columns: pa.Array
) -> DataFrame:
    paths = pa.array([path for path, _ in files], pa.string())
    modification_times = pa.array(
        [millis * 1000 for _, millis in files], pa.timestamp("us", "UTC")
    )
    return spark.createDataFrame(
        pa.table(
            {"path": paths, "modificationTime": modification_times, **extra_columns}
        )
    )


def _read_on_executors(spark: SparkSession, files: Sequence[FileVersion]) -> DataFrame:
    reader = spark.read.format("binaryFile").options(**_READ_OPTIONS)
    escaped_paths = [re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", path) for path, _ in files]
    try:
        contents_df = load_paths(spark, reader, escaped_paths)
    except AnalysisException:
        existing_files = [file for file in files if Location(spark, file[0]).exists()]
        if len(existing_files) == len(files):
            raise
        return _read_on_executors(spark, existing_files)
    listing_df = broadcast(_create_listing_df(spark, files))
    return contents_df.join(listing_df, listing_df.columns, "left_semi")


def _read_on_driver(spark: SparkSession, files: Sequence[FileVersion]) -> DataFrame:
    contents = {file: Location(spark, file[0]).read_version(file[1]) for file in files}
    non_empty = {file: content for file, content in contents.items() if content}
    return _create_listing_df(
        spark, list(non_empty), content=pa.array(non_empty.values(), pa.binary())
    )


def _with_version_columns(files: DataFrame, root: str) -> DataFrame:
    rel_path = substr("path", lit(len(root) + 2))
    return files.withColumns(
        dict(zip(FILE_VERSION_COLUMNS, [rel_path, col("modificationTime")]))
    )


def _to_bronze_rows(files: DataFrame) -> DataFrame:
    file_size = octet_length("content").cast("bigint")
    return files.select(
        "rel_path",
        col("content").cast("string").alias("value"),
        col("path").alias("file_path"),
        substring_index("path", "/", -1).alias("file_name"),
        file_size.alias("file_size"),
        lit(0).cast("bigint").alias("file_block_start"),
        file_size.alias("file_block_length"),
        "file_modification_time",
        current_timestamp().alias("load_datetime"),
    )
