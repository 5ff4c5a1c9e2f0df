"""Working folders in the shared location that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from chartlake.sources.files import Location

# Maximum number of rows in a lookup table that is broadcast to the executors.
BROADCAST_ROWS_SETTING = "spark.chartlake.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000

# Folders created within the innermost ``temporary_steps`` block.
_MATERIALIZED_LOCATIONS: ContextVar[list[Location]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark_context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, e.g. for a job that was given no output path."""
    return f"{get_shared_folder(spark)}/chartlake/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and keep them as Parquet in the shared folder until the application ends.

    Unlike a cache, this survives executor loss. It also truncates the lineage and gives the
    planner accurate size statistics for choosing a join strategy.
    """
    return materialize_parts([rows], rows)


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize multi-megabyte rows one per file, because Parquet buffers by row count."""
    return materialize_parts([rows], rows, maxRecordsPerFile=1)


def materialize_parts(
    parts: Iterable[DataFrame], template_df: DataFrame, **options: int
) -> DataFrame:
    """Materialize ``parts`` sequentially into one DataFrame with the schema of ``template_df``."""
    spark = template_df.sparkSession
    folder = Location(spark, new_scratch_path(spark, "step"))
    folder.make_temporary_folder()
    _MATERIALIZED_LOCATIONS.get([]).append(folder)
    for part in parts:
        part.write.options(**options).mode("append").parquet(str(folder))
    return spark.read.schema(template_df.schema).parquet(str(folder))


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data materialized inside the block on exit.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    folders = []
    token = _MATERIALIZED_LOCATIONS.set(folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _MATERIALIZED_LOCATIONS.reset(token)
        for folder in folders:
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table before joining it to a larger table.

    A small lookup is broadcast to avoid shuffling the large table. Otherwise the join shuffles,
    and adaptive query execution can split skewed keys because both sides are plain scans.
    """
    lookup_df, metrics = materialize_with_metrics(rows, total=count("*"))
    return (
        broadcast(lookup_df)
        if metrics["total"] <= get_broadcast_row_limit(rows.sparkSession)
        else lookup_df
    )


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows in a single broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
