"""Write streams to stored tables with exactly-once semantics.

A table records the last micro-batch ID in the same atomic rename that commits its rows. If a job
fails before Spark has updated its checkpoint, the batch is replayed and the table skips it. Each
run processes the available data and then stops, so a scheduler controls the refresh frequency.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlake.sources.datasets import (
    TARGET_BATCH_COUNT,
    MAX_FILES_PER_BATCH,
    stream_table,
    get_table_location,
)
from chartlake.sources.table import Table, Transform

BatchWriter = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    target: Table,
    write_batch: BatchWriter | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start appending a stream to a table, creating the table if it does not exist.

    ``write_batch`` replaces ``target.append`` for jobs that need custom per-batch logic, and
    ``mode`` is Spark's output mode.
    """
    target.create(stream_df.schema)
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", target.checkpoint()
    )
    return (
        writer.foreachBatch(write_batch or target.append)
        .trigger(availableNow=True)
        .start()
    )


def run(
    stream_df: DataFrame, target: Table, write_batch: BatchWriter | None = None
) -> None:
    """Start a stream and block until it has processed all available data."""
    start(stream_df, target, write_batch).awaitTermination()


@dataclass(frozen=True)
class Flow:
    """Incrementally updates ``target`` by applying ``transform`` to rows appended to ``source``.

    ``finish`` is then applied to each micro-batch, for operations that streams do not support.
    """

    source: Table
    transform: Transform
    target: Table
    finish: Transform = lambda df: df

    def start(self) -> StreamingQuery:
        """Start processing new rows, first rebuilding the target if the source was overwritten."""
        if self.source.commit().replaced_at > self.target.commit().source_version:
            self.rebuild()
        appended_df = self.source.read_stream(
            after=self.target.commit().source_version,
            maxFilesPerTrigger=MAX_FILES_PER_BATCH,
        )
        return self.feed(appended_df)

    def feed(self, stream_df: DataFrame) -> StreamingQuery:
        """Start processing a stream that has the source's schema."""
        transformed_df = self.transform(stream_df)
        self.target.create(self.finish(transformed_df).schema)
        return start(
            transformed_df,
            self.target,
            lambda batch_df, batch_id: self.target.append(
                self.finish(batch_df), batch_id
            ),
        )

    def rebuild(self) -> None:
        """Recompute the target from the latest version of the source, including edits."""
        version = self.source.version()
        result_df = self.finish(self.transform(self.source.read(version)))
        self.target.replace(result_df, source_version=version)


def run_flows(*flows: Flow) -> None:
    """Run flows concurrently. A failure is raised after the other flows have finished."""
    with ExitStack() as stack:
        for flow in flows:
            stack.callback(flow.start().awaitTermination)


def rebuild(*flows: Flow) -> None:
    """Rebuild the targets of the given flows concurrently."""
    run_concurrently(flows[0].target.spark, Flow.rebuild, flows)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> None:
    """Call ``func`` on each item concurrently. A failure is raised after all calls have finished."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    for future in futures:
        future.result()


def stream_feed_in_batches(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> DataFrame:
    """Stream a feed in several micro-batches, so that a failure loses only part of the work.

    Spark never splits a file across micro-batches, so a feed with too few files is first
    repartitioned into smaller files, which are stored under ``output``.
    """
    feed_df = stream_table(spark, data_dir, name)
    repartitioned_table = Table(
        spark, f"{output}/{name}_pieces", f"{name}, cut into files for streaming"
    )
    file_count, _ = get_table_location(spark, data_dir, name).usage()
    if file_count >= TARGET_BATCH_COUNT and not repartitioned_table.version():
        return feed_df
    files_per_batch = max(
        spark.sparkContext.defaultParallelism // TARGET_BATCH_COUNT, 1
    )
    run(feed_df.repartition(TARGET_BATCH_COUNT * files_per_batch), repartitioned_table)
    return repartitioned_table.read_stream(maxFilesPerTrigger=files_per_batch)
