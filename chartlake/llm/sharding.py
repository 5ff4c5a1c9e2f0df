"""Split a corpus into shards stratified by source, using only the DataFrame API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from chartlake.llm.corpus import document_key, seeded_fraction
from chartlake.llm.offsets import add_cumulative_offsets


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based position in that shard.

    Each source's rows are put in a seeded random order and spaced evenly over [0, 1). A global sort
    on this fractional rank interleaves the sources, and the sorted rows are split into shards whose
    row counts differ by at most one. Every shard, and every range of slots within it, therefore
    preserves the source proportions. The result does not depend on the input partitioning.

    Assignment uses only ``doc_id`` and ``source``, so null or long texts have no effect. A null
    source is treated as its own source, and rows that share an id (including null) get consecutive
    ranks within their source. Other columns are carried through the shuffles, so keep the input
    narrow. Existing ``shard`` and ``slot`` columns are overwritten. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    rows_df = documents.select("doc_id", "source", struct("*").alias("row"))
    ranked_df = add_cumulative_offsets(
        rows_df, ["source"], seeded_fraction(seed, "doc_id"), ["doc_id"], lit(1)
    )
    # Give each source its own random offset, or all small sources would land in the middle shard.
    fractional_rank = (col("before") + seeded_fraction(seed, "source")) / col("total")
    interleaved_df = add_cumulative_offsets(
        ranked_df, [], fractional_rank, ["source"], lit(1)
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"before * {shards} DIV total")
    )
    slot = expr(f"before - (shard * total + {shards - 1}) DIV {shards}")
    row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> None:
    """Write documents to a new directory, partitioned as ``shard=N/part=M`` and sorted by slot.

    Slots are computed from key columns only, and each shard is written by one task per part. Rows
    with the same id and text are written as copies of one of those rows. Existing ``shard``,
    ``slot`` and ``part`` columns are overwritten.
    """
    assignments_df = assign_shards(
        documents.select("doc_id", "source", document_key()), shards, seed
    )
    deduplicated_df = documents.select(
        document_key(), struct("*").alias("row")
    ).dropDuplicates(["key"])
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    sharded_df = (
        deduplicated_df.join(assignments_df, "key")
        .select(row.alias("row"))
        .select("row.*")
    )
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    output_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    output_df.write.partitionBy("shard", "part").parquet(path)
