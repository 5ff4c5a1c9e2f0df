"""Helpers for reading a corpus, keying its documents, and filtering or replicating them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    crc32,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from chartlake.sources.datasets import get_table_location
from chartlake.sources.scratch import materialize_lookup

# Below this many stored bytes per core, there may be too few row groups to keep every core busy.
SMALL_CORPUS_BYTES_PER_CORE = 4 * 2**20


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is small."""
    location = get_table_location(spark, data_dir, "documents")
    documents_df = spark.read.parquet(str(location))
    num_cores = spark.sparkContext.defaultParallelism
    _, stored_bytes = location.usage()
    if stored_bytes >= num_cores * SMALL_CORPUS_BYTES_PER_CORE:
        return documents_df
    return documents_df.repartition(num_cores, "doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document even when ids are null or not unique.

    Rows with the same key are duplicates of one document. Keys sort by id, with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def in_fold(fold: int, folds: int) -> Column:
    """Match rows where the CRC-32 of the id string modulo ``folds`` is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def seeded_fraction(seed: int, *columns: str | Column) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the seed and the column values."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def replicate_documents(documents_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Return the requested number of copies of each document, preserving all columns.

    ``copies_df`` has a ``key`` and a ``copies`` count for every row of ``documents_df``. Only keys
    whose row count changes are joined to the documents.
    """
    counts_df = copies_df.groupBy("key").agg(
        count("*").alias("had"), F.sum("copies").alias("gets")
    )
    changed_df = materialize_lookup(counts_df.filter(col("had") != col("gets")))
    df = documents_df.select(document_key(), struct("*").alias("row")).join(
        changed_df, "key", "left"
    )
    is_duplicate = coalesce(col("had") > 1, lit(False))
    if not changed_df.filter(is_duplicate).isEmpty():
        df = df.filter(~is_duplicate).unionByName(
            df.filter(is_duplicate).dropDuplicates(["key"])
        )
    return df.select(inline(array_repeat("row", coalesce("gets", lit(1)).cast("int"))))


def filter_kept_documents(documents_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter documents using ``flags_df``, which has a ``key`` and a ``kept`` flag for every row."""
    return replicate_documents(
        documents_df, flags_df.select("key", col("kept").cast("int").alias("copies"))
    )
