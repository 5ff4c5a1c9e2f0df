"""Job input tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from chartlake.model import OBSERVATION_COLUMNS, PROCEDURE_COLUMNS, TIME_COLUMNS
from chartlake.session import NO_FILE_AGE_LIMIT, configure, configure_for_xml
from chartlake.sources.files import Location

# Stream a backlog in about this many micro-batches, or more if they would exceed the file limit.
TARGET_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000
# Below this on-disk size per core, a table may have too few row groups to keep all cores busy.
SMALL_TABLE_BYTES_PER_CORE = 32 * 2**20


def _build_feed_schema(columns: tuple[str, ...]) -> str:
    timestamp_columns = {"file_modification_time", *TIME_COLUMNS}
    fields = [
        f"{name} {'timestamp' if name in timestamp_columns else 'string'}"
        for name in columns
    ]
    return ", ".join(["change_id bigint", *fields, "arrived_at timestamp"])


SCHEMAS = {
    "bronze_files": """
        load_id bigint, value string, file_path string, file_name string, file_size bigint,
        file_block_start bigint, file_block_length bigint, file_modification_time timestamp,
        load_datetime timestamp""",
    "bronze_edits": """
        edit_id bigint, load_id bigint, edit_kind string, edited_at timestamp, new_value string""",
    "observation_feed": _build_feed_schema(OBSERVATION_COLUMNS),
    "procedure_feed": _build_feed_schema(PROCEDURE_COLUMNS),
    "code_catalog": """
        code string, kind string, display_name string, parent_code string, standard_unit string,
        normal_low double, normal_high double""",
    "unit_rules": "from_unit string, to_unit string, factor double, shift double",
}


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the storage location of an input table."""
    return Location(spark, f"{data_dir}/{name}.parquet")


def _configure_for_table(spark: SparkSession, name: str) -> SparkSession:
    return configure_for_xml(spark) if name == "bronze_files" else configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        _configure_for_table(spark, name)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, picking up existing and new files regardless of age."""
    location = get_table_location(spark, data_dir, name)
    file_count, _ = location.usage()
    files_per_batch = min(
        max(math.ceil(file_count / TARGET_BATCH_COUNT), 1), MAX_FILES_PER_BATCH
    )
    reader = (
        _configure_for_table(spark, name)
        .readStream.schema(SCHEMAS[name])
        .options(**NO_FILE_AGE_LIMIT)
    )
    # The file source only accepts a single file as a glob, so wrap its name in braces.
    path = str(location) if location.is_folder() else f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table for jobs that parse its XML."""
    return _repartition_if_small(read_table(spark, data_dir, "bronze_files"), data_dir)


def stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze table for jobs that parse its XML."""
    return _repartition_if_small(
        stream_table(spark, data_dir, "bronze_files"), data_dir
    )


def _repartition_if_small(bronze: DataFrame, data_dir: str) -> DataFrame:
    """Repartition a small table across all cores, since parsing costs far more than the shuffle."""
    spark = bronze.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    _, size_bytes = get_table_location(spark, data_dir, "bronze_files").usage()
    if size_bytes >= num_cores * SMALL_TABLE_BYTES_PER_CORE:
        return bronze
    return bronze.repartition(num_cores, "load_id")
