"""Gold tables built from the change feeds, and shared helpers for querying them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from chartlake import model
from chartlake.functions.values import number
from chartlake.operators.keyed import latest_per_key
from chartlake.sources.datasets import read_table
from chartlake.sources.merged_table import KeyedTable

GOLD_TAGS = {"quality": "gold"}
# Tags and monthly partitioning for gold tables whose key includes the document.
GOLD_MONTHLY_OPTIONS = {"tags": GOLD_TAGS, "by_month": "document_date"}

_ITEM_FIELDS = ("id", "code", "name", "date", "status")


def observation_table(
    spark: SparkSession, root: str, stamps: Sequence[str] = ()
) -> KeyedTable:
    """Return the table under ``root`` that observation changes are upserted into."""
    path = f"{root}/{model.OBSERVATIONS}"
    key = model.OBSERVATION_KEY
    comment = "The newest change of each observation"
    return KeyedTable(
        spark,
        path,
        key,
        model.FEED_SEQUENCE,
        stamps,
        comment=comment,
        **GOLD_MONTHLY_OPTIONS,
    )


def procedure_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table under ``root`` that procedure changes are upserted into."""
    path = f"{root}/{model.PROCEDURES}"
    key = model.PROCEDURE_KEY
    comment = "The newest change of each procedure"
    return KeyedTable(
        spark, path, key, model.FEED_SEQUENCE, comment=comment, **GOLD_MONTHLY_OPTIONS
    )


def read_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each key in the observation feed."""
    feed_df = read_table(spark, data_dir, "observation_feed")
    return latest_per_key(feed_df, model.OBSERVATION_KEY, model.FEED_SEQUENCE)


def read_current_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each key in the procedure feed."""
    feed_df = read_table(spark, data_dir, "procedure_feed")
    return latest_per_key(feed_df, model.PROCEDURE_KEY, model.FEED_SEQUENCE)


def read_current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records of both feeds, combined with ``union_as_items``."""
    return union_as_items(
        read_current_observations(spark, data_dir),
        read_current_procedures(spark, data_dir),
    )


def union_as_items(observations_df: DataFrame, procedures_df: DataFrame) -> DataFrame:
    """Union both tables, recording the source in ``gold_table``; ``obs_id`` becomes ``item_id``, etc."""

    def to_item_schema(df: DataFrame, table_name: str, prefix: str) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {f"{prefix}_{f}": f"item_{f}" for f in _ITEM_FIELDS}
        )
        return renamed_df.withColumn("gold_table", lit(table_name))

    return to_item_schema(observations_df, model.OBSERVATIONS, "obs").unionByName(
        to_item_schema(procedures_df, model.PROCEDURES, "proc"),
        allowMissingColumns=True,
    )


def filter_identified_patients(df: DataFrame) -> DataFrame:
    """Keep rows with a complete patient key: non-null first name, last name and date of birth."""
    return df.dropna(subset=model.PATIENT_KEY)


def add_numeric_amount(observations_df: DataFrame) -> DataFrame:
    """Add ``amount``: ``obs_value`` parsed as a number, or null if it is not a plain decimal."""
    return observations_df.withColumn("amount", number(col("obs_value")))


def convert_to_standard_units(
    observations_df: DataFrame, unit_rules_df: DataFrame
) -> DataFrame:
    """Convert ``amount`` and ``obs_unit`` for rows whose unit has a conversion rule."""
    joined_df = observations_df.join(
        unit_rules_df, col("obs_unit") == col("from_unit"), "left"
    )
    converted = col("amount") * col("factor") + col("shift")
    return joined_df.withColumns(
        {
            "amount": coalesce(converted, "amount"),
            "obs_unit": coalesce("to_unit", "obs_unit"),
        }
    ).drop(*unit_rules_df.columns)


def has_data_type(*data_types: str) -> Column:
    """Return a predicate that matches rows with any of the given data types."""
    return col("data_type").isin(*data_types)


def classify_vital_sign() -> Column:
    """Return the name of the vital sign whose code and standard unit match the observation, or null."""
    return coalesce(
        *[
            when((col("obs_code") == code) & (col("obs_unit") == unit), name)
            for name, (code, unit) in model.VITALS.items()
        ]
    )


def count_rows_per_table() -> list[Column]:
    """Return aggregates that count items by source, as ``observation_rows`` and ``procedure_rows``."""
    return [
        count_if(col("gold_table") == model.OBSERVATIONS).alias("observation_rows"),
        count_if(col("gold_table") == model.PROCEDURES).alias("procedure_rows"),
    ]
