"""Gold-layer quality checks: key collisions, stale rows, column completeness and unknown codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    sequence,
    struct,
    substr,
    unix_micros,
    when,
)

from chartlake.gold import union_as_items, read_current_items, read_current_observations
from chartlake.model import DOCUMENT_KEY, OBSERVATION_KEY, PATIENT_KEY, TIME_COLUMNS
from chartlake.operators.keyed import join_on
from chartlake.sources.datasets import read_table

PROFILED_COLUMNS = (
    "title",
    "patient_first_name",
    "patient_last_name",
    "patient_gender",
    "patient_dob",
    "patient_street",
    "patient_city",
    "patient_zip",
    "document_date",
    "section_code",
    "obs_date",
    "obs_value",
    "obs_unit",
    "obs_id",
)


def find_key_collisions(feed_df: DataFrame) -> DataFrame:
    """Return the merge keys whose change rows span multiple patients, tests or observation times.

    A cheap min/max aggregation finds these keys first, so the distinct counts run only on their rows.
    """
    entry = struct(*PATIENT_KEY, "obs_code", "obs_date")
    key_stats_df = feed_df.groupBy(*OBSERVATION_KEY).agg(
        (F.min(entry) != F.max(entry)).alias("collides"),
        F.max("file_modification_time").alias("newest"),
    )
    collisions_df = join_on(feed_df, key_stats_df.filter("collides"), OBSERVATION_KEY)
    tied_change_id = when(
        col("file_modification_time") == col("newest"), col("change_id")
    )
    return collisions_df.groupBy(*OBSERVATION_KEY).agg(
        count_distinct(struct(*PATIENT_KEY)).alias("identities"),
        count_distinct(entry).alias("entries"),
        count_distinct("change_id").alias("changes"),
        count_distinct(tied_change_id).alias("tied_changes"),
        F.max(tied_change_id).alias("winner_change_id"),
    )


def find_stale_rows(items_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the gold rows older than the latest version of their document in the change feed."""
    latest_versions_df = changes_df.groupBy(*DOCUMENT_KEY).agg(
        F.max("file_modification_time").alias("reissued_at")
    )
    joined_df = join_on(items_df, latest_versions_df, DOCUMENT_KEY)
    return joined_df.filter(col("file_modification_time") < col("reissued_at")).select(
        "gold_table",
        "change_id",
        *DOCUMENT_KEY,
        "item_id",
        "item_code",
        "file_modification_time",
        "reissued_at",
    )


def profile_columns(observations_df: DataFrame) -> DataFrame:
    """Count total rows, null rows, JSON-text rows and distinct values per organisation and column."""
    time_columns = [name for name in PROFILED_COLUMNS if name in TIME_COLUMNS]
    stringified_df = observations_df.withColumns(
        {name: unix_micros(name).cast("string") for name in time_columns}
    )
    unpivoted_df = stringified_df.unpivot(
        "author_org", list(PROFILED_COLUMNS), "column_name", "value"
    )
    value, row_count = col("value"), col("count")
    is_json = value.startswith("[") | value.startswith("{")
    return (
        unpivoted_df.groupBy("author_org", "column_name", "value")
        .count()
        .groupBy("author_org", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_json, row_count).otherwise(0)).alias("json_rows"),
            count(value).alias("distinct_values"),
        )
    )


def find_unknown_codes(items_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the codes missing from the catalog, per table and organisation.

    Each code comes with its most frequent name and its zero-padded catalog match, if any.
    """
    group_columns = ("gold_table", "author_org", "item_code")
    item_name = col("item_name")
    name_counts_df = items_df.groupBy(*group_columns, item_name).count()
    unmatched_df = name_counts_df.join(
        catalog_df, col("item_code") == col("code"), "left_anti"
    )
    most_frequent = F.min(when(item_name.isNotNull(), struct(-col("count"), item_name)))
    unknown_codes_df = unmatched_df.groupBy(*group_columns).agg(
        F.sum("count").alias("gold_rows"),
        most_frequent["item_name"].alias("usual_name"),
    )
    return join_on(
        unknown_codes_df, _build_zero_stripped_lookup(catalog_df), ["item_code"], "left"
    )


def _build_zero_stripped_lookup(catalog_df: DataFrame) -> DataFrame:
    """Map each code with one or more leading zeros stripped to the shortest matching catalog code."""
    code = col("code")
    leading_zero_count = length(regexp_extract(code, "^0+", 0))
    offsets_df = catalog_df.filter(code.startswith("0")).select(
        code, explode(sequence(lit(1), leading_zero_count)).alias("cut")
    )
    return offsets_df.groupBy(substr(code, col("cut") + 1).alias("item_code")).agg(
        min_by(code, "cut").alias("padded_code")
    )


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge keys on which unrelated observations overwrite one another."""
    return find_key_collisions(read_table(spark, data_dir, "observation_feed"))


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gold rows missing from a newer version of their document; the merge never deletes them."""
    feed_dfs = [
        read_table(spark, data_dir, name)
        for name in ("observation_feed", "procedure_feed")
    ]
    return find_stale_rows(
        read_current_items(spark, data_dir), union_as_items(*feed_dfs)
    )


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and quality of gold observations per organisation and column."""
    return profile_columns(read_current_observations(spark, data_dir))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gold codes missing from the catalog, including those that lost leading zeros in parsing."""
    catalog_df = read_table(spark, data_dir, "code_catalog")
    return find_unknown_codes(read_current_items(spark, data_dir), catalog_df)
