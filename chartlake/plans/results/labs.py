"""Numeric results: standardisation, monthly summaries and delta checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    max_by,
    regexp_extract,
    trunc,
    when,
)

from chartlake.functions.times import utc_date
from chartlake.functions.values import NUMBER_PATTERN, matches
from chartlake.gold import (
    read_current_observations,
    has_data_type,
    convert_to_standard_units,
    filter_identified_patients,
    add_numeric_amount,
)
from chartlake.model import LAB_RESULTS, PATIENT_KEY, VITAL_SIGNS
from chartlake.operators.keyed import join_on
from chartlake.operators.ordered import (
    compute_exact_medians,
    previous_row,
    add_window_columns,
)
from chartlake.sources.datasets import read_table
from chartlake.sources.scratch import materialize

# A number with an optional comparator, which labs use for out-of-range values: "<5", ">= 90".
_READING_PATTERN = rf"(<=|>=|<|>|) *({NUMBER_PATTERN})"
# A change larger than this fraction of the previous result is flagged as sudden.
SUDDEN_CHANGE_RATIO = 0.5


def standardise_results(
    observations: DataFrame, unit_rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Parse each result, convert it to standard units and flag it against the normal range."""
    value = col("obs_value")
    amount = col("amount")
    is_parsable = matches(value, _READING_PATTERN)
    comparator = regexp_extract(value, _READING_PATTERN, 1)
    results = observations.filter(has_data_type(VITAL_SIGNS, LAB_RESULTS)).withColumns(
        {
            "comparator": when(
                is_parsable, when(comparator == "", "=").otherwise(comparator)
            ),
            "amount": when(
                is_parsable, regexp_extract(value, _READING_PATTERN, 2).cast("double")
            ),
        }
    )
    ranges = catalog.withColumnRenamed("code", "obs_code")
    with_ranges = convert_to_standard_units(results, unit_rules).join(
        ranges, "obs_code", "left"
    )
    is_comparable = (col("comparator") == "=") & (
        col("obs_unit") == col("standard_unit")
    )
    flag = (
        when(amount < col("normal_low"), "low")
        .when(amount > col("normal_high"), "high")
        .otherwise("normal")
    )
    return with_ranges.select(
        "change_id",
        "obs_code",
        value,
        "comparator",
        amount,
        col("obs_unit").alias("unit"),
        when(is_comparable, flag).alias("flag"),
    )


def summarise_by_month(observations: DataFrame) -> DataFrame:
    """Compute counts and the exact min, max, mean and median per lab test, unit and month."""
    group_keys = ("obs_code", "obs_unit", "month_start")
    labs = add_numeric_amount(observations.filter(has_data_type(LAB_RESULTS)))
    labs = labs.withColumn("month_start", trunc(utc_date(col("obs_date")), "month"))
    labs = materialize(labs.select(*group_keys, *PATIENT_KEY, "amount"))
    stats = labs.groupBy(*group_keys).agg(
        count("*").alias("results"),
        count_distinct(*PATIENT_KEY).alias("patients"),
        count("amount").alias("numeric_results"),
        F.min("amount").alias("min_value"),
        avg("amount").alias("mean_value"),
        F.max("amount").alias("max_value"),
    )
    return join_on(
        stats, compute_exact_medians(labs, group_keys, "amount"), group_keys, "left"
    ).select(
        *stats.drop("max_value").columns,
        col("median").alias("median_value"),
        "max_value",
    )


def compute_result_deltas(observations: DataFrame) -> DataFrame:
    """Compare each numeric lab result with the patient's previous one for that test and unit."""
    series_keys = (*PATIENT_KEY, "obs_code", "obs_unit")
    labs = add_numeric_amount(
        filter_identified_patients(observations).filter(has_data_type(LAB_RESULTS))
    )
    deduplicated = (
        labs.dropna(subset=["obs_date", "amount"])
        .groupBy(*series_keys, "obs_date")
        .agg(
            F.max("change_id").alias("change_id"),
            max_by("amount", "change_id").alias("amount"),
        )
    )
    lagged = add_window_columns(
        deduplicated, series_keys, ["obs_date"], last=previous_row("amount", "obs_date")
    )
    previous_amount = col("last.amount")
    delta = col("amount") - previous_amount
    return lagged.select(
        "change_id",
        *series_keys,
        "obs_date",
        "amount",
        previous_amount.alias("previous_amount"),
        col("last.obs_date").alias("previous_date"),
        delta.alias("delta"),
        (F.abs(delta) > SUDDEN_CHANGE_RATIO * F.abs(previous_amount))
        .eqNullSafe(True)
        .alias("sudden"),
    )


def typed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vital signs and labs as numbers in standard units, flagged low, normal or high."""
    return standardise_results(
        read_current_observations(spark, data_dir),
        read_table(spark, data_dir, "unit_rules"),
        read_table(spark, data_dir, "code_catalog"),
    )


def lab_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly volume and value distribution of each lab test."""
    return summarise_by_month(read_current_observations(spark, data_dir))


def lab_result_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lab result's delta from the patient's previous one and flag sudden changes."""
    return compute_result_deltas(read_current_observations(spark, data_dir))
