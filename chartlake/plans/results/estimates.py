"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from chartlake.functions.times import utc_year
from chartlake.gold import (
    union_as_items,
    read_current_observations,
    has_data_type,
    filter_identified_patients,
    add_numeric_amount,
)
from chartlake.model import LAB_RESULTS, PATIENT_KEY, VITAL_SIGNS
from chartlake.sources.datasets import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
# With this many counters, a code's count error is under 0.1% of the rows. A 0.75% reporting
# threshold therefore includes every code with a share of at least 1% and none below 0.5%.
MAX_TRACKED_CODES = 4_096
MIN_REPORTED_SHARE = 0.0075


def estimate_patient_counts(items_df: DataFrame) -> DataFrame:
    """Estimate distinct patients per organisation and year; a null in either column marks a total.

    Totals are unions of the per-group sketches, so the rows are read and hashed only once.
    """
    group_columns = ("author_org", "document_year")
    with_year_df = filter_identified_patients(items_df).withColumn(
        "document_year", utc_year(col("document_date"))
    )
    sketch = hll_sketch_agg(xxhash64(*PATIENT_KEY), HLL_BITS)
    sketches_df = (
        with_year_df.dropna(subset=group_columns)
        .groupBy(*group_columns)
        .agg(sketch.alias("sketch"))
    )
    return sketches_df.cube(*group_columns).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients")
    )


def estimate_result_quantiles(observations_df: DataFrame) -> DataFrame:
    """Count numeric results per test and unit, and estimate their median and central 95% interval."""
    results_df = add_numeric_amount(
        observations_df.filter(has_data_type(VITAL_SIGNS, LAB_RESULTS))
    )
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        results_df.dropna(subset="amount")
        .groupBy("obs_code", "obs_unit")
        .agg(
            count("*").alias("results"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_frequent_codes(feed_df: DataFrame) -> DataFrame:
    """Return the codes that make up roughly 1% or more of each data type's rows."""
    max_reported_codes = int(1 / MIN_REPORTED_SHARE) + 1
    top_k = call_function(
        "approx_top_k", col("obs_code"), lit(max_reported_codes), lit(MAX_TRACKED_CODES)
    )
    type_stats_df = feed_df.groupBy("data_type").agg(
        top_k.alias("top"), count("*").alias("type_rows")
    )
    code_counts_df = type_stats_df.select(
        "data_type", inline("top").alias("obs_code", "estimated_rows"), "type_rows"
    )
    return code_counts_df.filter(
        col("estimated_rows") >= MIN_REPORTED_SHARE * col("type_rows")
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many patients each organisation reported on, per year and in total."""
    feed_dfs = (
        read_table(spark, data_dir, name)
        for name in ("observation_feed", "procedure_feed")
    )
    return estimate_patient_counts(union_as_items(*feed_dfs))


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of each test from its observed results."""
    return estimate_result_quantiles(read_current_observations(spark, data_dir))


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent codes in the observation change feed."""
    return estimate_frequent_codes(read_table(spark, data_dir, "observation_feed"))
