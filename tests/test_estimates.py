"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from chartlake.plans.results import estimates
from tests.support.compare import rows, table
from tests.support.feeds import amount, get_latest_records, patient


def test_approx_patient_counts_are_within_tolerance(spark, data_dir):
    patients_by_group = defaultdict(set)
    for row in table(data_dir, "observation_feed") + table(data_dir, "procedure_feed"):
        if patient(row) and None not in (row["author_org"], row["document_date"]):
            for group_key in product(
                [row["author_org"], None], [row["document_date"].year, None]
            ):
                patients_by_group[group_key].add(patient(row))
    actual = estimates.approx_patient_counts(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(patients_by_group.keys())
    for organisation, year, estimate in actual:
        exact_count = len(patients_by_group[organisation, year])
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts_by_key = defaultdict(list)
    for row in get_latest_records(data_dir, "observation"):
        if (
            row["data_type"] in ("VITAL_SIGNS", "LAB_RESULTS")
            and amount(row) is not None
        ):
            amounts_by_key[row["obs_code"], row["obs_unit"]].append(amount(row))
    actual = estimates.approx_result_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*k, len(v)) for k, v in amounts_by_key.items()
    )
    for code, unit, count, *quantiles in actual:
        values = sorted(amounts_by_key[code, unit])
        tolerance = 0.005 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.025, 0.5, 0.975), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_frequent_codes_includes_all_frequent_and_no_rare_codes(spark, data_dir):
    feed = table(data_dir, "observation_feed")
    totals = Counter(row["data_type"] for row in feed)
    actual = rows(estimates.approx_frequent_codes(spark, data_dir))
    actual = {(row["data_type"], row["obs_code"]): row for row in actual}
    for (data_type, code), count in Counter(
        (r["data_type"], r["obs_code"]) for r in feed
    ).items():
        if reported := actual.pop((data_type, code), None):
            assert reported["type_rows"] == totals[data_type]
            assert (
                count
                >= 0.005 * totals[data_type]
                >= abs(reported["estimated_rows"] - count)
            )
        else:
            assert count < 0.01 * totals[data_type]
    assert not actual


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = when(row_id % 100 == 0, "one percent").when(row_id % 250 == 1, "rare")
    feed_df = spark.range(100_000).select(
        lit("LAB_RESULTS").alias("data_type"),
        code.otherwise(F.hex(row_id)).alias("obs_code"),
    )
    [actual] = estimates.estimate_frequent_codes(feed_df).collect()
    assert actual.obs_code == "one percent"
    assert abs(actual.estimated_rows - 1000) <= 500
