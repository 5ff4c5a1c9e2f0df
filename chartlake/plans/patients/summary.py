"""Per-patient clinical summaries: facts, vitals, medications and blood pressure follow-up."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    struct,
    try_divide,
    when,
)

from chartlake.functions.times import add_duration
from chartlake.gold import (
    read_current_observations,
    has_data_type,
    convert_to_standard_units,
    filter_identified_patients,
    classify_vital_sign,
    add_numeric_amount,
)
from chartlake.model import FEED_SEQUENCE, MEDICATIONS, PATIENT_KEY, VITALS
from chartlake.operators.keyed import join_on
from chartlake.sources.datasets import read_table

HIGH_SYSTOLIC_THRESHOLD = 140
PRESSURE_UNITS = ("mm[Hg]", "mmHg")


def deduplicate_clinical_facts(observations: DataFrame) -> DataFrame:
    """Return one row per patient, code and timestamp, from the latest document that reports it."""
    value_columns = ("data_type", "obs_value", "obs_unit", "obs_status")
    latest = F.max(struct(*FEED_SEQUENCE, *value_columns))
    reading = struct("obs_value", "obs_unit")
    dated_observations = filter_identified_patients(observations).dropna(
        subset="obs_date"
    )
    return dated_observations.groupBy(*PATIENT_KEY, "obs_code", "obs_date").agg(
        *[latest[name].alias(name) for name in ("change_id", *value_columns)],
        count("*").alias("copies"),
        count_distinct("author_org").alias("organisations"),
        (F.min(reading) != F.max(reading)).alias("conflicting"),
    )


def get_latest_vitals(observations: DataFrame, unit_rules: DataFrame) -> DataFrame:
    """Return each patient's latest positive reading of each vital sign, plus body mass index."""
    dated_observations = filter_identified_patients(observations).dropna(
        subset="obs_date"
    )
    converted = convert_to_standard_units(
        add_numeric_amount(dated_observations), unit_rules
    ).withColumn("vital", classify_vital_sign())
    readings = converted.filter(col("vital").isNotNull() & (col("amount") > 0))

    def latest_amount(name: str) -> Column:
        return max_by(
            "amount", when(col("vital") == name, struct("obs_date", "change_id"))
        )

    height_m = latest_amount("height_cm") / 100
    return readings.groupBy(*PATIENT_KEY).agg(
        *[latest_amount(name).alias(name) for name in VITALS],
        try_divide(latest_amount("weight_kg"), height_m * height_m).alias("bmi"),
        F.max("obs_date").alias("last_measured"),
    )


def get_active_medications(observations: DataFrame) -> DataFrame:
    """Return each patient's medications that are active in the latest document to list them."""
    latest = F.max(
        struct(
            "document_date",
            "change_id",
            "obs_status",
            "obs_name",
            "author_org",
            "obs_value",
        )
    )
    reports = filter_identified_patients(observations).filter(
        has_data_type(MEDICATIONS)
    )
    medications = reports.groupBy(*PATIENT_KEY, "obs_code").agg(
        latest.alias("latest"),
        F.min("obs_date").alias("first_started"),
        count("*").alias("reports"),
    )
    return medications.filter(col("latest.obs_status") == "active").select(
        *PATIENT_KEY,
        "obs_code",
        "latest.obs_name",
        "latest.author_org",
        col("latest.obs_value").alias("dose"),
        col("latest.document_date").alias("reported_at"),
        "first_started",
        "reports",
    )


def find_pressure_follow_ups(
    observations: DataFrame, follow_up_window: timedelta = timedelta(days=90)
) -> DataFrame:
    """Return each patient's first high systolic reading and last reading in ``follow_up_window``.

    Patients with no high reading are excluded. Timestamp ties are broken by the highest value.
    """
    systolic_code, _ = VITALS["systolic"]
    is_systolic = (col("obs_code") == systolic_code) & col("obs_unit").isin(
        *PRESSURE_UNITS
    )
    readings = add_numeric_amount(
        filter_identified_patients(observations).filter(is_systolic)
    )
    readings = readings.select(*PATIENT_KEY, "obs_date", "amount").dropna()
    date, amount = col("obs_date"), col("amount")

    first_high = F.min(struct(date, -amount, amount))
    cohort = (
        readings.filter(amount >= HIGH_SYSTOLIC_THRESHOLD)
        .groupBy(*PATIENT_KEY)
        .agg(
            first_high["obs_date"].alias("index_date"),
            first_high["amount"].alias("index_value"),
        )
    )
    in_window = (date > col("index_date")) & (
        date <= add_duration(col("index_date"), follow_up_window)
    )
    last_follow_up = F.max(when(in_window, struct(date, amount)))
    outcome = (
        when(last_follow_up.isNull(), "no_follow_up")
        .when(last_follow_up["amount"] < HIGH_SYSTOLIC_THRESHOLD, "controlled")
        .otherwise("uncontrolled")
    )
    return (
        join_on(readings, cohort, PATIENT_KEY)
        .groupBy(*cohort.columns)
        .agg(
            last_follow_up["obs_date"].alias("follow_up_date"),
            last_follow_up["amount"].alias("follow_up_value"),
            outcome.alias("outcome"),
        )
    )


def distinct_clinical_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements, doses and allergies, deduplicated across summary documents."""
    return deduplicate_clinical_facts(read_current_observations(spark, data_dir))


def latest_vitals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest vital signs in wide format, in standard units."""
    unit_rules = read_table(spark, data_dir, "unit_rules")
    return get_latest_vitals(read_current_observations(spark, data_dir), unit_rules)


def active_medication_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's active medications, reconciled across all their documents."""
    return get_active_medications(read_current_observations(spark, data_dir))


def blood_pressure_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90-day follow-up reading and outcome for patients with high blood pressure."""
    return find_pressure_follow_ups(read_current_observations(spark, data_dir))
