"""MLlib clustering and risk models based on patients' vital signs."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, col, exp, lit, stddev_pop

from chartlake.functions.times import utc_year
from chartlake.gold import (
    read_current_observations,
    read_current_procedures,
    filter_identified_patients,
    classify_vital_sign,
    add_numeric_amount,
)
from chartlake.model import PATIENT_KEY
from chartlake.operators.ordered import compute_exact_medians
from chartlake.sources.scratch import materialize_with_metrics

PROFILE_VITALS = ("systolic", "diastolic", "pulse", "weight_kg")
# Readings outside this range are treated as data entry errors.
PLAUSIBLE_RANGE = (20, 300)
# L2 penalty on the sum of squared weights; MLlib's regParam is twice this value.
RIDGE_PENALTY = 0.005


def filter_plausible_vitals(observations: DataFrame, *vital_names: str) -> DataFrame:
    """Return identified patients' in-range readings of these vitals, with ``vital`` and ``amount``."""
    readings = add_numeric_amount(filter_identified_patients(observations)).withColumn(
        "vital", classify_vital_sign()
    )
    return readings.filter(
        col("vital").isin(*vital_names) & col("amount").between(*PLAUSIBLE_RANGE)
    )


def cluster_vital_profiles(observations: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each patient's median vitals and k-means cluster, fitted on standardised values."""
    readings = filter_plausible_vitals(observations, *PROFILE_VITALS)
    medians = compute_exact_medians(readings, [*PATIENT_KEY, "vital"], "amount")
    pivoted = (
        medians.groupBy(*PATIENT_KEY).pivot("vital", list(PROFILE_VITALS)).max("median")
    )
    patients, stats = materialize_with_metrics(
        pivoted.dropna(),
        means=array(*map(avg, PROFILE_VITALS)),
        deviations=array(*map(stddev_pop, PROFILE_VITALS)),
    )
    # MLlib's k-means fails with fewer than two distinct points.
    if not any(stats["deviations"]):
        return patients.withColumn("cluster_no", lit(0))
    scaled_features = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(
            PROFILE_VITALS, stats["means"], stats["deviations"]
        )
    ]
    training_data = patients.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_clusters, seed=0, maxIter=100, tol=0.01, predictionCol="cluster_no"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")


def predict_procedure_risk(
    observations: DataFrame, procedures: DataFrame, year: int = 2023
) -> DataFrame:
    """Fit and apply a ridge logistic regression that predicts a procedure in the following year.

    The predictors are age, median systolic pressure in ``year``, and whether the patient had a
    procedure in ``year``.
    """
    readings = filter_plausible_vitals(observations, "systolic").filter(
        utc_year(col("obs_date")) == year
    )
    procedure_year = utc_year(col("proc_date"))
    history = procedures.groupBy(*PATIENT_KEY).agg(
        bool_or(procedure_year == year).alias("had_procedure"),
        bool_or(procedure_year == year + 1).alias("label"),
    )
    cohort = compute_exact_medians(readings, PATIENT_KEY, "amount").select(
        *PATIENT_KEY,
        (year + 1 - utc_year(col("patient_dob"))).alias("age"),
        col("median").alias("systolic"),
    )
    patients, label_stats = materialize_with_metrics(
        cohort.join(history, list(PATIENT_KEY), "left").fillna(False),
        differ=F.min("label") != F.max("label"),
    )
    target = col("label").cast("double")
    if not label_stats["differ"]:
        return patients.withColumn("risk", target)
    predictors = [
        col("age") / 10,
        col("systolic") / 10,
        col("had_procedure").cast("double"),
    ]
    training_data = patients.withColumns(
        {"features": array_to_vector(array(*predictors)), "target": target}
    )
    regression = LogisticRegression(
        labelCol="target", regParam=2 * RIDGE_PENALTY, standardization=False, tol=1e-10
    )
    model = regression.fit(training_data)
    terms = [
        value * float(weight) for value, weight in zip(predictors, model.coefficients)
    ]
    return patients.withColumn("risk", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


def patient_vital_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four profiles by median blood pressure, pulse and weight."""
    return cluster_vital_profiles(read_current_observations(spark, data_dir))


def procedure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's probability of a procedure in 2024 from 2023 features."""
    observations = read_current_observations(spark, data_dir)
    return predict_procedure_risk(
        observations, read_current_procedures(spark, data_dir)
    )
