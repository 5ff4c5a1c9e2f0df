"""Tests for the ML models: held-out accuracy and convergence to the expected optimum."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chartlake.plans.learning import coding, vitals
from tests.support import cda
from tests.support.brute_force import iter_top_sections
from tests.support.cda import at
from tests.support.compare import assert_same_rows, rows, table
from tests.support.feeds import get_latest_records, median_readings, patient

VITALS = {
    "systolic": ("900001-1", "mm[Hg]"),
    "diastolic": ("900002-2", "mm[Hg]"),
    "pulse": ("900003-3", "/min"),
    "weight_kg": ("900005-5", "kg"),
}


def assert_no_worse_than_lookup_baseline(predictions, label_col, get_name):
    """Assert held-out accuracy is at least that of using each name's most frequent training code."""
    counts_by_name = defaultdict(Counter)
    for row in predictions:
        if row["row_role"] == "train":
            counts_by_name[get_name(row)][row[label_col]] += 1
    baseline = {
        name: max(sorted(counts), key=counts.get)
        for name, counts in counts_by_name.items()
    }
    held_out = [row for row in predictions if row["row_role"] == "test"]
    assert len(held_out) >= 50
    assert {row["predicted_code"] for row in predictions} <= set().union(
        *counts_by_name.values()
    )
    accuracy = np.mean([row["predicted_code"] == row[label_col] for row in held_out])
    assert accuracy >= np.mean(
        [baseline.get(get_name(row)) == row[label_col] for row in held_out]
    )


def test_section_code_classifier_is_no_worse_than_baseline(spark, sample_dir):
    sections = {
        tuple(section_key.values()): section
        for section_key, _, section in iter_top_sections(
            table(sample_dir, "bronze_files")
        )
    }
    predictions = rows(coding.section_code_classifier(spark, sample_dir))
    assert sorted((row["load_id"], row["section_no"]) for row in predictions) == sorted(
        sections
    )
    for row in predictions:
        section = sections[row["load_id"], row["section_no"]]
        row["title"] = (section.literal("title") or "").lower()
        assert row["section_code"] == section.literal("code/@code")
        split = "train" if row["load_id"] % 5 else "test"
        assert row["row_role"] == (split if row["section_code"] else "uncoded")
    assert_no_worse_than_lookup_baseline(
        predictions, "section_code", lambda row: row["title"]
    )


def test_held_out_section_does_not_leak_its_label(spark):
    drugs = cda.section(cda.medication(), code="drugs", title="Drugs")
    allergies = cda.section(cda.allergy(), code="allergies", title="Allergies")
    mislabelled = cda.section(cda.medication(), code="allergies", title="Drugs")
    xml_docs = [cda.document(drugs, allergies)] * 4 + [cda.document(mislabelled)]
    [held_out] = (
        coding.classify_sections(cda.bronze(spark, *xml_docs))
        .filter("load_id = 5")
        .collect()
    )
    assert (held_out.row_role, held_out.predicted_code) == ("test", "drugs")


def test_local_code_mapping_is_no_worse_than_baseline(spark, sample_dir):
    term_cols = ("author_org", "obs_code", "obs_name", "obs_unit")
    feed = sorted(
        table(sample_dir, "observation_feed"), key=lambda row: -row["change_id"]
    )
    term_ids = {
        tuple(map(r.get, term_cols)): r["change_id"]
        for r in feed
        if r["data_type"] == "LAB_RESULTS"
    }
    catalog_codes = {row["code"] for row in table(sample_dir, "code_catalog")}
    predictions = rows(coding.local_code_mapping(spark, sample_dir))
    assert len(predictions) == len(term_ids)
    for row in predictions:
        assert row["term_id"] == term_ids[tuple(map(row.get, term_cols))]
        split = "train" if row["term_id"] % 5 else "test"
        assert row["row_role"] == (
            split if row["obs_code"] in catalog_codes else "local"
        )
    assert_no_worse_than_lookup_baseline(
        predictions, "obs_code", lambda row: (row["obs_name"] or "").lower()
    )


@pytest.mark.parametrize(
    "job", [coding.section_code_classifier, coding.local_code_mapping]
)
def test_predictions_do_not_depend_on_partitioning(spark, awkward_dir, settings, job):
    expected = rows(job(spark, awkward_dir))
    assert all(row["predicted_code"] for row in expected)
    with settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    ):
        assert_same_rows(rows(job(spark, awkward_dir)), expected)


def test_vital_profiles_form_compact_clusters(spark, sample_dir):
    observations = get_latest_records(sample_dir, "observation")
    medians = [median_readings(observations, *vital) for vital in VITALS.values()]
    profiles = rows(vitals.patient_vital_clusters(spark, sample_dir))
    assert sorted(map(patient, profiles)) == sorted(
        set(medians[0]).intersection(*medians)
    )
    points = np.array([[row[name] for name in VITALS] for row in profiles])
    assert np.allclose(
        points,
        [[by_patient[patient(row)] for by_patient in medians] for row in profiles],
    )

    def compute_squared_distances(labels):
        scaled = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = [scaled[labels == label].mean(axis=0) for label in range(4)]
        return np.array(
            [((scaled - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    clusters = np.array([row["cluster_no"] for row in profiles])
    quartiles = points[:, 0].argsort().argsort() * 4 // len(points)
    assert (
        np.mean(compute_squared_distances(clusters).argmin(axis=0) == clusters) >= 0.97
    )
    inertias = [
        np.choose(labels, compute_squared_distances(labels)).sum()
        for labels in (clusters, quartiles)
    ]
    assert inertias[0] < inertias[1]


def make_observations_df(spark, *first_names):
    patient_fields = {"patient_last_name": "Roe", "patient_dob": at(days=-9000)}
    base_record = {**patient_fields, "obs_value": "80", "obs_date": at(days=-1)}
    records = [
        {**base_record, "patient_first_name": name, "obs_code": code, "obs_unit": unit}
        for name in first_names
        for code, unit in VITALS.values()
    ]
    return cda.frame(spark, "observation_feed", records)


def test_patients_with_identical_features_get_same_cluster_and_risk(spark):
    observations_df = make_observations_df(spark, "Ana", "Bo")
    assert (
        len(
            {
                row.cluster_no
                for row in vitals.cluster_vital_profiles(observations_df).collect()
            }
        )
        == 1
    )
    risks_df = vitals.predict_procedure_risk(
        observations_df, cda.frame(spark, "procedure_feed", [])
    )
    assert [row.risk for row in risks_df.collect()] == [0.0, 0.0]


def test_risk_model_minimises_regularised_logistic_loss(spark, data_dir):
    dated_observations = [
        row for row in get_latest_records(data_dir, "observation") if row["obs_date"]
    ]
    observations_2023 = [
        row for row in dated_observations if row["obs_date"].year == 2023
    ]
    systolic = median_readings(observations_2023, *VITALS["systolic"])
    procedures = [
        row for row in get_latest_records(data_dir, "procedure") if row["proc_date"]
    ]
    treated_patient_years = {
        (patient(row), row["proc_date"].year) for row in procedures
    }
    risks = rows(vitals.procedure_risk_model(spark, data_dir))
    assert sorted(map(patient, risks)) == sorted(systolic)
    for row in risks:
        assert row["age"] == 2024 - row["patient_dob"].year
        assert row["systolic"] == pytest.approx(systolic[patient(row)])
        assert row["had_procedure"] == ((patient(row), 2023) in treated_patient_years)
        assert row["label"] == ((patient(row), 2024) in treated_patient_years)

    features = np.array(
        [[1, r["age"] / 10, r["systolic"] / 10, r["had_procedure"]] for r in risks]
    )
    labels = np.array([row["label"] for row in risks])
    weights = np.zeros(4)
    penalty = np.diag([0, 0.01, 0.01, 0.01])
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (fitted - labels) / len(risks) + penalty @ weights
        hessian = features.T * (fitted * (1 - fitted)) @ features / len(risks) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    assert [row["risk"] for row in risks] == pytest.approx(fitted, abs=1e-6)
