"""Tests for the pseudonymised research export. All secrets are dummy values."""

import hmac

import pytest

from chartlake.plans.patients import export
from tests.support.compare import (
    assert_same_rows,
    apply_column_function,
    get_physical_plan,
    rows,
)
from tests.support.feeds import amount, get_latest_records, patient


def test_export_contains_latest_records_with_one_key_per_patient(spark, data_dir):
    observations = {
        row["change_id"]: row for row in get_latest_records(data_dir, "observation")
    }
    exported = rows(export.gold_pseudonymous_export(spark, data_dir, secret="first"))
    key_pairs = {
        (patient(observations[row["change_id"]]), row.pop("patient_key"))
        for row in exported
    }
    assert len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
    assert dict(key_pairs)[None] is None
    expected = [
        {
            "change_id": row["change_id"],
            "birth_year": row["patient_dob"] and row["patient_dob"].year,
            **{
                n: row[n]
                for n in ("patient_gender", "patient_state", "data_type", "obs_code")
            },
            "obs_year": row["obs_date"] and row["obs_date"].year,
            "amount": amount(row),
            "obs_unit": row["obs_unit"],
        }
        for row in observations.values()
    ]
    assert_same_rows(exported, expected)


def test_keys_depend_on_secret_and_rerun_overwrites_export(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def export_keys(**kwargs):
        export_df = export.gold_pseudonymous_export(
            spark, awkward_dir, str(tmp_path), **kwargs
        )
        assert all(
            "/data_type=" in file and "/obs_year=" in file
            for file in export_df.inputFiles()
        )
        return sorted(
            key for (key,) in export_df.select("patient_key").dropna().collect()
        )

    monkeypatch.delenv(export.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=export.SECRET_ENV_VAR):
        export_keys()
    first_keys = export_keys(secret="first")
    second_keys = export_keys(secret="second")
    assert len(first_keys) == len(second_keys)
    assert not set(first_keys) & set(second_keys)
    parquet_df = (
        spark.read.parquet(str(tmp_path / "export")).select("patient_key").dropna()
    )
    assert sorted(key for (key,) in parquet_df.collect()) == second_keys
    monkeypatch.setenv(export.SECRET_ENV_VAR, "first")
    assert export_keys() == first_keys


@pytest.mark.parametrize("secret", ["short", "longer than one block of the hash " * 3])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, secret):
    expected = {"Ana": hmac.new(secret.encode(), b"Ana", "sha256").hexdigest()}
    assert (
        apply_column_function(
            spark, lambda col: export.hmac_sha256(spark, col, secret), expected
        )
        == expected
    )
    df = spark.range(1)
    plan = get_physical_plan(
        df.select(export.hmac_sha256(spark, df["id"].cast("string"), secret))
    )
    assert secret not in plan
    assert "36" * 16 not in plan
