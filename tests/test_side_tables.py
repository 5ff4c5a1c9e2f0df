"""Tests for the side tables that some jobs write. The malformed documents are synthetic."""

import pytest

from chartlake.plans.extracts.scans import scanned_body_extract
from chartlake.plans.quality.quarantine import quarantine_repair_replay
from chartlake.plans.quality.validation import document_validation
from chartlake.sources.table import Table
from tests.support import awkward, cda

VALID_DOCUMENT = cda.document(cda.section(), cda.section())
DOCUMENT_TEXTS = [
    VALID_DOCUMENT,
    cda.scan("aGVs\n bG8="),
    VALID_DOCUMENT.replace("Roe", "Roe&nbsp;& Doe"),
    "<cut&nbsp;short",
]


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that runs a job on DOCUMENT_TEXTS and returns a column reader.

    The reader evaluates an expression on an output table and returns the values keyed by load_id.
    """
    loads = [cda.load(load_id, text) for load_id, text in enumerate(DOCUMENT_TEXTS, 1)]
    data_dir = awkward.write_tables(tmp_path, {"bronze_files": loads})

    def read_column(table_name, expression):
        table = Table(spark, f"{tmp_path}/output/{table_name}")
        return dict(table.read().selectExpr("load_id", expression).collect())

    def run_job(job):
        job(spark, data_dir, f"{tmp_path}/output")
        return read_column

    return run_job


def test_validation_separates_valid_and_invalid_documents(stored):
    read_column = stored(document_validation)
    assert read_column("sound", "parsed_xml:title::string") == {1: "Summary"}
    assert read_column("failing", "array_contains(broken_rules, 'no_sections')") == {
        2: True
    }


def test_repair_stores_recovered_trees_and_quarantines_unrepairable_raw_text(stored):
    read_column = stored(quarantine_repair_replay)
    family_name_expr = "parsed_xml:recordTarget.patientRole.patient.name.family::string"
    assert read_column("recovered", family_name_expr) == {3: "Roe & Doe"}
    assert read_column("quarantine", "raw_text") == {4: DOCUMENT_TEXTS[3]}


def test_scanned_bodies_are_stored_as_bytes(stored):
    assert stored(scanned_body_extract)("", "content") == {2: b"hello"}
