"""Tests for erasing a patient from the lake, including its table history."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlake.model import PATIENT_KEY
from chartlake.streaming.erasure import erase_patients
from chartlake.streaming.lake import Lake
from tests.support import cda
from tests.support.cda import at
from tests.support.compare import collect_row_counts


def report(first_name):
    readings = cda.organizer(cda.result("r1"), cda.result("r2"))
    sections = cda.section(readings), cda.section(cda.procedure())
    return cda.document(*sections, given=f"<given>{first_name}</given>")


def find_files_containing(name, directory):
    def contains_name(value):
        return name in str(value)

    files = Path(directory).rglob("*.parquet")
    return [
        file for file in files if contains_name(pq.ParquetFile(file).read().to_pylist())
    ]


def read_first_names(lake):
    return {row.patient_first_name for row in lake.observations.read().collect()}


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def lake(spark, tmp_path, landing):
    """Build a lake where Zenobia's report overwrote Bo's gold rows and her file was then truncated."""
    lake = Lake(spark, str(tmp_path / "lake"))
    cda.write_landing_file(landing, "bo.xml", report("Bo"), at())
    cda.write_landing_file(landing, "z.xml", report("Zenobia"), at(days=1))
    lake.refresh(landing)
    # Simulate an interrupted transfer by truncating the file.
    cda.write_landing_file(landing, "z.xml", report("Zenobia")[:-9], at(days=2))
    lake.refresh(landing)
    return lake


@pytest.fixture
def zenobia(spark, lake):
    return spark.createDataFrame(
        lake.observations.read().select(*PATIENT_KEY).toArrow()
    )


def test_erased_patient_is_purged_from_all_files_and_not_reingested(
    spark, lake, landing, zenobia
):
    assert len(find_files_containing("Zenobia", lake.root)) >= 6
    assert erase_patients(lake, zenobia) == []
    assert find_files_containing("Zenobia", lake.root) == []
    assert read_first_names(lake) == {"Bo"}

    versions = [table.version() for table in (*lake.tables, lake.erased)]
    erase_patients(lake, zenobia)
    lake.refresh(landing)
    assert [table.version() for table in (*lake.tables, lake.erased)] == versions

    cda.write_landing_file(landing, "cy.xml", report("Cy"), at(days=3))
    any_shape_lake = Lake(spark, lake.root, any_shape=True)
    for target_lake in (lake, any_shape_lake):
        target_lake.refresh(landing)
    assert sorted(row.rel_path for row in lake.silver.read().collect()) == [
        "bo.xml",
        "cy.xml",
    ]
    assert (read_first_names(lake), read_first_names(any_shape_lake)) == (
        {"Cy"},
        {"Bo", "Cy"},
    )


def test_erasure_returns_paths_from_other_runs_for_caller_to_delete(
    spark, lake, zenobia
):
    any_shape_lake = Lake(spark, lake.root, any_shape=True)
    any_shape_lake.propagate()
    files_before = find_files_containing("Zenobia", lake.root)
    remaining_paths = erase_patients(Lake(spark, lake.root), zenobia)
    assert read_first_names(lake) == read_first_names(any_shape_lake) == {"Bo"}
    assert set(find_files_containing("Zenobia", lake.root)) == set(files_before)
    assert all(
        f"file:{file}".startswith(tuple(remaining_paths)) for file in files_before
    )


def test_erasure_reflattens_only_affected_documents(lake, landing, zenobia):
    def collect_cy_rows():
        return collect_row_counts(
            lake.observations.read().filter("patient_first_name = 'Cy'")
        )

    cda.write_landing_file(
        landing, "cy.xml", report("Cy").replace("Summary", "Note"), at(days=3)
    )
    for day, name in enumerate(["Di", "Zenobia"], 4):
        untitled_xml = report(name).replace("<title>Summary</title>", "")
        cda.write_landing_file(landing, f"{day}.xml", untitled_xml, at(days=day))
    lake.refresh(landing)
    cy_rows_before = collect_cy_rows()
    erase_patients(lake, zenobia)
    assert read_first_names(lake) == {"Bo", "Cy", "Di"}
    assert collect_cy_rows() == cy_rows_before
    assert find_files_containing("Zenobia", lake.root) == []
