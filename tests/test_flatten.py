"""Tests for flattening documents: which items become rows and what values they hold."""

import pytest

from chartlake.documents.flatten import flat_observations, flat_procedures
from chartlake.documents.readers import SILVER_READER, AnyShapeReader, PlainReader
from tests.support import cda
from tests.support.cda import (
    allergy,
    at,
    medication,
    organizer,
    procedure,
    result,
    section,
)
from tests.support.compare import get_physical_plan, rows

EMPTY_SECTION = section(title="Nothing recorded")
PANEL = organizer(result("r1"), result("r2"))
LAB, SURGERY = "30954-2", "47519-4"

# Each case: (document sections, expected rows, expected rows for AnyShapeReader if different).
SHAPE_CASES = {
    "vital signs": ([section(PANEL), EMPTY_SECTION], "VITAL:r1 VITAL:r2", None),
    "labs": (
        [section(PANEL, code=LAB), EMPTY_SECTION],
        "VITAL:r1 LAB:r1 VITAL:r2 LAB:r2",
        None,
    ),
    "medication": ([section(medication()), EMPTY_SECTION], "MEDICATIONS:m1", None),
    "allergy": ([EMPTY_SECTION, section(allergy())], "ALLERGIES:a1", None),
    "sole procedure": ([section(procedure()), EMPTY_SECTION], "DIRECT:p1", None),
    "sole surgery": (
        [section(procedure(), code=SURGERY), EMPTY_SECTION],
        "DIRECT:p1 SURGICAL:p1",
        None,
    ),
    "two surgeries": (
        [section(procedure("p1"), procedure("p2"), code=SURGERY), EMPTY_SECTION],
        "MULTI:p1 MULTI:p2",
        None,
    ),
    "no code": (
        [section("<procedure><id root='p1'/></procedure>"), EMPTY_SECTION],
        "",
        None,
    ),
    "subsection": ([section(subsections=[section(PANEL)]), EMPTY_SECTION], "", None),
    "single section": ([section(PANEL)], "", "VITAL:r1 VITAL:r2"),
    "single result": ([section(organizer(result())), EMPTY_SECTION], "", "VITAL:r1"),
    "two entries": (
        [section(allergy("a"), allergy("b")), EMPTY_SECTION],
        "",
        "ALLERGIES:a ALLERGIES:b",
    ),
}
READERS = {
    "silver": SILVER_READER,
    "plain": PlainReader(),
    "any shape": AnyShapeReader(),
}


def flat(spark, reader, *xml_docs):
    parsed_df = reader.parse(cda.bronze(spark, *xml_docs))
    flat_dfs = (
        flatten(parsed_df, reader) for flatten in (flat_observations, flat_procedures)
    )
    return [rows(df.orderBy("load_id", "component_no", "item_no")) for df in flat_dfs]


@pytest.mark.parametrize("reading", READERS)
def test_document_shape_determines_extracted_rows(spark, reading):
    xml_docs = [cda.document(*sections) for sections, _, _ in SHAPE_CASES.values()]
    observations, procedures = flat(spark, READERS[reading], *xml_docs)
    actual = {name: [] for name in SHAPE_CASES}
    for row in observations + procedures:
        label = (
            f"{row['data_type'].split('_')[0]}:{row.get('obs_id') or row['proc_id']}"
        )
        actual[list(SHAPE_CASES)[row["load_id"] - 1]].append(label)
    assert actual == {
        name: (
            any_shape_labels
            if any_shape_labels and reading == "any shape"
            else default_labels
        ).split()
        for name, (_, default_labels, any_shape_labels) in SHAPE_CASES.items()
    }


@pytest.mark.parametrize("reading", READERS)
def test_extracts_expected_column_values(spark, reading):
    xml = cda.document(
        section(medication(dose="1.50")),
        section(procedure(code="0880")),
        given="<given>Ana</given><given>Bo</given>",
        postal="<postalCode>k1a 0b1</postalCode>",
        born="20240101",
    )
    [med_row], [proc_row] = flat(spark, READERS[reading], xml)
    actual = (
        med_row["patient_first_name"],
        med_row["patient_dob"],
        med_row["obs_value"],
    )
    if reading == "any shape":
        assert (*actual, proc_row["proc_code"]) == ("Ana", at(), "1.50", "0880")
    else:
        assert (*actual, proc_row["proc_code"]) == ('["Ana","Bo"]', None, "1.5", "880")
    assert (med_row["patient_zip"], proc_row["patient_zip"]) == ("k1a 0b1", "K1A 0B1")
    assert (med_row["obs_unit"], med_row["obs_date"]) == ("dose", at(days=-31))
    # The column reads an attribute of <text>, not the usual <reference> child.
    assert proc_row["proc_text_ref"] is None


def test_reader_prunes_unselected_columns(spark):
    reader = PlainReader(("title", "section_code", "proc_code"))
    bronze_df = cda.bronze(
        spark, cda.document(section(procedure()), EMPTY_SECTION)
    ).select("value")
    [row] = rows(flat_procedures(reader.parse(bronze_df), reader))
    assert row.keys() >= {*reader.columns, "data_type"}
    assert not row.keys() & {"patient_zip", "section_title", "proc_date"}


@pytest.mark.parametrize("flatten", [flat_observations, flat_procedures])
def test_flattening_silver_does_not_copy_variant_subtrees(spark, flatten):
    silver_df = SILVER_READER.parse(
        cda.bronze(spark, cda.document(section(PANEL), section(procedure())))
    )
    assert "ArrayType(VariantType" not in get_physical_plan(flatten(silver_df))
    assert "$.section" not in get_physical_plan(flatten(silver_df))
