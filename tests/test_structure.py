"""Tests for schema inference and conformance checking."""

from pyspark.sql.functions import concat_ws, substring_index

from chartlake.plans.quality.conformance import (
    compile_rules,
    document_standard_conformance,
    find_violations,
)
from chartlake.plans.structure import schema
from chartlake.plans.structure.shapes import flatten_section_tree
from tests.support import cda
from tests.support.brute_force import parsed
from tests.support.compare import rows, table
from tests.support.reader import WHITESPACE

HEADER, VITAL_SIGN = (
    f"2.16.840.1.113883.10.20.22.{suffix}" for suffix in ("1.1", "4.27")
)
# A synthetic, near-minimal document that conforms to the standard and two of its templates.
CONFORMING_DOCUMENT = f"""<ClinicalDocument xmlns="urn:hl7-org:v3"
    xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"><realmCode code="US"/>
    <typeId root="2.16.840.1.113883.1.3" extension="POCD_HD000040"/><templateId root="{HEADER}"/>
    <id root="2.3"/><code code="34133-9"/><title>Note</title>
    <effectiveTime value="20240102"/><confidentialityCode code="N"/><languageCode code="en"/>
    <recordTarget><patientRole><id root="2.4"/><addr nullFlavor="UNK"/><telecom nullFlavor="UNK"/>
    <patient><name><given>Ana</given><family>Roe</family></name>
    <administrativeGenderCode code="F"/><birthTime value="1970"/></patient></patientRole>
    </recordTarget><author><time value="2024"/><assignedAuthor><id root="2.5"/>
    <addr nullFlavor="UNK"/><telecom nullFlavor="UNK"/>
    <assignedPerson><name>Bo Lee</name></assignedPerson></assignedAuthor></author>
    <custodian><assignedCustodian><representedCustodianOrganization><id root="2.6"/>
    <name>North Clinic</name><telecom nullFlavor="UNK"/><addr nullFlavor="UNK"/>
    </representedCustodianOrganization></assignedCustodian></custodian>
    <component><structuredBody><component><section><code code="8716-3"/><title>Vitals</title>
    <text>Well<list><item>Pulse <content ID="n1">7</content></item></list></text><entry>
    <observation classCode="OBS" moodCode="EVN"><code code="2-2"/>
    <effectiveTime><low value="2023"/></effectiveTime><value xsi:type="PQ" value="7"/>
    </observation></entry></section></component></structuredBody></component></ClinicalDocument>"""
TITLE = "<title>Note</title>"
TIME = '<time value="2024"/>'
LOW = '<low value="2023"/>'
# Each case is (text to replace in CONFORMING_DOCUMENT, replacement, expected violation).
# The violation is written as its last path segment, type and subject.
VIOLATION_CASES = [
    (TIME, "", "author[1] missing_element time"),
    (TITLE, TITLE * 2, "ClinicalDocument[1] repeated_element title"),
    (TIME, f"{TIME}<fax/><ext:fax/>", "author[1] unexpected_element fax"),
    (
        TIME,
        f"{TIME}<functionCode/>",
        "author[1] wrong_order time functionCode assignedAuthor",
    ),
    (TIME, f"{TIME}words", "author[1] unexpected_text author"),
    (TIME, '<time value="2024" zone="Z"/>', "time[1] unexpected_attribute zone"),
    (
        "</assignedCus",
        "<bogus/></assignedCus",
        "assignedCustodian[1] unexpected_element bogus",
    ),
    ("<item>", "<item><b/>", "item[1] unexpected_element b"),
    (' moodCode="EVN"', "", "observation[1] missing_attribute moodCode"),
    ('"OBS"', '"NOPE"', "observation[1] invalid_value classCode=NOPE"),
    ('"2.16.840.1.113883.1.3"', '"2.1"', "typeId[1] invalid_value root=2.1"),
    (LOW, '<low value="yesterday"/>', "low[1] invalid_value value=yesterday"),
    (LOW, f'<high value="2024"/>{LOW}', "effectiveTime[1] wrong_order high low"),
    ('"20240102"', '"2024-01-02"', "effectiveTime[1] invalid_value value=2024-01-02"),
    ('value="7"', 'value="trace"', "value[1] invalid_value value=trace"),
    (' xsi:type="PQ"', "", "value[1] unknown_type ANY"),
    (TITLE, "", "ClinicalDocument[1] unmet_template_rule title"),
    ('"US"', '"XX"', "ClinicalDocument[1] unmet_template_rule realmCode/@code=US"),
    (HEADER, "2.9", "ClinicalDocument[1] unknown_template 2.9"),
    (
        TIME,
        f'<templateId root="{HEADER}"/>{TIME}',
        f"author[1] misplaced_template {HEADER}",
    ),
]


def test_every_referenced_type_has_a_rule():
    rules = compile_rules()
    referenced_types = {
        type_name for rule in rules.values() for _, type_name in rule.children.values()
    }
    assert referenced_types - rules.keys() == {"#text", "ANY"}


def test_template_rules_apply_only_to_elements_declaring_the_template(spark):
    code = '<code code="2-2"/>'
    xml = CONFORMING_DOCUMENT.replace(code, f'<templateId root="{VITAL_SIGN}"/>{code}')
    unmet_rules = {
        row.subject for row in find_violations(cda.bronze(spark, xml)).collect()
    }
    assert unmet_rules == {
        "id",
        "statusCode",
        "statusCode/@code=completed",
        "value/@unit",
    }


def test_reports_one_violation_per_defect_and_none_for_valid_document(spark):
    documents = [
        CONFORMING_DOCUMENT.replace(old, new) for old, new, _ in VIOLATION_CASES
    ] + [CONFORMING_DOCUMENT, "<cut", None]
    last_segment = substring_index("location", "/", -1)
    violations_df = find_violations(cda.bronze(spark, *documents)).orderBy("load_id")
    actual = violations_df.select(
        "load_id", concat_ws(" ", last_segment, "violation", "subject")
    ).collect()
    assert actual == [
        (load_id, violation)
        for load_id, (_, _, violation) in enumerate(VIOLATION_CASES, 1)
    ]


def test_every_document_without_an_author_is_reported(spark, data_dir):
    expected = [
        load["load_id"]
        for load, root in parsed(table(data_dir, "bronze_files"))
        if root.name == "ClinicalDocument" and not root.all("author")
    ]
    assert expected
    violations_df = document_standard_conformance(spark, data_dir)
    violations_df = violations_df.filter(
        "violation = 'missing_element' AND subject = 'author'"
    )
    assert sorted(row.load_id for row in violations_df.collect()) == sorted(expected)


def test_inferred_types_are_lossless(spark):
    bronze_df = cda.bronze(
        spark,
        '<r><age>7</age><dose by="1.5" ok="true"/><name>Ana</name><zip>12345</zip></r>',
        '<r><age/><dose by="2"/><name use="CL">Bo</name><name>Cy</name><zip>02101</zip></r>',
        "<r><cut>short",
    )
    assert schema.infer_schema(bronze_df).simpleString() == (
        "struct<age:bigint,dose:struct<_by:double,_ok:boolean>,"
        "name:array<struct<_use:string,_VALUE:string>>,zip:string>"
    )


def test_schema_with_over_ten_thousand_paths_preserves_values(spark):
    attributes = " ".join(f'a{i}="1"' for i in range(100))
    wide_elements = "".join(f"<e{i} {attributes}/>" for i in range(101))
    bronze_df = cda.bronze(
        spark, f"<r>{wide_elements}</r>", '<r><rare zip="02101" dose="1E5"/></r>'
    )
    inferred_schema = schema.infer_schema(bronze_df)
    assert inferred_schema.simpleString().count(":") > 10_000
    typed_df = schema.typed_documents(bronze_df, inferred_schema).filter("load_id = 2")
    assert typed_df.select("document.rare.*").collect() == [("1E5", "02101")]


def test_flattens_deeply_nested_sections(spark):
    nested_xml = "<component><section>" * 1200 + "</section></component>" * 1200
    bronze_df = cda.bronze(spark, cda.document(f"<section>{nested_xml}</section>"))
    actual = flatten_section_tree(bronze_df).select("depth", "descendants").collect()
    assert sorted(actual) == [(depth, 1201 - depth) for depth in range(1, 1202)]


def assert_content_preserved(typed_value, node):
    """Assert that the typed value holds all attributes and text of the node and its descendants."""

    def matches_text(value, text):
        if isinstance(value, list):
            return "".join("".join(map(str, value)).split()) == "".join(text.split())
        if isinstance(value, bool):
            return value == (text == "true")
        return value is not None and value == type(value)(text.strip(WHITESPACE))

    if node.text:
        assert matches_text(
            typed_value["_VALUE"] if isinstance(typed_value, dict) else typed_value,
            node.text,
        )
    for name, text in node.attributes.items():
        assert name.startswith("xmlns") or matches_text(typed_value[f"_{name}"], text)
    for name in {child.name for child in node.children}:
        values = (
            typed_value[name]
            if isinstance(typed_value[name], list)
            else [typed_value[name]]
        )
        for value, child in zip(values, node.all(name), strict=True):
            assert_content_preserved(value, child)


def test_typed_documents_preserve_all_source_values(spark, data_dir):
    typed_rows = rows(schema.document_schema_inference(spark, data_dir))
    roots = {
        load["load_id"]: root for load, root in parsed(table(data_dir, "bronze_files"))
    }
    assert sorted(row["load_id"] for row in typed_rows) == sorted(roots)
    for row in typed_rows:
        assert_content_preserved(row["document"], roots[row["load_id"]])
