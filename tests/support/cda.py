"""Builders for small CDA documents and loads. All people, places and findings are synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa

from chartlake.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset):
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(name, records):
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(list(records), schema)


def frame(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records))


def load(load_id, value, path=None, modified_at=None, loaded_at=None):
    path = path or f"/landing/north/doc{load_id}.xml"
    size = len((value or "").encode())
    return {
        "load_id": load_id,
        "value": value,
        "file_path": path,
        "file_name": path.rpartition("/")[2],
        "file_size": size,
        "file_block_start": 0,
        "file_block_length": size,
        "file_modification_time": modified_at or at(),
        "load_datetime": loaded_at or at(hours=1),
    }


def write_landing_file(landing_dir, path, text, modified_at):
    """Write a file to the landing directory and set its modification time."""
    file = Path(landing_dir, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    os.utime(file, (modified_at.timestamp(),) * 2)


def bronze(spark, *texts):
    return frame(
        spark, "bronze_files", [load(n, text) for n, text in enumerate(texts, 1)]
    )


def document(
    *sections,
    title="Summary",
    time="20240102030405",
    given="<given>Ana</given>",
    postal="<postalCode>12345</postalCode>",
    born="19700304000000",
    organisation="North Clinic",
    document_id="d1",
    replaces=None,
):
    related = ""
    if replaces:
        related = (
            '<relatedDocument typeCode="RPLC">'
            f'<parentDocument><id root="{replaces}"/></parentDocument></relatedDocument>'
        )
    body = "".join(f"<component>{section}</component>" for section in sections)
    return (
        f'<ClinicalDocument xmlns="urn:hl7-org:v3"><id root="{document_id}"/>'
        '<code code="980000-0" codeSystem="2.9.1"/>'
        f'<title>{title}</title><effectiveTime value="{time}"/>'
        "<recordTarget><patientRole><addr><streetAddressLine>1 Elm Way</streetAddressLine>"
        f"<city>Ely</city><state>ZZ</state>{postal}</addr>"
        f"<patient><name>{given}<family>Roe</family></name>"
        f'<administrativeGenderCode code="F"/><birthTime value="{born}"/></patient>'
        "</patientRole></recordTarget><author><assignedAuthor><representedOrganization>"
        f"<name>{organisation}</name></representedOrganization></assignedAuthor></author>"
        f"{related}<component><structuredBody>{body}</structuredBody></component>"
        "</ClinicalDocument>"
    )


def section(*statements, code="8716-3", title="Section", text="", subsections=()):
    entries = "".join(f"<entry>{statement}</entry>" for statement in statements)
    nested = "".join(
        f"<component>{subsection}</component>" for subsection in subsections
    )
    return (
        f'<section><code code="{code}" codeSystem="2.9.1" displayName="Name of {code}"/>'
        f"<title>{title}</title><text>{text}</text>{entries}{nested}</section>"
    )


def organizer(*results):
    components = "".join(
        f"<component>{observation}</component>" for observation in results
    )
    return f"<organizer>{components}</organizer>"


def result(item_id="r1", value="120", code="900001-1", time="20240102010000"):
    return (
        f'<observation><id root="{item_id}" extension="007"/>'
        f'<code code="{code}" codeSystem="2.9.1" displayName="Test"/><statusCode code="completed"/>'
        f'<effectiveTime value="{time}"/><value value="{value}" unit="mm[Hg]"/></observation>'
    )


def medication(item_id="m1", dose="1.50"):
    return (
        f'<substanceAdministration><id root="{item_id}"/><statusCode code="active"/>'
        '<effectiveTime><low value="20231201000000"/></effectiveTime>'
        f'<doseQuantity value="{dose}"/><consumable><manufacturedProduct><manufacturedMaterial>'
        '<code code="0701" codeSystem="2.9.2" displayName="Tablet"/>'
        "</manufacturedMaterial></manufacturedProduct></consumable></substanceAdministration>"
    )


def allergy(item_id="a1"):
    return (
        f'<act><id root="{item_id}"/><statusCode code="active"/>'
        '<effectiveTime><low value="20150101000000"/></effectiveTime>'
        '<entryRelationship><observation><value displayName="Rash"/>'
        "<participant><participantRole><playingEntity>"
        '<code code="601" codeSystem="2.9.2" displayName="Venom"/>'
        "</playingEntity></participantRole></participant></observation></entryRelationship></act>"
    )


def procedure(item_id="p1", code="0880", text='<text><reference value="#n1"/></text>'):
    return (
        '<procedure classCode="PROC" moodCode="EVN"><templateId root="2.9.14"/>'
        f'<id root="{item_id}"/><code code="{code}" codeSystem="2.9.3" displayName="Repair"/>{text}'
        '<statusCode code="completed"/><effectiveTime value="20240101120000"/></procedure>'
    )


def scan(content, representation="B64"):
    return (
        "<ClinicalDocument><component><nonXMLBody>"
        f'<text mediaType="application/pdf" representation="{representation}">{content}</text>'
        "</nonXMLBody></component></ClinicalDocument>"
    )
