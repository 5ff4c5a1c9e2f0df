"""Synthetic input tables that cover the edge cases their schemas allow.

Values are drawn from small sets, so ties, nulls, hot keys and boundary values are common. Documents
are deliberately corrupted: elements are dropped, duplicated, emptied and renamed at random.
"""

import copy
import random
import re
from datetime import timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq

from chartlake.sources.datasets import SCHEMAS
from tests.support import cda
from tests.support.cda import at

FILES_PER_TABLE = 3

TIMESTAMP_TEXTS = [
    *["20240102030405"] * 6,
    "20230607080910",
    "2024",
    "202402",
    "20240229",
    "20230229",
    "2024010203",
    "202401020304-0530",
    "20240102030405.25+1800",
    "20240102030405.000",
    "20240102030405+1801",
    "20240102+0060",
    "20240102240000",
    "20240102030460",
    "15821010000000",
    "09990101",
    "99990101",
    "2024-01-02",
    "202401020",
]
POSTAL_CODES = ["02101", "k1a 0b1", "nullflavor", "xNullFlavor"]
NUMERIC_TEXTS = [
    "120",
    "1.50",
    "10.0",
    "1E5",
    "007",
    "-3",
    "TRUE",
    "&lt;5",
    " 8 ",
    "trace",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "﻿ \t",
    "Export failed",
    "<r/>",
    "<r>words</r>",
    "<Receipt><title>Not clinical</title></Receipt>",
    '<a x="1" x="2"/>',
    '<!DOCTYPE r [<!ENTITY e "<!--">]><r><title>t</title><!-- c --></r>',
    "<r><note>]]<!-- c -->></note></r>",
    cda.scan("aGVs\n bG8="),
    cda.scan("aGVsbG8"),
    cda.scan("aG=sbG8="),
    cda.scan("A==="),
    cda.scan(""),
    cda.scan("aGVsbG8=", "TXT"),
]
NARRATIVE = (
    '<list><item ID="n1"> Left <content ID="n2">knee\n &amp;</content> hip </item>'
    '<item ID="twice">a</item><item ID="twice">b</item><item ID="blank"> </item></list>'
)
REFERENCES = [
    '<text><reference value="#n1"/></text>',
    '<text reference="n2"/>',
    '<text reference="#twice"/>',
    '<text reference="#blank"/>',
    '<text reference="#N1"/>',
    '<text reference="##n1"/>',
    "",
]


def tables(seed):
    rng = random.Random(seed)
    return {
        "bronze_files": _random_bronze_loads(rng),
        "bronze_edits": _random_edits(rng),
        "observation_feed": _feed(rng, 2500, _random_observation),
        "procedure_feed": _feed(rng, 700, _random_procedure),
        "code_catalog": _build_catalog(),
        "unit_rules": [
            {"from_unit": "mmHg", "to_unit": "mm[Hg]", "factor": 1.0, "shift": 0.0},
            {"from_unit": "m", "to_unit": "cm", "factor": 100.0, "shift": 0.0},
            {
                "from_unit": "[degF]",
                "to_unit": "Cel",
                "factor": 5 / 9,
                "shift": -160 / 9,
            },
        ],
    }


def write_tables(data_dir, records_by_table):
    """Write each input table as multiple Parquet files so streams run multiple micro-batches."""
    for table_name in SCHEMAS:
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            records = records_by_table.get(table_name, [])[part::FILES_PER_TABLE]
            add_file(data_dir, table_name, records, part)
    return str(data_dir)


def add_file(data_dir, table_name, records, part):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        cda.make_arrow_table(table_name, records), table_dir / f"part-{part}.parquet"
    )


def _random_bronze_loads(chance):
    paths = ["/landing/hot/a.xml"] * 12 + [
        "loose.xml",
        "/landing/a.xml",
        "/landing//a.xml",
    ]
    paths += [
        f"/landing/{sender}/sub/{n}.xml" for sender in ("é", "Z", "z") for n in range(6)
    ]
    time_offsets = [timedelta(minutes=30) * n for n in range(-4, 4)]
    time_offsets += [
        timedelta(minutes=120, microseconds=1),
        timedelta(days=1),
        timedelta(days=-200),
    ]
    texts = EDGE_CASE_TEXTS + [random_document(chance) for _ in range(260)]
    chance.shuffle(texts)
    return [
        cda.load(
            load_id,
            text,
            chance.choice(paths),
            at(days=-chance.randrange(9), microseconds=chance.choice([0, 0, 1])),
            at() + chance.choice(time_offsets),
        )
        for load_id, text in enumerate(texts, 1)
    ]


def _random_edits(chance):
    return [
        {
            "edit_id": edit_id,
            "load_id": chance.choice(
                [5, chance.randrange(1, 60), chance.randrange(1, 400)]
            ),
            "edit_kind": chance.choice(
                ["UPDATE"] * 12 + ["DELETE", "DELETE", "update", "MERGE"]
            ),
            "edited_at": at(days=chance.randrange(-3, 3)),
            "new_value": chance.choice(
                [None, random_document(chance), random_document(chance)]
            ),
        }
        for edit_id in range(1, 120)
    ]


def random_document(chance):
    """Generate a CDA document with a random structure and, occasionally, malformed XML."""
    choice = chance.choice
    text = cda.document(
        *[_random_section(chance, depth=0) for _ in range(choice([0, 1, 2, 2, 3, 4]))],
        title=choice(["Summary", "summary", "0012", "Résumé &amp; 😀"]),
        time=choice(TIMESTAMP_TEXTS),
        born=choice(["19700304000000", "21040101000000", *TIMESTAMP_TEXTS]),
        given=choice(["<given>Ana</given>", '<given qualifier="CL">"Bo"</given>']),
        postal=f"<postalCode>{choice(POSTAL_CODES)}</postalCode>",
        organisation=choice(["North Clinic", "Süd Klinik", "007"]),
        document_id=f"d{(number := chance.randrange(40))}",
        replaces=choice(
            [None, f"d{number}", "absent", *[f"d{number - 1}"] * 12, f"d{number + 2}"]
        ),
    )
    root = ElementTree.fromstring(text.replace(' xmlns="urn:hl7-org:v3"', ""))
    _inject_faults(root, chance, choice([0, 0.01, 0.05]))
    text = ElementTree.tostring(root, encoding="unicode")
    variants = [
        re.sub("><(?!/)", ">\r\n  <", text),
        f'﻿<?xml version="1.0"?><?view x?><!-- exported -->{text}END <<',
        text.replace(">Roe<", ">R<!-- a --><![CDATA[<!--o-->]]><?p?>e<"),
        text.replace(">Section<", "> Sec<!-- a -->tion <"),
        text.replace(
            "<author>", '<ext:route xmlns:x="u" code="1" codeSystem=" "/><author>'
        ),
        text.replace(
            ">Roe<", choice([">Roe&nbsp;Jr<", ">R & D<", ">Roe\x0b<", ">R&#1;&#X41;<"])
        ),
        text[: chance.randrange(len(text))],
    ]
    return choice([text] * 5 + variants)


def _random_section(chance, depth):
    choice = chance.choice

    def random_statement():
        item_id = choice(["i1", "i2", "i3", "i4"])
        results = [
            cda.result(
                choice(["i1", "i2", "i5"]),
                choice(NUMERIC_TEXTS),
                choice(["01-1", "02"]),
                choice(TIMESTAMP_TEXTS),
            )
            for _ in range(choice([1, 2, 3]))
        ]
        return choice(
            [
                cda.organizer(*results),
                cda.organizer(*results),
                cda.medication(item_id, choice(NUMERIC_TEXTS)),
                cda.allergy(item_id),
                cda.procedure(item_id, choice(["0880", "881"]), choice(REFERENCES)),
                cda.procedure(item_id, "882")
                .replace(
                    ' displayName="Repair"/>',
                    "><originalText>Mend</originalText></code>",
                )
                .replace(
                    ' value="20240101120000"/>', '><low value="2023"/></effectiveTime>'
                ),
            ]
        )

    subsection_count = choice([0, 0, 0, 1, 2]) if depth < 3 else 0
    return cda.section(
        *[random_statement() for _ in range(choice([0, 1, 1, 1, 2, 3]))],
        code=choice(["8716-3", "30954-2", "11502-2", "33747-0", "47519-4", "47519-4"]),
        text=NARRATIVE,
        subsections=[
            _random_section(chance, depth + 1) for _ in range(subsection_count)
        ],
    )


def _inject_faults(parent, chance, fault_rate):
    for child in list(parent):
        _inject_faults(child, chance, fault_rate)
        if chance.random() >= fault_rate:
            continue
        fault = chance.choice(["drop", "repeat", "repeat", "null", "empty", "capital"])
        if fault == "drop":
            parent.remove(child)
        elif fault == "repeat":
            parent.insert(list(parent).index(child), copy.deepcopy(child))
            _inject_faults(child, chance, 0.2)
        elif fault == "capital":
            child.tag = child.tag.capitalize()
        else:
            child.clear()
            child.attrib.update({"nullFlavor": "UNK"} if fault == "null" else {})


def _feed(chance, size, item_factory):
    choice = chance.choice
    changes = [
        {
            "change_id": change_id,
            "file_name": choice(["a.xml", "b.xml"]),
            "file_modification_time": at(hours=chance.randrange(choice([2, 60]))),
            "arrived_at": at(
                days=choice([-1, 0, 1, 181, 182]), hours=choice([-1, 0, 3, 23])
            ),
            **_random_patient(chance),
            **item_factory(chance),
        }
        for change_id in range(1, size)
    ]
    for change in changes:
        is_hot_key = chance.random() < 0.3
        change["title"] = None if is_hot_key else choice(["T", "t", "T ", "", None])
        change["document_date"] = (
            None if is_hot_key else choice([None, _random_timestamp(chance)])
        )
        change["author_org"] = (
            None if is_hot_key else choice(["Z", "a", "é", "😀", "～", "B", None])
        )
        for id_column in {"obs_id", "proc_id"} & change.keys():
            change[id_column] = None if is_hot_key else change[id_column]
    changes_with_duplicates = changes + chance.choices(changes, k=size // 10)
    chance.shuffle(changes_with_duplicates)
    return changes_with_duplicates


def _random_patient(chance):
    choice = chance.choice
    is_default_patient = chance.random() < 0.5
    return {
        "patient_first_name": (
            "Ana"
            if is_default_patient
            else choice(["ANA", "Éva", "éva", '["A","B"]', None])
        ),
        "patient_last_name": (
            "Roe"
            if is_default_patient
            else choice([None, "", *[f"L{n}" for n in range(20)]])
        ),
        "patient_dob": (
            at(days=-9000)
            if is_default_patient
            else choice([at(days=-9000), at(days=-45000), None])
        ),
        "patient_gender": choice(["F", "M", None]),
        "patient_street": choice(
            [None, *[f"{chance.randrange(900)} {s}" for s in ("Elm", "ELM")]]
        ),
        "patient_city": choice(["Ely", '{"_nullFlavor":"UNK"}', None]),
        "patient_state": choice(["ZZ", None]),
        "patient_zip": choice(["2101", None]),
    }


def _random_timestamp(chance):
    hours = chance.choice([0, 48, 96, 720, 1440, 2160, 2880, -720, -6000, -8000])
    return at(hours=hours, microseconds=chance.choice([0, 0, 0, 1, -1]))


def _random_observation(chance):
    choice = chance.choice
    code, unit = choice(
        [
            *[("900001-1", "mm[Hg]"), ("900001-1", "mmHg")] * 2,
            ("900002-2", "mm[Hg]"),
            ("900003-3", "/min"),
            ("900005-5", "kg"),
            ("900006-6", "m"),
            ("T", "[degF]"),
            ("7", None),
            ("07", "kg"),
            ("deep0", "x"),
        ]
    )
    numeric_values = ["139", "140", "140.5", "70", "210", "0", "-1", "98.6", "007"]
    edge_case_values = ["<5", ">= 5", " 5", "5.", "1e3", "5\n", "=5", "٣", "", None]
    return {
        "data_type": choice(
            ["VITAL_SIGNS", *["LAB_RESULTS"] * 2, "MEDICATIONS", "ALLERGIES"]
        ),
        "obs_code": code,
        "obs_name": choice(["Zinc", "zinc", "Éther", None]),
        "obs_date": choice([None, *[_random_timestamp(chance)] * 6]),
        "obs_value": choice(numeric_values * 2 + edge_case_values),
        "obs_unit": unit,
        "obs_status": choice(["active", "active", "Active", "completed", None]),
        "obs_id": choice(["a", "A", "b", "c", None]),
    }


def _random_procedure(chance):
    choice = chance.choice
    return {
        "data_type": choice(["DIRECT_PROCEDURE", "SURGICAL_PROCEDURE"]),
        "proc_code": choice(
            ["7", "7", "7", "ring1", "tail", "Z", "a", "é", "😀", "～"]
        ),
        "proc_name": choice(["Repair", "repair", None]),
        "proc_date": choice([None, *[_random_timestamp(chance)] * 6]),
        "proc_status": choice(["completed", "completed", "aborted", None]),
        "proc_id": choice(["a", "b", None]),
    }


def _build_catalog():
    parent_codes = {f"deep{n}": f"deep{n + 1}" for n in range(11)}
    parent_codes |= {
        "ring1": "ring2",
        "ring2": "ring3",
        "ring3": "ring1",
        "tail": "ring2",
    }
    parent_codes |= {
        "self": "self",
        "007": "self",
        "0007": None,
        "900001-1": "deep4",
        "T": "deep4",
    }
    normal_ranges = {"900001-1": ("mm[Hg]", 70.0, 140.0), "T": ("Cel", None, 38.0)}
    return [
        {
            "code": code,
            "kind": "lab",
            "display_name": code,
            "parent_code": parent_code,
            **dict(
                zip(
                    ("standard_unit", "normal_low", "normal_high"),
                    normal_ranges.get(code, ()),
                )
            ),
        }
        for code, parent_code in parent_codes.items()
    ]
