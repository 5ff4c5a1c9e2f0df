"""Brute-force reference implementations of the document parsing jobs, over loads and edits."""

import base64
import hashlib
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta, timezone

from tests.support import reader
from tests.support.reader import (
    BODY_PATH,
    HEADER_PATHS,
    ITEM_PATHS_BY_KIND,
    WHITESPACE,
    get_flat_rows,
    header,
    parse,
    sender,
)

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
DOCUMENT_KEY = ("title", "document_date", "author_org")
PATIENT_KEY = ("patient_first_name", "patient_last_name", "patient_dob")


def select_columns(row, names):
    return {
        name: row[name] for name in (names.split() if isinstance(names, str) else names)
    }


def make_row(names, *values):
    return dict(zip(names.split(), values, strict=True))


def parsed(loads):
    return [(load, parse(load["value"])) for load in loads if parse(load["value"])]


def is_corrupt(load):
    return load["value"] is not None and not parse(load["value"])


def sort_oldest_first(loads):
    return sorted(
        loads, key=lambda load: (load["file_modification_time"], load["load_id"])
    )


def iter_top_sections(loads):
    for load, root in parsed(loads):
        for section_no, section in enumerate(root.all(f"{BODY_PATH}/section"), 1):
            yield {"load_id": load["load_id"], "section_no": section_no}, root, section


def gold(loads, prefix):
    rows = (
        row for load in sort_oldest_first(loads) for row in get_flat_rows(load, prefix)
    )
    return {
        tuple(select_columns(row, (*DOCUMENT_KEY, f"{prefix}_id")).values()): row
        for row in rows
    }


def apply_edits(loads, edits):
    state = {load["load_id"]: load for load in loads}
    for edit in sorted(edits, key=lambda edit: (edit["edited_at"], edit["edit_id"])):
        if edit["load_id"] in state and edit["edit_kind"] == "DELETE":
            del state[edit["load_id"]]
        elif edit["load_id"] in state and edit["edit_kind"] == "UPDATE":
            state[edit["load_id"]] = state[edit["load_id"]] | {
                "value": edit["new_value"]
            }
    return list(state.values())


def gold_overview(loads):
    for table, prefix in (("observations", "obs"), ("procedures", "proc")):
        for row in gold(loads, prefix).values():
            row = {
                name.replace(f"{prefix}_", "item_"): value
                for name, value in row.items()
            }
            columns = "item_id data_type item_code item_date item_status patient_street file_name"
            yield {"gold_table": table} | select_columns(
                row, (*DOCUMENT_KEY, *columns.split(), "file_modification_time")
            )


def gold_observations(loads, _):
    return [select_columns(row, list(row)[1:]) for row in gold(loads, "obs").values()]


def gold_procedures(loads, _):
    return [select_columns(row, list(row)[1:]) for row in gold(loads, "proc").values()]


def _any_shape_items(section):
    """Yield (element, kind, data types) per item; later ones take precedence in deduplication."""
    code = section.literal("code/@code")
    single_entry_types = [
        "DIRECT_PROCEDURE",
        *["SURGICAL_PROCEDURE"] * (code == "47519-4"),
    ]
    types_by_kind = {
        "result": [
            "VITAL_SIGNS",
            *["LAB_RESULTS"] * (code in reader.LAB_SECTION_CODES),
        ],
        "medication": ["MEDICATIONS"],
        "allergy": ["ALLERGIES"],
        "procedure": (
            single_entry_types
            if len(section.all("entry")) == 1
            else ["MULTI_ENTRY_PROCEDURE"]
        ),
    }
    for kind, data_types in types_by_kind.items():
        yield from (
            (item, kind, data_types)
            for item in section.all(f"entry/{ITEM_PATHS_BY_KIND[kind][0]}")
        )


def _any_shape_rows(load, prefix):
    occurrences = Counter()
    for _, root, section in iter_top_sections([load]):
        context = select_columns(load, "file_name file_modification_time")
        context |= {name: root.literal(path) for name, path in HEADER_PATHS.items()}
        zip_code = context["patient_zip"] or ""
        zip_code = zip_code.upper() if prefix == "proc" else zip_code
        context["patient_zip"] = (
            None if "nullflavor" in zip_code[1:].lower() else zip_code or None
        )
        context |= make_row(
            "section_title section_code section_display_name",
            *map(section.literal, ("title", "code/@code", "code/@displayName")),
        )
        for item, kind, data_types in _any_shape_items(section):
            columns = reader.get_item_columns(kind, item.literal)
            if not columns.get(f"{prefix}_code"):
                continue
            composite_id = item.literal("id/@root"), item.literal("id/@extension")
            occurrences[composite_id] += 1
            columns |= {f"{prefix}_id_extension": composite_id[1]}
            for data_type in data_types:
                row = context | {"data_type": data_type} | columns
                time_columns = ("patient_dob", "document_date", f"{prefix}_date")
                row |= {
                    name: _parse_any_precision_time(row[name] or "")[0]
                    for name in time_columns
                }
                yield row | {"id_occurrence": occurrences[composite_id]}


def _any_shape_gold(loads, prefix):
    key = (
        *DOCUMENT_KEY,
        *PATIENT_KEY,
        f"{prefix}_id",
        f"{prefix}_id_extension",
        "id_occurrence",
    )
    rows = (
        row
        for load in sort_oldest_first(loads)
        for row in _any_shape_rows(load, prefix)
    )
    return {tuple(select_columns(row, key).values()): row for row in rows}.values()


def gold_observations_any_shape(loads, _):
    return _any_shape_gold(loads, "obs")


def gold_procedures_any_shape(loads, _):
    return _any_shape_gold(loads, "proc")


def _silver(load):
    root = parse(load["value"])
    return {
        "silver_state": (
            "parsed" if root else "corrupt" if is_corrupt(load) else "missing"
        ),
        "parsed_xml": root and json.dumps(root.tree(), sort_keys=True),
        "_corrupt_record": None if root else load["value"],
    }


def silver_document_parse(loads, _):
    for load in loads:
        root = parse(load["value"])
        yield (
            select_columns(
                load, [name for name in load if name not in ("value", "load_datetime")]
            )
            | {"bz_load_datetime": load["load_datetime"]}
            | select_columns(_silver(load), "parsed_xml _corrupt_record")
            | {"title": root and root.plain("title")}
        )


def _diff_snapshots(old, new):
    for key, row in old.items():
        if new.get(key) != row:
            yield {"change_type": "update_preimage" if key in new else "delete"} | row
    for key, row in new.items():
        if old.get(key) != row:
            yield {"change_type": "update_postimage" if key in old else "insert"} | row


def silver_change_feed(loads, edits):
    old, new = (
        {
            load["load_id"]: select_columns(load, "load_id file_path") | _silver(load)
            for load in snapshot
        }
        for snapshot in (loads, apply_edits(loads, edits))
    )
    return _diff_snapshots(old, new)


def lake_catalog(loads, _):
    tables = [
        ("bronze", "bronze", 9, len(loads)),
        ("silver", "silver", 11, len(loads)),
        ("observations", "gold", 25, len(gold(loads, "obs"))),
        ("procedures", "gold", 27, len(gold(loads, "proc"))),
    ]
    return [
        make_row("table_name quality column_count row_count", *row) for row in tables
    ]


def gold_full_refresh(loads, edits):
    return gold_overview(apply_edits(loads, edits))


def silver_skip_change_commits(loads, edits):
    bronze_rows = []
    for before_cutoff in (True, False):
        bronze_rows += [
            load
            for load in loads
            if (load["load_datetime"] < NEW_YEAR) == before_cutoff
        ]
        bronze_rows = apply_edits(
            bronze_rows,
            [e for e in edits if (e["edited_at"] < NEW_YEAR) == before_cutoff],
        )
    final_values = {load["load_id"]: load["value"] for load in bronze_rows}
    for load in loads:
        root = parse(load["value"])
        load_id = load["load_id"]
        unchanged = final_values.get(load_id) == load["value"]
        yield {
            "load_id": load_id,
            "silver_state": _silver(load)["silver_state"],
            "patient_street": root and root.plain(HEADER_PATHS["patient_street"]),
            "bronze_state": (
                ("same" if unchanged else "changed")
                if load_id in final_values
                else "deleted"
            ),
        }


def full_refresh_change_feed(loads, edits):
    columns = """obs_id load_id patient_street data_type obs_code obs_date obs_value obs_unit
        obs_status"""
    old, new = (
        {
            key: select_columns(row, (*DOCUMENT_KEY, *columns.split()))
            for key, row in gold(snapshot, "obs").items()
        }
        for snapshot in (loads, apply_edits(loads, edits))
    )
    return _diff_snapshots(old, new)


def file_version_diff(loads, _):
    versions_by_path = defaultdict(dict)
    for load, _ in parsed(sort_oldest_first(loads)):
        versions_by_path[load["file_path"]][load["file_modification_time"]] = load
    for path, loads_by_time in versions_by_path.items():
        versions = list(loads_by_time.values())
        for previous, current in zip(versions, versions[1:]):
            old, new = (
                {
                    r["obs_id"]: (r["obs_value"], r["obs_status"])
                    for r in get_flat_rows(load, "obs")
                }
                for load in (previous, current)
            )
            for obs_id in (old.keys() | new.keys()) - {None}:
                if old.get(obs_id) == new.get(obs_id):
                    continue
                kind = (
                    "added"
                    if obs_id not in old
                    else "removed" if obs_id not in new else "changed"
                )
                values, statuses = zip(
                    old.get(obs_id, (None, None)), new.get(obs_id, (None, None))
                )
                yield make_row(
                    "file_path load_id previous_load_id obs_id change_kind",
                    *(path, current["load_id"], previous["load_id"], obs_id, kind),
                ) | make_row(
                    "old_value new_value old_status new_status", *values, *statuses
                )


def corrupt_file_quarantine(loads, _):
    latest_by_path = {
        load["file_path"]: load for load, _ in parsed(sort_oldest_first(loads))
    }
    for load in filter(is_corrupt, loads):
        stripped = load["value"].removeprefix("﻿").lstrip(WHITESPACE)
        latest_load = latest_by_path.get(load["file_path"], load)
        is_newer = (
            latest_load["file_modification_time"] > load["file_modification_time"]
        )
        yield select_columns(load, "load_id file_path file_modification_time") | {
            "reason": (
                "blank"
                if not stripped
                else "malformed" if stripped[0] == "<" else "not_xml"
            ),
            "raw_text": load["value"],
            "replaced_by": latest_load["load_id"] if is_newer else None,
        }


def quarantine_repair_replay(loads, _):
    for load in filter(is_corrupt, loads):
        text = "".join(c for c in load["value"] if c >= " " or c in WHITESPACE).replace(
            "&nbsp;", " "
        )
        text = re.sub(r"&(?!(lt|gt|amp|quot|apos|#\d+|#x[\da-fA-F]+);)", "&amp;", text)
        root = parse(text)
        repaired_load = load | {"value": text}
        yield {
            "load_id": load["load_id"],
            "repaired_text": text,
            "recovered": root is not None,
            "patient_last_name": root and root.plain(HEADER_PATHS["patient_last_name"]),
            "observation_rows": len(get_flat_rows(repaired_load, "obs")),
            "procedure_rows": len(get_flat_rows(repaired_load, "proc")),
        }


def document_headers(loads, _):
    for load, root in parsed(loads):
        row = select_columns(load, "load_id file_name file_modification_time") | header(
            root
        )
        yield row | {"procedure_zip": row["patient_zip"] and row["patient_zip"].upper()}


def document_sections(loads, _):
    for load, root in parsed(loads):
        for section_no, component in enumerate(
            reader.nodes_if_multiple(root.reach(BODY_PATH)), 1
        ):
            if component.all("section"):
                yield (
                    {"load_id": load["load_id"], "section_no": section_no}
                    | select_columns(header(root), "title author_org")
                    | reader.section_columns(component)
                    | {"entries": len(component.reach("section/entry"))}
                )


def observation_rows(loads, _):
    return [row for load in loads for row in get_flat_rows(load, "obs")]


def procedure_rows(loads, _):
    return [row for load in loads for row in get_flat_rows(load, "proc")]


def observations_any_shape(loads, _):
    for section_key, root, section in iter_top_sections(loads):
        code = section.literal("code/@code")
        result_type = (
            "LAB_RESULTS" if code in reader.LAB_SECTION_CODES else "VITAL_SIGNS"
        )
        type_by_kind = {
            "result": result_type,
            "medication": "MEDICATIONS",
            "allergy": "ALLERGIES",
        }
        context = {
            "author_org": root.literal(HEADER_PATHS["author_org"]),
            "section_code": code,
        }
        for entry_no, entry in enumerate(section.all("entry"), 1):
            for kind, data_type in type_by_kind.items():
                for item_no, item in enumerate(
                    entry.all(ITEM_PATHS_BY_KIND[kind][0]), 1
                ):
                    columns = reader.get_item_columns(kind, item.literal)
                    if columns["obs_code"]:
                        yield (
                            section_key
                            | make_row(
                                "entry_no item_no data_type",
                                entry_no,
                                item_no,
                                data_type,
                            )
                            | context
                            | {
                                name.replace("date", "time"): v
                                for name, v in columns.items()
                            }
                            | {"obs_id_extension": item.literal("id/@extension")}
                        )


def procedures_any_shape(loads, _):
    for section_key, root, section in iter_top_sections(loads):
        for procedure_no, item in enumerate(section.all("entry/procedure"), 1):
            get_value = item.literal
            yield section_key | {
                "procedure_no": procedure_no,
                "author_org": root.literal(HEADER_PATHS["author_org"]),
                "section_code": section.literal("code/@code"),
                "surgical": section.literal("code/@code") == "47519-4",
                "proc_code": get_value("code/@code"),
                "proc_name": get_value("code/@displayName")
                or get_value("code/originalText"),
                "proc_code_system": get_value("code/@codeSystem"),
                "proc_time": get_value("effectiveTime/@value")
                or get_value("effectiveTime/low/@value"),
                "proc_status": get_value("statusCode/@code"),
                "proc_id": get_value("id/@root"),
                "proc_id_extension": get_value("id/@extension"),
                "proc_mood": get_value("@moodCode"),
                "proc_template_id": get_value("templateId/@root"),
            }


def _parse_any_precision_time(text):
    match = re.fullmatch(
        r"(\d{4})((?:\d\d){0,5})(?:\.(\d{1,6}))?(?:([+-])(\d\d)([0-5]\d))?", text
    )
    if (
        not match
        or (match[3] and len(match[2]) < 10)
        or not 1000 <= int(match[1]) <= 9998
    ):
        return None, "invalid", None
    parts = [int(pair) for pair in re.findall("..", match[2])]
    offset = timedelta(hours=int(match[5] or 0), minutes=int(match[6] or 0))
    if offset > timedelta(hours=18):
        return None, "invalid", None
    fields = [
        *parts,
        *[1, 1, 0, 0, 0][len(parts) :],
        int((match[3] or "").ljust(6, "0")),
    ]
    try:
        timestamp = datetime(
            int(match[1]), *fields, timezone(-offset if match[4] == "-" else offset)
        )
    except ValueError:
        return None, "invalid", None
    precisions = "year month day hour minute second fraction".split()
    return (
        timestamp.astimezone(UTC),
        precisions[len(parts) + bool(match[3])],
        bool(match[4]),
    )


def document_times_any_precision(loads, _):
    for load, root in parsed(loads):
        for name in ("document_date", "patient_dob"):
            text = root.literal(HEADER_PATHS[name])
            parsed_time = (
                _parse_any_precision_time(text) if text else (None, "missing", None)
            )
            columns = "load_id field raw_text parsed_at time_precision has_zone"
            yield make_row(columns, load["load_id"], name, text, *parsed_time)


def procedure_narratives(loads, _):
    for section_key, _, section in iter_top_sections(loads):
        narrative_nodes = [
            node for text in section.all("text") for _, node, _ in text.below()
        ]
        for procedure_no, item in enumerate(section.all("entry/procedure"), 1):
            ref = item.literal("text/reference/@value") or item.literal(
                "text/@reference"
            )
            targets = [
                n
                for n in narrative_nodes
                if ref and n.attributes.get("ID") == ref.removeprefix("#")
            ]
            words = (
                re.findall(f"[^{WHITESPACE}]+", targets[0].all_text())
                if len(targets) == 1
                else []
            )
            narrative = " ".join(words) or None
            yield section_key | make_row(
                "procedure_no text_ref narrative", procedure_no, ref, narrative
            )


def scanned_body_extract(loads, _):
    for load, root in parsed(loads):
        for scan in root.all("component/nonXMLBody/text")[:1]:
            text = re.sub(f"[{WHITESPACE}]", "", scan.text)
            is_base64 = len(text) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]+=?=?", text)
            is_decodable = (
                bool(is_base64) and scan.attributes.get("representation") == "B64"
            )
            content = base64.b64decode(text) if is_decodable else None
            yield {
                "load_id": load["load_id"],
                "media_type": scan.attributes.get("mediaType"),
                "decoded": is_decodable,
                "byte_count": content and len(content),
                "sha256": content and hashlib.sha256(content).hexdigest(),
            }


def _extraction_outcomes(root):
    extracted = {
        item
        for _, item, kind, _ in reader.get_flat_items(root)
        if item.plain(f"{ITEM_PATHS_BY_KIND[kind][1]}/@code") is not None
    }
    parents = {node: parent for _, node, parent in root.below()}
    for section in root.all(f"{BODY_PATH}/section"):
        for kind, (path, code_path) in ITEM_PATHS_BY_KIND.items():
            for item in section.all(f"entry/{path}"):
                if not item.literal(f"{code_path}/@code"):
                    continue
                if len(root.all(BODY_PATH)) == 1:
                    yield kind, "lost_single_section"
                elif kind != "procedure" and len(section.all("entry")) > 1:
                    yield kind, "lost_several_entries"
                elif (
                    kind == "result"
                    and len(parents[parents[item]].all("component")) == 1
                ):
                    yield kind, "lost_single_component"
                else:
                    yield kind, "extracted" if item in extracted else "lost_other"


def extraction_loss_report(loads, _):
    counts = defaultdict(Counter)
    for load, root in parsed(loads):
        for kind, outcome in _extraction_outcomes(root):
            counts[sender(load), kind].update(["items", outcome])
    columns = """items lost_single_section lost_several_entries lost_single_component lost_other
        extracted"""
    return [
        make_row("sender item_kind", *key) | select_columns(count, columns)
        for key, count in counts.items()
    ]


def layer_reconciliation(loads, _):
    gold_counts = {
        p: Counter(row["load_id"] for row in gold(loads, p).values())
        for p in ("obs", "proc")
    }
    totals = defaultdict(Counter)
    for load in loads:
        obs_count, proc_count = (len(get_flat_rows(load, p)) for p in ("obs", "proc"))
        is_parsed = parse(load["value"]) is not None
        totals[sender(load)].update(
            loads=1,
            null_loads=int(load["value"] is None),
            corrupt_loads=int(is_corrupt(load)),
            parsed_loads=int(is_parsed),
            empty_documents=int(is_parsed and not obs_count + proc_count),
            observation_rows=obs_count,
            procedure_rows=proc_count,
            gold_observations=gold_counts["obs"][load["load_id"]],
            gold_procedures=gold_counts["proc"][load["load_id"]],
        )
    return [{"sender": sender_name, **counts} for sender_name, counts in totals.items()]


def document_validation(loads, _):
    for load, root in parsed(loads):
        row = header(root)
        birth_date = row["patient_dob"]
        document_date = row["document_date"]
        violations = {
            f"no_{name}": row[name] is None for name in (*DOCUMENT_KEY, "patient_dob")
        } | {
            "no_patient_name": None
            in (row["patient_first_name"], row["patient_last_name"]),
            "born_after_document": birth_date
            and document_date
            and birth_date > document_date,
            "no_sections": len(root.all(BODY_PATH)) == 0,
            "single_section": len(root.all(BODY_PATH)) == 1,
        }
        for rule in filter(violations.get, violations):
            values = (load["load_id"], rule, load["file_path"], row["author_org"])
            yield make_row("load_id broken_rule file_path author_org", *values)


def _classify_shape(root, path):
    segments = path.split("/")
    if any(len(root.all("/".join(segments[:n]))) > 1 for n in range(len(segments))):
        return "unreachable"
    nodes = root.all(path)
    if len(nodes) != 1:
        return "array" if nodes else "absent"
    if "nullFlavor" in nodes[0].attributes:
        return "null_flavor"
    if nodes[0].attributes or nodes[0].children:
        return "object"
    return "scalar" if nodes[0].text else "empty"


def element_shape_profile(loads, _):
    paths = [
        "title",
        "effectiveTime",
        "author",
        f"{reader.PATIENT_ROLE_PATH}/addr",
        BODY_PATH,
    ]
    paths += [
        HEADER_PATHS[name]
        for name in ("patient_street", "patient_zip", "patient_first_name")
    ]
    counts = Counter(
        (sender(load), path.split("/")[-1], _classify_shape(root, path))
        for load, root in parsed(loads)
        for path in paths
    )
    return [
        make_row("sender element_name shape documents", *key, n)
        for key, n in counts.items()
    ]


def xml_path_census(loads, _):
    occurrences_by_path = defaultdict(list)
    for load, root in parsed(loads):
        for path, node, parent in root.below():
            occurrences_by_path[path].append((load["load_id"], parent))
            for name in node.attributes:
                if name.split(":")[0] != "xmlns":
                    occurrences_by_path[f"{path}/@{name}"].append(
                        (load["load_id"], node)
                    )
    for path, occurrences in occurrences_by_path.items():
        counts = (
            len(occurrences),
            len(dict(occurrences)),
            max(Counter(occurrences).values()),
        )
        yield make_row("xml_path occurrences documents max_siblings", path, *counts)


def sender_schema_drift(loads, _):
    load_counts = Counter()
    path_load_times = defaultdict(list)
    for load, root in parsed(loads):
        period = (sender(load), load["load_datetime"] < NEW_YEAR)
        load_counts[period] += 1
        for path in {path for path, _, _ in root.below()}:
            path_load_times[*period, path].append(load["load_datetime"])
    for (sender_name, before_cutoff, path), times in path_load_times.items():
        if (
            load_counts[sender_name, not before_cutoff]
            and (sender_name, not before_cutoff, path) not in path_load_times
        ):
            yield make_row(
                "sender xml_path drift period_loads loads_with first_seen last_seen",
                *(
                    sender_name,
                    path,
                    "vanished" if before_cutoff else "appeared",
                    load_counts[sender_name, before_cutoff],
                ),
                *(len(times), min(times), max(times)),
            )


def section_coverage(loads, _):
    latest_by_path = {
        load["file_path"]: root for load, root in parsed(sort_oldest_first(loads))
    }
    org_file_counts = Counter(
        root.literal(HEADER_PATHS["author_org"]) for root in latest_by_path.values()
    )
    sections_by_key = defaultdict(list)
    for path, root in latest_by_path.items():
        for section in root.all(f"{BODY_PATH}/section"):
            key = (
                root.literal(HEADER_PATHS["author_org"]),
                section.literal("code/@code"),
            )
            sections_by_key[key].append((path, len(section.all("entry"))))
    for (author_org, code), sections in sections_by_key.items():
        entry_counts = [count for _, count in sections]
        file_count = len(dict(sections))
        yield make_row(
            "author_org section_code sections empty_sections entries files file_share",
            *(
                author_org,
                code,
                len(entry_counts),
                entry_counts.count(0),
                sum(entry_counts),
            ),
            *(file_count, file_count / org_file_counts[author_org]),
        )


def coded_element_index(loads, _):
    flags_by_key = defaultdict(list)
    for load, root in parsed(loads):
        for path, node, _ in root.below():
            key = (node.literal("@codeSystem"), node.literal("@code"), load["load_id"])
            if None not in key:
                flags_by_key[key].append(path.startswith("component/structuredBody/"))
    for key, in_body_flags in flags_by_key.items():
        yield make_row(
            "code_system code load_id mentions in_body",
            *key,
            len(in_body_flags),
            any(in_body_flags),
        )


def nested_section_tree(loads, _):
    def flatten_section(load_id, section, path, code):
        code = section.literal("code/@code") or code
        descendants = [
            row
            for child_no, child in enumerate(section.all("component/section"), 1)
            for row in flatten_section(load_id, child, f"{path}.{child_no}", code)
        ]
        values = (
            load_id,
            path,
            path.count(".") + 1,
            section.literal("title"),
            code,
            len(descendants),
        )
        columns = "load_id section_path depth section_title effective_code descendants"
        return [make_row(columns, *values), *descendants]

    for section_key, _, section in iter_top_sections(loads):
        yield from flatten_section(
            section_key["load_id"], section, str(section_key["section_no"]), None
        )


def document_replacement_chains(loads, _):
    latest_by_id = {
        root.plain("id/@root"): (load, root)
        for load, root in parsed(sort_oldest_first(loads))
    }
    latest_by_id.pop(None, None)
    parents = {}
    for document_id, (_, root) in latest_by_id.items():
        parent_id = root.plain("relatedDocument/parentDocument/id/@root")
        if (
            root.plain("relatedDocument/@typeCode") == "RPLC"
            and parent_id in latest_by_id
        ):
            parents[document_id] = parent_id
    for document_id, (load, _) in latest_by_id.items():
        chain = [document_id]
        while chain[-1] in parents and len(chain) <= len(latest_by_id):
            chain.append(parents[chain[-1]])
        original_and_depth = (
            (None, None) if chain[-1] in parents else (chain[-1], len(chain) - 1)
        )
        superseded = any(
            parent_id == document_id != child_id
            for child_id, parent_id in parents.items()
        )
        yield make_row(
            "document_id load_id parent_id original_id depth superseded",
            *(
                document_id,
                load["load_id"],
                parents.get(document_id),
                *original_and_depth,
                superseded,
            ),
        )


def stream_ingest_monitor(loads, _):
    loads_by_sender_day = defaultdict(list)
    for load in loads:
        loads_by_sender_day[
            sender(load), load["load_datetime"].astimezone(UTC).date()
        ].append(load)
    for key, group in loads_by_sender_day.items():
        lags = [
            load["load_datetime"] - load["file_modification_time"] for load in group
        ]
        lag_seconds = [lag // timedelta(seconds=1) for lag in lags]
        yield make_row("sender load_day", *key) | {
            "loads": len(group),
            "total_bytes": sum(load["file_size"] for load in group),
            "corrupt_loads": sum(map(is_corrupt, group)),
            "late_loads": sum(lag > 86400 for lag in lag_seconds),
            "max_lag_seconds": max(lag_seconds),
        }
