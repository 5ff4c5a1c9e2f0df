"""Reference CDA parser in plain Python that shares no code with the library under test."""

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache, cached_property
from itertools import groupby
from xml.parsers import expat

WHITESPACE = " \t\r\n"
PATIENT_ROLE_PATH = "recordTarget/patientRole"
BODY_PATH = "component/structuredBody/component"
LAB_SECTION_CODES = {"30954-2", "11502-2", "33747-0"}
HEADER_PATHS = {
    "title": "title",
    "patient_first_name": f"{PATIENT_ROLE_PATH}/patient/name/given",
    "patient_last_name": f"{PATIENT_ROLE_PATH}/patient/name/family",
    "patient_gender": f"{PATIENT_ROLE_PATH}/patient/administrativeGenderCode/@code",
    "patient_dob": f"{PATIENT_ROLE_PATH}/patient/birthTime/@value",
    "patient_street": f"{PATIENT_ROLE_PATH}/addr/streetAddressLine",
    "patient_city": f"{PATIENT_ROLE_PATH}/addr/city",
    "patient_state": f"{PATIENT_ROLE_PATH}/addr/state",
    "patient_zip": f"{PATIENT_ROLE_PATH}/addr/postalCode",
    "document_date": "effectiveTime/@value",
    "author_org": "author/assignedAuthor/representedOrganization/name",
}
# Item kind -> (item path relative to an entry, code element path relative to the item).
ITEM_PATHS_BY_KIND = {
    "result": ("organizer/component/observation", "code"),
    "medication": (
        "substanceAdministration",
        "consumable/manufacturedProduct/manufacturedMaterial/code",
    ),
    "allergy": (
        "act",
        "entryRelationship/observation/participant/participantRole/playingEntity/code",
    ),
    "procedure": ("procedure", "code"),
}


@dataclass(eq=False)
class Node:
    name: str
    attributes: dict
    content: list = field(default_factory=list)

    @cached_property
    def children(self):
        return [part for part in self.content if isinstance(part, Node)]

    @property
    def text(self):
        return "".join(part for part in self.content if isinstance(part, str)).strip(
            WHITESPACE
        )

    def all_text(self):
        return "".join(p if isinstance(p, str) else p.all_text() for p in self.content)

    def all(self, path):
        nodes = [self]
        for segment in filter(None, path.split("/")):
            nodes = [
                child
                for node in nodes
                for child in node.children
                if child.name == segment
            ]
        return nodes

    def below(self, prefix=""):
        """Yield (path, node, parent) for every descendant."""
        for child in self.children:
            yield prefix + child.name, child, self
            yield from child.below(f"{prefix}{child.name}/")

    def reach(self, path):
        """Return the elements at a path, or an empty list if an intermediate element repeats."""
        nodes = [self]
        for segment in filter(None, path.split("/")):
            nodes = nodes[0].all(segment) if len(nodes) == 1 else []
        return nodes

    def literal(self, path):
        element_path, _, attribute = path.partition("@")
        node = self
        for segment in filter(None, element_path.split("/")):
            if not node.all(segment):
                return None
            node = node.all(segment)[0]
        return (
            node.attributes.get(attribute, "").strip(WHITESPACE)
            if attribute
            else node.text
        ) or None

    def plain(self, path):
        element_path, _, attribute = path.partition("@")
        nodes = self.reach(element_path)
        if attribute:
            has_attribute = len(nodes) == 1 and attribute in nodes[0].attributes
            value = (
                infer_value(nodes[0].attributes[attribute]) if has_attribute else None
            )
        else:
            value = _to_tree_or_list(nodes) if nodes else None
        if value is None or isinstance(value, str):
            return value
        return json.dumps(
            value, separators=(",", ":"), sort_keys=True, ensure_ascii=False
        )

    def tree(self):
        fields = {
            f"_{name}": infer_value(value) for name, value in self.attributes.items()
        }
        fields |= {
            name: _to_tree_or_list(self.all(name))
            for name in {c.name for c in self.children}
        }
        groups = groupby(self.content, lambda part: isinstance(part, str))
        texts = ["".join(parts) for is_text, parts in groups if is_text]
        values = [infer_value(text) for text in texts if text.strip(WHITESPACE)]
        if not values:
            return fields or None
        value = values[0] if len(values) == 1 else values
        return fields | {"_VALUE": value} if fields else value


def _to_tree_or_list(nodes):
    return nodes[0].tree() if len(nodes) == 1 else [node.tree() for node in nodes]


def infer_value(text):
    text = text.strip(WHITESPACE)
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d)?", text):
        number = Decimal(text)
        return int(number) if number == int(number) else float(number)
    return text


@cache
def parse(text):
    """Parse XML and return the root element, or None if the text is missing or corrupt."""
    stack = [Node("", {})]

    def start_element(name, attributes):
        stack[-1].content.append(Node(name, attributes))
        stack.append(stack[-1].content[-1])

    def end_element(_):
        root = stack.pop()
        if len(stack) == 1:
            raise StopIteration(root)

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    parser.CharacterDataHandler = lambda data: stack[-1].content.append(data)
    try:
        parser.Parse(text or "", True)
    except StopIteration as stop:
        return stop.value
    except expat.ExpatError:
        return None


def parse_timestamp(text):
    if not re.fullmatch(r"[0-9]{14}", text or ""):
        return None
    try:
        return datetime(
            int(text[:4]), *map(int, re.findall("..", text[4:])), tzinfo=UTC
        )
    except ValueError:
        return None


def sender(load):
    segments = load["file_path"].split("/")
    return segments[2] if len(segments) > 3 else None


def header(root):
    row = {name: root.plain(path) for name, path in HEADER_PATHS.items()}
    row |= {
        name: parse_timestamp(row[name]) for name in ("patient_dob", "document_date")
    }
    if "nullflavor" in (row["patient_zip"] or "")[1:].lower():
        row["patient_zip"] = None
    return row


def section_columns(component):
    return {
        "section_title": component.plain("section/title"),
        "section_code": component.plain("section/code/@code"),
        "section_display_name": component.plain("section/code/@displayName"),
    }


def get_item_columns(kind, get_value):
    """Extract an item's columns using its `plain` or `literal` method; timestamps stay strings."""
    code_path = ITEM_PATHS_BY_KIND[kind][1]
    if kind == "procedure":
        return {
            "proc_code": get_value("code/@code"),
            "proc_name": get_value("code/@displayName"),
            "proc_code_system": get_value("code/@codeSystem"),
            "proc_date": get_value("effectiveTime/@value"),
            "proc_status": get_value("statusCode/@code"),
            "proc_id": get_value("id/@root"),
            "proc_text_ref": get_value("text/@reference"),
            "proc_class": get_value("@classCode"),
            "proc_mood": get_value("@moodCode"),
            "proc_template_id": get_value("templateId/@root"),
        }
    value_path, unit = {
        "result": ("value/@value", get_value("value/@unit")),
        "medication": ("doseQuantity/@value", "dose"),
        "allergy": ("entryRelationship/observation/value/@displayName", "allergy"),
    }[kind]
    return {
        "obs_code": get_value(f"{code_path}/@code"),
        "obs_name": get_value(f"{code_path}/@displayName"),
        "obs_date": get_value(
            f"effectiveTime/{'' if kind == 'result' else 'low/'}@value"
        ),
        "obs_value": get_value(value_path),
        "obs_unit": unit,
        "obs_status": get_value("statusCode/@code"),
        "obs_id": get_value("id/@root"),
    }


def _nodes_if_single(nodes):
    return nodes if len(nodes) == 1 else []


def nodes_if_multiple(nodes):
    return nodes if len(nodes) > 1 else []


def get_flat_items(root):
    """Yield (component, item, kind, data_type) per flat row; deduplication keeps the last."""
    for component in nodes_if_multiple(root.reach(BODY_PATH)):
        code = component.plain("section/code/@code")
        for organizer_component in nodes_if_multiple(
            component.reach("section/entry/organizer/component")
        ):
            for item in _nodes_if_single(organizer_component.all("observation")):
                yield component, item, "result", "VITAL_SIGNS"
                if code in LAB_SECTION_CODES:
                    yield component, item, "result", "LAB_RESULTS"
        for item in _nodes_if_single(
            component.reach("section/entry/substanceAdministration")
        ):
            yield component, item, "medication", "MEDICATIONS"
        for item in _nodes_if_single(component.reach("section/entry/act")):
            yield component, item, "allergy", "ALLERGIES"
        for item in _nodes_if_single(component.reach("section/entry/procedure")):
            yield component, item, "procedure", "DIRECT_PROCEDURE"
            if code == "47519-4":
                yield component, item, "procedure", "SURGICAL_PROCEDURE"
        for entry in nodes_if_multiple(component.reach("section/entry")):
            for item in _nodes_if_single(entry.all("procedure")):
                yield component, item, "procedure", "MULTI_ENTRY_PROCEDURE"


def get_flat_rows(load, prefix):
    """Flatten a load into observation ("obs") or procedure ("proc") rows, lowest precedence first."""
    root = parse(load["value"])
    rows = []
    for component, item, kind, data_type in get_flat_items(root) if root else ():
        columns = get_item_columns(kind, item.plain)
        if columns.get(f"{prefix}_code") is None:
            continue
        row = {
            name: load[name]
            for name in ("load_id", "file_name", "file_modification_time")
        }
        row |= (
            header(root)
            | section_columns(component)
            | {"data_type": data_type}
            | columns
        )
        row[f"{prefix}_date"] = parse_timestamp(row[f"{prefix}_date"])
        if prefix == "proc" and row["patient_zip"]:
            row["patient_zip"] = row["patient_zip"].upper()
        rows.append(row)
    return rows
