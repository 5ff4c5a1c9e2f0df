"""CDA conformance checks. Documents are validated within their input partition, without a shuffle."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession

from chartlake.documents.parse import visit_documents
from chartlake.functions.xml_struct import XML_WHITESPACE
from chartlake.functions.xml_walk import read_literal
from chartlake.plans.quality import cda_rules
from chartlake.sources.datasets import read_documents

_MEMBER_PATTERN = re.compile(r"(@?)([#\w|]+)([?*+]?)(?:[:=](\S+))?")
# A (violation type, subject) pair.
Violation = tuple[str, str]


class TypeRule(NamedTuple):
    """The child elements and attributes allowed by a CDA type."""

    # The allowed names at each position in the child sequence, mapped to their cardinality.
    places: dict[str, str]
    # The position and type of each child, and the value pattern of each attribute.
    children: dict[str, tuple[int, str]]
    values: dict[str, re.Pattern]
    required_attributes: list[str]


def find_violations(
    bronze_df: DataFrame, templates: Mapping[str, str] = cda_rules.TEMPLATES
) -> DataFrame:
    """Return one row per violation in each parsable load, with its location, type and subject.

    A missing rule is also a violation: elements of unknown type and templates that are not in
    ``templates`` are reported. Only extensions, whose names have a namespace prefix, are skipped.
    """
    validate = partial(_validate_document, compile_rules(), dict(templates))
    violations_df = visit_documents(
        bronze_df, validate, "location string, violation string, subject string"
    )
    return violations_df.select("load_id", "location", "violation", "subject")


def compile_rules() -> dict[str, TypeRule]:
    """Compile every type definition in ``cda_rules`` into a ``TypeRule``, keyed by type name."""
    default_types = {
        name: type_name
        for type_name, names in cda_rules.DEFAULT_ELEMENT_TYPES.items()
        for name in names.split()
    }
    default_patterns = {
        name: v
        for names, v in cda_rules.DEFAULT_ATTRIBUTE_PATTERNS.items()
        for name in names.split()
    }

    def compile_rule(members: str) -> TypeRule:
        rule = TypeRule({}, {}, {}, [])
        for is_attribute, names, cardinality, override in _MEMBER_PATTERN.findall(
            members
        ):
            if is_attribute:
                rule.values[names] = re.compile(
                    override or default_patterns.get(names, "(?s).*")
                )
                rule.required_attributes.extend([] if cardinality else [names])
                continue
            rule.places[names] = cardinality
            for name in names.split("|"):
                rule.children[name] = list(rule.places).index(
                    names
                ), override or default_types.get(name, name)
        return rule

    classes = {
        names: f"{cda_rules.CLASS_BASE} {members}"
        for names, members in cda_rules.CLASSES.items()
    }
    definitions = (
        cda_rules.DATA_TYPES
        | cda_rules.NARRATIVE_TYPES
        | cda_rules.RESTRICTED_TYPES
        | classes
    )
    return {
        name: compile_rule(members)
        for names, members in definitions.items()
        for name in names.split()
    }


def _validate_document(
    rules: dict[str, TypeRule], templates: dict[str, str], root: Element
) -> Iterator[tuple]:
    document_node = Element(cda_rules.DOCUMENT_ROOT)
    document_node.append(root)
    stack = [("", cda_rules.DOCUMENT_ROOT, document_node)]
    while stack:
        location, type_name, element = stack.pop()
        if type_name not in rules:
            yield location, "unknown_type", type_name
            continue
        rule, tag_counts = rules[type_name], Counter()
        children = [child for child in element if ":" not in child.tag or child is root]
        violations = [
            *_validate_content(rule, element, children),
            *_validate_attributes(rule, element),
        ]
        for child in children:
            tag_counts[child.tag] += 1
            if child.tag == "templateId":
                violations += _validate_template(
                    element, child.get("root", ""), templates
                )
            if child.tag in rule.children:
                type_name = child.get("xsi:type", rule.children[child.tag][1])
                stack.append(
                    (
                        f"{location}/{child.tag}[{tag_counts[child.tag]}]",
                        type_name,
                        child,
                    )
                )
        yield from (
            (location or cda_rules.DOCUMENT_ROOT, *violation)
            for violation in dict.fromkeys(violations)
        )


def _validate_content(
    rule: TypeRule, element: Element, children: list[Element]
) -> Iterator[Violation]:
    known_tags = [child.tag for child in children if child.tag in rule.children]
    yield from (
        ("unexpected_element", c.tag) for c in children if c.tag not in rule.children
    )
    positions = [rule.children[name][0] for name in known_tags]
    for position, (names, cardinality) in enumerate(rule.places.items()):
        if cardinality in ("", "+") and position not in positions:
            yield "missing_element", names
        if cardinality in ("", "?") and positions.count(position) > 1:
            yield "repeated_element", names
    if positions != sorted(positions):
        yield "wrong_order", " ".join(dict.fromkeys(known_tags))
    if "#text" not in rule.children and read_literal(element, ""):
        yield "unexpected_text", element.tag


def _validate_attributes(rule: TypeRule, element: Element) -> Iterator[Violation]:
    for name, value in element.items():
        if name in rule.values:
            if not rule.values[name].fullmatch(value.strip(XML_WHITESPACE)):
                yield "invalid_value", f"{name}={value}"
        elif ":" not in name and name != "xmlns":
            yield "unexpected_attribute", name
    for name in rule.required_attributes:
        if name not in element.attrib:
            yield "missing_attribute", name


def _validate_template(
    element: Element, template_id: str, templates: dict[str, str]
) -> list[Violation]:
    if template_id not in templates:
        return [("unknown_template", template_id)]
    expected_tag, *constraints = templates[template_id].split()
    if element.tag != expected_tag:
        return [("misplaced_template", template_id)]
    return [
        ("unmet_template_rule", constraint)
        for constraint in constraints
        if not _satisfies_constraint(element, constraint)
    ]


def _satisfies_constraint(element: Element, constraint: str) -> bool:
    if not constraint or "nullFlavor" in element.attrib:
        return True
    if constraint.startswith("@"):
        name, _, pattern = constraint.partition("=")
        return bool(re.fullmatch(pattern or ".+", read_literal(element, name) or ""))
    child_tag, _, remaining_path = constraint.partition("/")
    return any(
        _satisfies_constraint(child, remaining_path)
        for child in element.iterfind(child_tag)
    )


def document_standard_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's violations of the CDA schema and of the templates it declares."""
    return find_violations(read_documents(spark, data_dir))
