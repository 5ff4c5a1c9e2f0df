"""Infer a single typed, nested schema for all documents so they can be stored in columnar form.

An element becomes an array if it repeats in any document, so all documents share one structure.
A value is numeric only if every occurrence converts losslessly, so codes and postal codes with
leading zeros remain strings. Every path becomes a field, with no limit on the number of fields.
"""

import re
from collections import defaultdict
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_or, bool_or, col, from_xml
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from chartlake.documents.parse import flag_corrupt_documents, visit_documents
from chartlake.functions.values import evaluate_once
from chartlake.functions.xml_struct import TEXT_FIELD, XML_WHITESPACE, to_field_name
from chartlake.functions.xml_variant import variant_tree, strip_comments_and_pis
from chartlake.functions.xml_walk import get_attribute_names, descendants
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.table import overwrite_table

# Spark's XML parser, which populates the table, treats more deeply nested documents as corrupt.
MAX_PARSER_DEPTH = 1000

# Candidate types, narrowest first, each with a pattern for the strings it represents losslessly.
_VALUE_TYPE_PATTERNS = {
    BooleanType(): re.compile("true|false"),
    LongType(): re.compile("0|-?[1-9][0-9]{0,17}"),
    DoubleType(): re.compile(r"(?=.{1,15}\Z)-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"),
}
_ROOT_PATH = ""
_TEXT_NODE = "text()"


def infer_schema(bronze: DataFrame) -> DataType:
    """Infer the narrowest schema compatible with every parsable load."""
    paths = visit_documents(
        bronze, _profile_paths, "path string, repeats boolean, misfits int"
    )
    fields = paths.groupBy("path").agg(
        bool_or("repeats").alias("repeats"), bit_or("misfits").alias("misfits")
    )
    children = defaultdict(dict)
    for field in sorted(fields.collect()):
        parent, _, step = field["path"].rpartition("/")
        children[parent][step] = field

    def build_struct_type(path: str) -> StructType:
        struct_fields = []
        for step, field in children[path].items():
            dtype = (
                _infer_value_type(field)
                if step == _TEXT_NODE or step[0] == "@"
                else infer_element_type(field)
            )
            name = TEXT_FIELD if step == _TEXT_NODE else to_field_name(step)
            struct_fields.append(
                StructField(name, ArrayType(dtype) if field["repeats"] else dtype)
            )
        return StructType(struct_fields)

    def infer_element_type(field: Row) -> DataType:
        subfields = children[field["path"]]
        if not subfields:
            return StringType()
        return (
            _infer_value_type(subfields[_TEXT_NODE])
            if subfields.keys() == {_TEXT_NODE}
            else build_struct_type(field["path"])
        )

    return build_struct_type(_ROOT_PATH) if children[_ROOT_PATH] else VariantType()


def _profile_paths(root: Element) -> list[tuple]:
    """Return each path in a document, whether it repeats, and a bitmask of incompatible types."""
    values_by_path = defaultdict(set)
    repeated_paths = set()

    def collect_values(prefix: str, element: Element) -> None:
        for name in get_attribute_names(element):
            values_by_path[f"{prefix}@{name}"].add(element.get(name))
        text_nodes = [element.text, *(child.tail for child in element)]
        if text_nodes := [
            text for text in text_nodes if text and text.strip(XML_WHITESPACE)
        ]:
            values_by_path[prefix + _TEXT_NODE].update(text_nodes)
        if len(text_nodes) > 1:
            repeated_paths.add(prefix + _TEXT_NODE)

    collect_values(_ROOT_PATH, root)
    for path, element, position in descendants(root):
        if path not in values_by_path and path.count("/") + 2 > MAX_PARSER_DEPTH:
            return []
        values_by_path.setdefault(path, set())
        collect_values(f"{path}/", element)
        if position > 1:
            repeated_paths.add(path)
    return [
        (path, path in repeated_paths, _type_mismatch_mask(values))
        for path, values in values_by_path.items()
    ]


def _type_mismatch_mask(values: set[str]) -> int:
    trimmed = [value.strip(XML_WHITESPACE) for value in values]
    patterns = enumerate(_VALUE_TYPE_PATTERNS.values())
    return sum(
        1 << bit
        for bit, pattern in patterns
        if not all(map(pattern.fullmatch, trimmed))
    )


def _infer_value_type(field: Row) -> DataType:
    compatible_types = (
        dtype
        for bit, dtype in enumerate(_VALUE_TYPE_PATTERNS)
        if not field["misfits"] >> bit & 1
    )
    return next(compatible_types, StringType())


def typed_documents(bronze: DataFrame, schema: DataType) -> DataFrame:
    """Parse each parsable load with ``schema``, returning ``load_id`` and ``document`` columns."""
    text = col("value")
    is_variant = schema == VariantType()
    stripped_xml = strip_comments_and_pis(text, checked=True)
    document = variant_tree(text) if is_variant else from_xml(stripped_xml, schema)
    parsable = flag_corrupt_documents(bronze.filter(text.isNotNull())).filter(
        ~col("corrupt")
    )
    return parsable.select("load_id", evaluate_once(document).alias("document"))


def document_schema_inference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all parsable documents to a single table with an inferred nested schema."""
    bronze = read_documents(spark, data_dir)
    documents = typed_documents(bronze, infer_schema(bronze))
    path = output or new_scratch_path(spark, "typed_documents")
    return overwrite_table(
        documents, path, "Documents in one inferred schema", quality="silver"
    )
