"""Tests comparing a document's pruned outline tree with its full parse tree."""

from itertools import product

from pyspark.sql.functions import format_string, to_json

from chartlake.documents.parse import parse_documents
from chartlake.plans.structure.shapes import (
    PROFILED_PATHS,
    outline_tree,
    profile_element_shapes,
)
from tests.support import cda
from tests.support.compare import apply_column_function, collect_row_counts

ELEMENT_TEMPLATES = [
    "",
    "text",
    "<{0}/>",
    "<{0}> </{0}>",
    "<{0}><!-- c --></{0}>",
    "<{0}>01</{0}>",
    "<{0}>{1}</{0}>",
    "<{0}>a{1}b</{0}>",
    "<{0}><{0}>{1}</{0}></{0}>",
    "<{0}/><{0}/>",
    "<{0}>{1}</{0}><other/><{0}/>",
    '<{0} nullFlavor="UNK"/>',
    '<{0} nullFlavor=""/>',
    '<{0} use="H">{1}</{0}>',
    '<{0} xmlns="urn:x">{1}</{0}>',
    "<x:{0}>{1}</x:{0}>",
]


def build_nested_xml(tags, content):
    for tag in reversed(tags):
        content = f"<{tag}>{content}</{tag}>"
    return content


def test_outline_and_full_tree_produce_same_shape_profile(spark):
    # Synthetic test data; the initial documents are intentionally malformed.
    documents = [None, "", "<r><title>cut short", "<r><title/><other>R & D</other></r>"]
    for path, template in product(PROFILED_PATHS, ELEMENT_TEMPLATES):
        tags = path.split("/")
        for depth, tag in enumerate(tags):
            element = template.format(tag, build_nested_xml(tags[depth + 1 :], "x"))
            documents.append(build_nested_xml(["r", *tags[:depth]], element))
    unique_sender_path = format_string("/landing/%d/a.xml", "load_id")
    bronze_df = cda.bronze(spark, *documents).withColumn(
        "file_path", unique_sender_path
    )
    expected = collect_row_counts(profile_element_shapes(parse_documents(bronze_df)))
    assert (
        collect_row_counts(
            profile_element_shapes(parse_documents(bronze_df, outline_tree))
        )
        == expected
    )


def test_outline_prunes_unprofiled_elements(spark):
    body = build_nested_xml(
        ["component", "structuredBody"],
        build_nested_xml(["component", "section"], "x") * 2,
    )
    xml = f"<r><id>1</id><title>T</title>{body}</r>"
    expected = '{"component":{"structuredBody":{"component":[{},{}]}},"title":"T"}'
    assert apply_column_function(
        spark, lambda col: to_json(outline_tree(col)), [xml]
    ) == {xml: expected}
