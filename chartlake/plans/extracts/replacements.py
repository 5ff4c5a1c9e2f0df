"""Resolve document replacements. Gold retains both versions, as a new date produces new keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from chartlake.documents.parse import parse_documents
from chartlake.functions.xml_struct import plain, parse_plain_tree
from chartlake.model import LOAD_SEQUENCE
from chartlake.operators.graph import find_roots
from chartlake.operators.keyed import latest_per_key
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize

# Relationship type for a document that replaces its parent, rather than appending to it.
REPLACEMENT_TYPE_CODE = "RPLC"

_ID_PATH = "id/@root"
_RELATION_TYPE_PATH = "relatedDocument/@typeCode"
_PARENT_ID_PATH = "relatedDocument/parentDocument/id/@root"


def resolve_replacement_chains(bronze: DataFrame) -> DataFrame:
    """Return the parent, original (chain root) and superseded flag for each document ID.

    Only the latest load of each document is used. Parents that were never received are ignored,
    and ``original_id`` is null for chains that reach a cycle.
    """
    tree = col("parsed_xml")
    parsed = parse_documents(
        bronze,
        lambda text: parse_plain_tree(
            text, [_ID_PATH, _RELATION_TYPE_PATH, _PARENT_ID_PATH]
        ),
    )
    loads = parsed.select(
        *LOAD_SEQUENCE,
        plain(tree, _ID_PATH).alias("node"),
        when(
            plain(tree, _RELATION_TYPE_PATH) == REPLACEMENT_TYPE_CODE,
            plain(tree, _PARENT_ID_PATH),
        ).alias("parent"),
    )
    documents = materialize(
        latest_per_key(loads.dropna(subset="node"), ["node"], LOAD_SEQUENCE)
    )
    node, parent = col("node"), col("parent")
    known_ids = documents.select(node.alias("parent"))
    edges = documents.join(known_ids, "parent", "left_semi").select("node", "parent")
    replacement_counts = (
        edges.filter(node != parent).groupBy(parent.alias("node")).count()
    )
    is_original = parent.isNull()
    return (
        documents.select("node", "load_id")
        .join(edges, "node", "left")
        .join(find_roots(edges), "node", "left")
        .join(replacement_counts, "node", "left")
        .select(
            node.alias("document_id"),
            "load_id",
            parent.alias("parent_id"),
            when(is_original, node).otherwise(col("root")).alias("original_id"),
            when(is_original, 0).otherwise(col("depth")).cast("int").alias("depth"),
            col("count").isNotNull().alias("superseded"),
        )
    )


def document_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each document to its original version and flag superseded documents."""
    return resolve_replacement_chains(read_documents(spark, data_dir))
