"""Arbitrary-depth XML traversal, which Spark's XML functions cannot express."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from chartlake.functions.xml_struct import XML_WHITESPACE

Visitor = Callable[[Element], Iterable[tuple]]

# Flush after this much input: visitor results are Python objects many times the size of the XML.
MAX_VISIT_BATCH_BYTES = 2**20


def visit_xml(xml_col: Column, visitor: Visitor, schema_ddl: str) -> Column:
    """Apply ``visitor`` to each document's root element and return its rows as an array of structs.

    Documents are sent to Python in Arrow batches. Malformed XML yields null.
    """
    return_type = ArrayType(StructType.fromDDL(schema_ddl))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def visit_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                pa.array(results, arrow_type)
                for results in _visit_in_batches(batch, visitor)
            )

    return visit_documents(xml_col.cast("binary"))


def _visit_in_batches(documents: pa.Array, visitor: Visitor) -> Iterator[list]:
    """Yield each document's rows, flushing a batch once its input reaches ``MAX_VISIT_BATCH_BYTES``."""
    results, batch_bytes = [], 0
    for document in documents:
        content = document.as_py() or b""
        root = _root(content)
        results.append(None if root is None else list(visitor(root)))
        batch_bytes += len(content)
        if batch_bytes >= MAX_VISIT_BATCH_BYTES:
            yield results
            results, batch_bytes = [], 0
    if results:
        yield results


def _root(content: bytes, allow_doctype: bool = True) -> Element | None:
    """Parse XML by Spark's rules, but to any depth, and return the root element or None if malformed.

    Namespace prefixes are not resolved and content after the root is ignored. DOCTYPE declarations
    are skipped too, so referencing an entity they declare is a parse error.
    """
    builder = TreeBuilder()
    text = content.decode(errors="replace")
    doctype_end = []
    wrapper = builder.start("", {})
    parser = expat.ParserCreate()

    def validate_xml_version(version: str, *_) -> None:
        if version not in ("1.0", "1.1"):
            raise expat.ExpatError(version)

    def stop_after_doctype() -> None:
        doctype_end.append(parser.CurrentByteIndex + 1)
        raise expat.ExpatError("document type")

    parser.buffer_text = True
    parser.XmlDeclHandler = validate_xml_version
    parser.EndDoctypeDeclHandler = stop_after_doctype
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    with suppress(expat.ExpatError):
        parser.Parse(text, True)
    # Break the reference cycle between handler and parser, which would keep the whole tree alive.
    parser.EndDoctypeDeclHandler = None
    if doctype_end:
        return (
            _root(b" " + text.encode()[doctype_end[0] :], False)
            if allow_doctype
            else None
        )
    root_was_closed = builder.end("") is wrapper
    return wrapper[0] if root_was_closed and len(wrapper) else None


def descendants(root: Element) -> Iterator[tuple[str, Element, int]]:
    """Yield each descendant's path, element and 1-based position among siblings with the same tag."""
    stack = [("", root)]
    while stack:
        prefix, parent = stack.pop()
        sibling_counts = {}
        for child in parent:
            path = prefix + child.tag
            sibling_counts[path] = position = sibling_counts.get(path, 0) + 1
            yield path, child, position
            if len(child):
                stack.append((path + "/", child))


def get_attribute_names(element: Element) -> list[str]:
    """Return an element's attribute names, excluding namespace declarations."""
    return [
        name
        for name in element.keys()
        if name != "xmlns" and not name.startswith("xmlns:")
    ]


def read_literal(element: Element, path: str) -> str | None:
    """Return the trimmed text or attribute at ``path``, as ``xml_struct.literal`` does for a column."""
    element_path, _, attribute = path.partition("@")
    for tag in filter(None, element_path.split("/")):
        element = element.find(tag)
        if element is None:
            return None
    if attribute:
        return element.get(attribute, "").strip(XML_WHITESPACE) or None
    text_nodes = [element.text, *(child.tail for child in element)]
    return "".join(filter(None, text_nodes)).strip(XML_WHITESPACE) or None
