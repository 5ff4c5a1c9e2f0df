"""Parse XML into nested structs using a schema built from a list of paths.

Every element is declared as an array, so the schema does not depend on which elements repeat.
The parser skips unselected paths and detects corrupt documents in the same pass, which makes this
several times cheaper than building the full VARIANT tree.

*Literal mode* takes the first match at each path segment and leaves numbers as written.
*Plain mode* is described in ``xml_variant``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    flatten,
    format_string,
    from_xml,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from chartlake.functions.values import matches
from chartlake.functions.xml_variant import (
    CORRUPT_RECORD,
    PERMISSIVE,
    strip_comments_and_pis,
)

XML_WHITESPACE = " \t\r\n"
TEXT_FIELD = "_VALUE"

# Values that type inference may reformat: booleans, and all numbers except simple positive integers.
_TYPE_INFERENCE_PATTERN = (
    r"(?i)true|false"
    r"|(?![1-9][0-9]*+\z),*+[-+]?[\p{Nd},]*+\.?[\p{Nd},]*+(?:e,*+[-+]?[\p{Nd},]++)?"
)


def parse_literal_tree(text: Column, paths: Iterable[str]) -> Column:
    """Parse the given paths for use with ``literal``. Returns null for null or corrupt text."""
    return _parse_xml(
        text,
        _build_element_schema(paths, variant_ends=False),
        ignoreSurroundingSpaces="false",
    )


def parse_plain_tree(text: Column, paths: Iterable[str]) -> Column:
    """Parse the given paths for use with ``plain``. Returns null for null or corrupt text.

    An element at the end of a path is parsed as a VARIANT, so its value matches the full tree
    exactly. No other path may pass through that element.
    """
    return _parse_xml(
        strip_comments_and_pis(text), _build_element_schema(paths, variant_ends=True)
    )


def _parse_xml(text: Column, schema: StructType, **options: str) -> Column:
    parsed = from_xml(
        text, schema.add(CORRUPT_RECORD, StringType()), {**PERMISSIVE, **options}
    )
    return get(F.filter(array(parsed), lambda tree: tree[CORRUPT_RECORD].isNull()), 0)


def _build_element_schema(paths: Iterable[str], variant_ends: bool) -> StructType:
    subpaths_by_segment = defaultdict(list)
    for path in paths:
        segment, _, subpath = path.partition("/")
        subpaths_by_segment[segment].append(subpath)
    schema = StructType()
    for segment, subpaths in subpaths_by_segment.items():
        if not segment:
            schema.add(TEXT_FIELD, ArrayType(StringType()))
        elif segment.startswith("@"):
            schema.add(to_field_name(segment), StringType())
        elif variant_ends and not any(subpaths):
            schema.add(segment, ArrayType(VariantType()))
        else:
            schema.add(
                segment, ArrayType(_build_element_schema(subpaths, variant_ends))
            )
    return schema


def to_field_name(segment: str) -> str:
    """Convert a path segment (element or ``@attribute``) to the parser's field name."""
    return segment.replace("@", "_")


def prefix_paths(parent: str, paths: Iterable[str]) -> list[str]:
    """Prefix each relative path with ``parent``."""
    return [f"{parent}/{path}" for path in paths]


def first(element: Column, path: str) -> Column:
    """Return the element or untrimmed attribute at a path, using each segment's first match."""
    for segment in path.split("/"):
        element = (
            element[to_field_name(segment)]
            if segment.startswith("@")
            else element[segment][0]
        )
    return element


def every(element: Column, path: str) -> Column:
    """Return all elements at a path in document order, or an empty array if there are none."""
    segment, _, subpath = path.partition("/")
    children = coalesce(element[segment], array())
    return (
        flatten(transform(children, lambda child: every(child, subpath)))
        if subpath
        else children
    )


def reach(
    element: Column, path: str, extract: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``extract`` to the elements or attribute at a path; null if any ancestor repeats."""
    segment, _, subpath = path.partition("/")
    field = element[to_field_name(segment)]
    return (
        when(array_size(field) == 1, reach(field[0], subpath, extract))
        if subpath
        else extract(field)
    )


def occurs_exactly_once(element: Column, path: str) -> Column:
    """Check whether each element along a path occurs exactly once."""
    return array_size(reach(element, path.partition("/@")[0])).eqNullSafe(1)


def get_direct_text(element: Column) -> Column:
    """Return the untrimmed direct text of an element at the end of a path in a literal tree."""
    return array_join(element[TEXT_FIELD], "")


def literal(element: Column, path: str) -> Column:
    """Read a path in literal mode: the first match, trimmed, or null if missing or empty."""
    node = first(element, path)
    text = btrim(node if "@" in path else get_direct_text(node), lit(XML_WHITESPACE))
    return when(text != "", text)


def plain(element: Column, path: str) -> Column:
    """Read a path as a string in plain mode."""
    return reach(
        element, path, _read_plain_attribute if "@" in path else _read_plain_elements
    )


def _read_plain_elements(elements: Column) -> Column:
    single_element = when(array_size(elements) == 1, elements[0])
    return single_element.otherwise(elements.cast("variant")).cast("string")


def _read_plain_attribute(text: Column) -> Column:
    """Apply type inference only to values it could change, as it is the parser's slowest step."""
    inferred = from_xml(format_string('<a v="%s"/>', text), "_v variant")["_v"]
    return when(
        matches(text, _TYPE_INFERENCE_PATTERN), inferred.cast("string")
    ).otherwise(text)
