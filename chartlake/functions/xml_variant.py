"""Parse XML into a schemaless VARIANT tree and read paths from it in *plain mode*.

Paths are relative to the root element and are written ``a/b/@c``. In the tree, a single element is
an object, a repeated element is an array, and numeric types are inferred. Plain mode therefore
returns null if the path passes through a repeated element, returns JSON text if it ends at a
repeated or structured element, and reads ``02101`` as ``2101``.
"""

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    flatten,
    from_xml,
    lit,
    ltrim,
    regexp_replace,
    transform,
    try_variant_get,
    when,
)

CORRUPT_RECORD = "_corrupt_record"
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}

_COMMENT_OR_PI = r"(?:<!--.*?-->|<\?.*?\?>)"
_CDATA = r"<!\[CDATA\[.*?]]>"
# (pattern, replacement) for each pass. Group 1 preserves text that only resembles a comment or
# processing instruction (PI). A comment or PI after "]" is replaced with an empty CDATA section,
# since removing it could produce the illegal sequence "]]>".
_COMMENT_REPLACEMENTS = (
    (rf"({_CDATA}|<\?xml\s.*?\?>|(?<=]){_COMMENT_OR_PI})|{_COMMENT_OR_PI}", "$1"),
    (rf"({_CDATA})|(?<=]){_COMMENT_OR_PI}", "$1<![CDATA[]]>"),
)


def is_corrupt(text: Column) -> Column:
    """Check whether the text is non-null and not well-formed XML."""
    return from_xml(text, f"{CORRUPT_RECORD} string", PERMISSIVE)[
        CORRUPT_RECORD
    ].isNotNull()


def variant_tree(text: Column) -> Column:
    """Parse a full document into a VARIANT, returning null if the text is null or corrupt.

    The text is validated first because the VARIANT parser fails the job on corrupt input in every
    parse mode. The parser is called inside a lambda because Spark 4.1 cannot compile it, and would
    otherwise retry code generation in every task.
    """
    well_formed = when(
        ~is_corrupt(text), array(strip_comments_and_pis(text, checked=True))
    )
    return transform(well_formed, lambda xml: from_xml(xml, "variant"))[0]


def strip_comments_and_pis(text: Column, checked: bool = False) -> Column:
    """Remove comments and processing instructions (PIs), as the parser loses text split by them.

    The text is returned unchanged if it is corrupt, since the error may be inside a comment or PI,
    or if stripping would corrupt it, e.g. when its DOCTYPE quotes the opening delimiter of one.
    Set ``checked`` if the text is known to be well-formed, which saves a parse.
    """
    stripped = text
    for pattern, replacement in _COMMENT_REPLACEMENTS:
        stripped = regexp_replace(stripped, f"(?s)(?=<[!?])(?:{pattern})", replacement)
    has_comments_or_pis = text.contains("<!--") | ltrim(text, lit("<")).contains("<?")
    is_well_formed = lit(True) if checked else ~is_corrupt(text)
    is_safe_to_strip = ~(text.contains("<!DOCTYPE") & is_corrupt(stripped))
    return when(
        has_comments_or_pis & is_well_formed & is_safe_to_strip, stripped
    ).otherwise(text)


def plain(tree: Column, path: str) -> Column:
    """Read a path as a string in plain mode."""
    return _get_variant_path(tree, path, "string")


def get_subtree(tree: Column, path: str) -> Column:
    """Return the VARIANT at a path. Null only for a missing path, not for an empty element."""
    return _get_variant_path(tree, path, "variant")


def get_repeated_elements(tree: Column, path: str) -> Column:
    """Return the elements at a path if there are two or more, otherwise null."""
    return _get_variant_path(tree, path, "array<variant>")


def get_repeated_structs(tree: Column, path: str, leaf_paths: Iterable[str]) -> Column:
    """Like ``get_repeated_elements``, but return nested structs of plain-mode ``leaf_paths`` values.

    A single cast extracts all paths, whereas ``plain`` traverses a copy of the element for each
    one. A segment ending in ``*`` is expected to have two or more elements and becomes an array.
    """
    return _get_variant_path(
        tree,
        path,
        f"array<{_build_struct_ddl([leaf.replace('@', '_') for leaf in leaf_paths])}>",
    )


def _build_struct_ddl(leaf_paths: list[str]) -> str:
    if not any(leaf_paths):
        return "string"
    subpaths_by_segment = {}
    for leaf in leaf_paths:
        segment, _, subpath = leaf.partition("/")
        subpaths_by_segment.setdefault(segment, []).append(subpath)
    fields = [
        (
            f"`{segment[:-1]}`:array<{_build_struct_ddl(subpaths)}>"
            if "*" in segment
            else f"`{segment}`:{_build_struct_ddl(subpaths)}"
        )
        for segment, subpaths in subpaths_by_segment.items()
    ]
    return f"struct<{','.join(fields)}>"


def is_repeated(tree: Column, path: str) -> Column:
    """Check whether a path resolves to two or more elements."""
    return _get_variant_path(tree, path, "array<struct<>>").isNotNull()


def is_structured(tree: Column, path: str) -> Column:
    """Check whether a path resolves to a single element with attributes or children."""
    return _get_variant_path(tree, path, "struct<>").isNotNull()


def get_all_subtrees(tree: Column, path: str) -> Column:
    """Return all elements at a path, even if segments repeat, or an empty array if none exist."""
    segment, _, subpath = path.partition("/")
    children = coalesce(
        get_repeated_elements(tree, segment),
        array_compact(array(get_subtree(tree, segment))),
    )
    return (
        flatten(transform(children, lambda c: get_all_subtrees(c, subpath)))
        if subpath
        else children
    )


def hash_variant(tree: Column) -> Column:
    """Return the SHA-256 of a VARIANT's bytes. Equal hashes imply equal trees, but not vice versa."""
    return arrow_udf(_hash_variant_batch, "binary")(tree)


def _hash_variant_batch(trees: pa.Array) -> pa.Array:
    def compute_digest(metadata: bytes, value: bytes) -> bytes:
        return sha256(len(metadata).to_bytes(8) + metadata + value).digest()

    return pa.array(
        [tree and compute_digest(**tree) for tree in trees.to_pylist()], pa.binary()
    )


def _get_variant_path(tree: Column, path: str, data_type: str) -> Column:
    return try_variant_get(
        tree, "$." + path.replace("@", "_").replace("/", "."), data_type
    )
