"""Build the same VARIANT tree as ``xml_variant`` several times faster by converting to JSON.

Type inference is slow in Spark's XML-to-VARIANT conversion, while JSON types are explicit, so each
document is converted to JSON and passed to ``parse_json``. Spark's XML parser still detects corrupt
documents, and is the fallback for those that cannot be converted to JSON reliably.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from html import escape
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, try_parse_json, when

from chartlake.functions.xml_struct import TEXT_FIELD, XML_WHITESPACE
from chartlake.functions.xml_variant import is_corrupt, variant_tree

# Cases where text handling differs between parsers: DOCTYPE declarations, XML 1.1 line endings,
# and a line ending split by a comment or processing instruction.
_DOCTYPE_MARKER = b"<!DOCTYPE"
_XML_1_1_DECLARATION = re.compile(rb"[^<]*<\?xml\s+version\s*=\s*.1\.1")
_CR_BEFORE_MARKUP = re.compile(rb"\r<[!?]")

# Matches a comment, processing instruction or CDATA section (capturing its text). Once these are
# replaced, "<" can only start a tag.
_MARKUP = re.compile(
    r"(?s)<(?=[!?])(?:!--.*?(?:-->|\Z)|\?.*?(?:\?>|\Z)|!\[CDATA\[(.*?)(?:]]>|\Z))"
)
_ATTRIBUTE = re.compile(r"""(?a)([^\s=]++)\s*+=\s*+("[^"]*+"|'[^']*+')""")
_TAG = re.compile(
    r"""(?as)(/?)([^\s/>]++)((?:\s++[^\s=/>]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'))*)\s*+(/?)>(.*)"""
)
# Fast path for ID and timestamp tags, which account for most cache misses.
_SINGLE_ATTRIBUTE_TAG = re.compile(
    r'([A-Za-z]++) ([a-z]++)="([^"&\n\t]*+)" ?/>[ \n\t]*+'
)
_ENTITY_REFERENCE = re.compile(r"&(#?\w++);")
_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}
# Each nesting level copies the JSON of its descendants, so deeper documents fall back to Spark.
_MAX_DEPTH = 400

# Matched after removing commas, which Spark ignores in numbers.
_NUMERIC_LITERAL = re.compile(r"(?:\+|(-))?(?=\.?\d)(\d*+)\.?(\d*+)([eE][-+]?\d++)?")
# A number up to this length fits in a VARIANT decimal regardless of its format.
_MAX_NUMERIC_LENGTH = 36
# Most tags repeat across standardized documents, so parsed tags are cached for each batch.
_TAG_CACHE_SIZE = 4096


def whole_tree(text: Column) -> Column:
    """Parse documents like ``variant_tree``, using an Arrow UDF. Cannot be used inside a lambda."""
    json_text = arrow_udf(_convert_batches_to_json, "string")(text.cast("binary"))
    return when(
        ~is_corrupt(text), coalesce(try_parse_json(json_text), variant_tree(text))
    )


def _convert_batches_to_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array(
            [xml_to_json(text.as_py() or b"") for text in batch], pa.string()
        )
        _parse_tag.cache_clear()


def xml_to_json(content: bytes) -> str | None:
    """Convert a well-formed XML document to JSON, or return None to fall back to Spark's parser.

    The input is not validated again here, so the result for a corrupt document is undefined.
    """
    if _DOCTYPE_MARKER in content or _XML_1_1_DECLARATION.match(content):
        return None
    if _CR_BEFORE_MARKUP.search(content):
        return None
    with suppress(ValueError, LookupError, OverflowError):
        # Decode strictly, because Java and Python replace invalid UTF-8 differently.
        text = content.decode().replace("\r\n", "\n").replace("\r", "\n")
        leading_text, *tags = _MARKUP.sub(
            lambda match: escape(match[1] or ""), text
        ).split("<")
        if not leading_text.removeprefix("\ufeff").strip(XML_WHITESPACE):
            return _root(tags)
    return None


def _root(tags: list[str]) -> str | None:
    """Convert the root element to JSON. Later members with the same name go into ``repeats``."""
    stack, members, repeats = [], {}, {}
    for name, attributes, member, text in map(_parse_tag, tags):
        if attributes is not None:
            if len(stack) == _MAX_DEPTH:
                return None
            stack.append((members, repeats))
            members, repeats = attributes.copy(), {}
        else:
            if member is None:
                if members and not repeats and TEXT_FIELD not in members:
                    member = f'"{name}":{{{",".join(members.values())}}}'
                else:
                    member = f'"{name}":{_format_json_object(members, repeats)}'
                members, repeats = stack.pop()
            if not stack:
                return _get_member_value(member)
            if name in members:
                repeats.setdefault(name, []).append(member)
            else:
                members[name] = member
        if text:
            if TEXT_FIELD in members:
                repeats.setdefault(TEXT_FIELD, []).append(text)
            else:
                members[TEXT_FIELD] = text
    return None


@lru_cache(_TAG_CACHE_SIZE)
def _parse_tag(piece: str) -> tuple[str, dict[str, str] | None, str | None, str | None]:
    """Parse the text between one "<" and the next into a tag name and JSON object members.

    Returns the name, the attributes (start tags only), the complete element (self-closing tags
    only) and the text following the tag.
    """
    if match := _SINGLE_ATTRIBUTE_TAG.fullmatch(piece):
        name, key, value = match.groups()
        return (
            name,
            None,
            f'"{name}":{{"_{key}":{_to_json_value(value.strip(XML_WHITESPACE))}}}',
            None,
        )
    if not (match := _TAG.fullmatch(piece)):
        raise ValueError("not a tag")
    is_end_tag, name, raw_attributes, is_self_closing, text = match.groups()
    text = (
        f'"{TEXT_FIELD}":{_to_json_value(text)}'
        if (text := _unescape_text(text))
        else None
    )
    if is_end_tag:
        return name, None, None, text
    attributes = {
        "_" + key: f'"_{key}":{_to_json_value(_unescape_text(quoted_value[1:-1]))}'
        for key, quoted_value in _ATTRIBUTE.findall(
            raw_attributes.replace("\n", " ").replace("\t", " ")
        )
    }
    if is_self_closing:
        return name, None, f'"{name}":{_format_json_object(attributes, {})}', text
    return name, attributes, None, text


def _format_json_object(members: dict[str, str], repeats: dict[str, list[str]]) -> str:
    if not members:
        return "null"
    if TEXT_FIELD in members and len(members) == 1:
        return _get_member_value(members[TEXT_FIELD])
    for name in repeats:
        values = map(_get_member_value, [members[name], *repeats[name]])
        members[name] = f'"{name}":[{",".join(values)}]'
    return f"{{{','.join(members.values())}}}"


def _get_member_value(member: str) -> str:
    return member.partition('":')[2]


def _unescape_text(text: str) -> str:
    return (
        _ENTITY_REFERENCE.sub(_decode_reference, text) if "&" in text else text
    ).strip(XML_WHITESPACE)


def _decode_reference(reference: re.Match) -> str:
    name = reference[1]
    if not name.startswith("#"):
        return _ENTITIES[name]
    code_point = int(name[2:], 16) if name.startswith("#x") else int(name[1:])
    # Unlike chr, this rejects surrogates, which Arrow cannot store.
    return code_point.to_bytes(4).decode("utf-32-be")


def _to_json_value(text: str) -> str:
    if text.isdecimal() and text.isascii() and len(text) <= _MAX_NUMERIC_LENGTH:
        return text.lstrip("0") or "0"
    numeric_match = _NUMERIC_LITERAL.fullmatch(text.replace(",", ""))
    if not numeric_match:
        lowercase = text.lower()
        return lowercase if lowercase in ("true", "false") else encode_basestring(text)
    sign, integer_part, fraction, exponent = numeric_match.groups("")
    if exponent or len(text) > _MAX_NUMERIC_LENGTH or not text.isascii():
        raise ValueError("only Spark knows how it types this numeral")
    signed_integer = sign + (integer_part.lstrip("0") or "0")
    return (
        f"{signed_integer}.{fraction or 0}"
        if "." in text or "," in text
        else signed_integer
    )
