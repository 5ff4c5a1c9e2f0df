"""Column helpers for strings, file paths and arrays."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    flatten,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def number(text: Column) -> Column:
    """Cast a plain decimal string to double, returning null for any other input."""
    return when(matches(text, NUMBER_PATTERN), text.cast("double"))


def sender(file_path: Column) -> Column:
    """Extract the sender from a path such as ``/landing/<sender>/doc.xml``, or null if absent."""
    segments = split(file_path, "/", 4)
    return when(size(segments) == 4, segments[2])


def clean_zip(postal_code: Column) -> Column:
    """Null out a postal code that is only a ``nullFlavor`` marker, which is read as JSON text."""
    return when(~postal_code.ilike("%_nullflavor%"), postal_code)


def fingerprint(text: Column) -> Column:
    """Return a SHA-256 hash, used in place of the full document text in equality comparisons."""
    return sha2(text, 256)


def make_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def flat_map(elements: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element and flatten the results. A null input gives an empty array."""
    return flatten(transform(coalesce(elements, array()), func))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Use it as a top-level column in a ``select``.

    The optimizer inlines a regular expression tree into every filter on its result, and pushes
    those filters below a repartition. Wrapping the expression in a generator prevents both.
    """
    return explode(array(expr))
