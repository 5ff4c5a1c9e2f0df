"""Parse raw XML from the bronze table. All functions support batch and streaming DataFrames."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, inline, posexplode, when

from chartlake.documents.paths import TOP_SECTIONS
from chartlake.functions.values import evaluate_once
from chartlake.functions.xml_json import whole_tree
from chartlake.functions.xml_struct import every, parse_literal_tree
from chartlake.functions.xml_variant import CORRUPT_RECORD, is_corrupt
from chartlake.functions.xml_walk import Visitor, visit_xml


def flag_corrupt_documents(bronze: DataFrame) -> DataFrame:
    """Add a ``corrupt`` flag that is true when the text is non-null and not well-formed XML."""
    return bronze.withColumn("corrupt", evaluate_once(is_corrupt(col("value"))))


def parse_documents(
    bronze: DataFrame, parser: Callable[[Column], Column] = whole_tree
) -> DataFrame:
    """Build silver rows by parsing the text into ``parsed_xml``.

    Unparsable text is stored in ``_corrupt_record``. Both columns are null if the text is null.
    The bronze load time is kept as ``bz_load_datetime``.
    """
    text = col("value")
    parsed_df = bronze.withColumn("parsed_xml", evaluate_once(parser(text)))
    return (
        parsed_df.withColumnRenamed("load_datetime", "bz_load_datetime")
        .withColumns(
            {
                CORRUPT_RECORD: when(col("parsed_xml").isNull(), text),
                "load_datetime": current_timestamp(),
            }
        )
        .drop("value")
    )


def silver_state() -> Column:
    """Return a silver row's parse status: ``parsed``, ``corrupt`` or ``missing`` (null text)."""
    return (
        when(col("parsed_xml").isNotNull(), "parsed")
        .when(col(CORRUPT_RECORD).isNotNull(), "corrupt")
        .otherwise("missing")
    )


def parse_literal_documents(bronze: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Replace the text with a ``document`` struct of the given paths, dropping unparsable rows."""
    parsed_df = bronze.withColumn(
        "document", evaluate_once(parse_literal_tree(col("value"), paths))
    )
    return parsed_df.filter(col("document").isNotNull()).drop("value")


def explode_literal_sections(documents: DataFrame) -> DataFrame:
    """Explode ``parse_literal_documents`` output into top-level ``section`` and ``section_no``."""
    return numbered(documents, every(col("document"), TOP_SECTIONS), "section").drop(
        "document"
    )


def visit_documents(bronze: DataFrame, visitor: Visitor, schema: str) -> DataFrame:
    """Return one row per record ``visitor`` emits for a parsable document, keeping other columns."""
    return bronze.select("*", inline(visit_xml(col("value"), visitor, schema))).drop(
        "value"
    )


def numbered(df: DataFrame, elements: Column, name: str) -> DataFrame:
    """Explode an array into the column ``name``, with its 1-based position in ``<name>_no``."""
    position_column = f"{name}_no"
    exploded_df = df.select("*", posexplode(elements).alias(position_column, name))
    return exploded_df.withColumn(position_column, col(position_column) + 1)
