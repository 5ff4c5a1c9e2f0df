"""Quarantine, repair and replay of loads that are not well-formed XML."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from chartlake.documents import paths
from chartlake.documents.flatten import (
    extract_document_items,
    observation_items,
    procedure_items,
)
from chartlake.documents.parse import flag_corrupt_documents, parse_documents
from chartlake.functions.xml_struct import XML_WHITESPACE
from chartlake.functions.xml_variant import CORRUPT_RECORD, plain
from chartlake.model import LOAD_SEQUENCE
from chartlake.operators.keyed import join_on
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize, new_scratch_path
from chartlake.sources.table import overwrite_table

# (pattern, replacement) pairs, applied in order: remove control characters, replace HTML's
# non-breaking space, and escape ampersands that do not start a valid XML reference.
XML_REPAIR_RULES = (
    (r"[\x00-\x08\x0B\x0C\x0E-\x1F]", ""),
    ("&nbsp;", " "),
    ("&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)", "&amp;"),
)
# Captures the first character after any byte order mark and leading whitespace.
_FIRST_CHAR_PATTERN = rf"(?s)\A\x{{FEFF}}?[{XML_WHITESPACE}]*+(.?)"


def corrupt_loads(bronze_df: DataFrame) -> DataFrame:
    """Return corrupt loads with a ``reason`` and the newer parsable load of the same path, if any."""
    raw_text = col("raw_text")
    is_corrupt = col("corrupt")
    flagged_df = materialize(
        flag_corrupt_documents(bronze_df.dropna(subset="value")).select(
            *LOAD_SEQUENCE,
            "file_path",
            is_corrupt,
            when(is_corrupt, col("value")).alias("raw_text"),
        )
    )
    latest_load = F.max(struct(*LOAD_SEQUENCE)).alias("newest")
    latest_valid_df = (
        flagged_df.filter(~is_corrupt).groupBy("file_path").agg(latest_load)
    )
    first_char = regexp_extract(raw_text, _FIRST_CHAR_PATTERN, 1)
    reason = (
        when(first_char == "", "blank")
        .when(first_char == "<", "malformed")
        .otherwise("not_xml")
    )
    is_superseded = col("newest.file_modification_time") > col("file_modification_time")
    return join_on(
        flagged_df.filter(is_corrupt), latest_valid_df, ["file_path"], "left"
    ).select(
        "load_id",
        "file_path",
        "file_modification_time",
        reason.alias("reason"),
        raw_text,
        when(is_superseded, col("newest.load_id")).alias("replaced_by"),
    )


def repair_xml(text: Column) -> Column:
    """Fix the XML errors common in hand-written exports. The repair is idempotent."""
    for pattern, replacement in XML_REPAIR_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def repair_and_replay(bronze_df: DataFrame, output: str) -> DataFrame:
    """Repair the corrupt loads and report the extraction results for each.

    Loads that parse after repair are written to ``output/recovered`` as silver rows. The rest are
    written to ``output/quarantine`` with their original text.
    """
    corrupt_df = (
        flag_corrupt_documents(bronze_df)
        .filter("corrupt")
        .withColumn("raw_text", col("value"))
    )
    silver_df = materialize(
        parse_documents(corrupt_df.withColumn("value", repair_xml(col("value"))))
    )
    parsed_xml = col("parsed_xml")
    overwrite_table(
        silver_df.filter(parsed_xml.isNotNull()).drop("raw_text"),
        f"{output}/recovered",
        "Documents that parse after repair",
        quality="silver",
    )
    overwrite_table(
        silver_df.filter(parsed_xml.isNull()).drop("parsed_xml", CORRUPT_RECORD),
        f"{output}/quarantine",
        "Loads that no repair mends",
        quality="quarantine",
    )
    return silver_df.select(
        "load_id",
        repair_xml(col("raw_text")).alias("repaired_text"),
        parsed_xml.isNotNull().alias("recovered"),
        plain(parsed_xml, paths.HEADER_PATHS["patient_last_name"]).alias(
            "patient_last_name"
        ),
        size(extract_document_items(parsed_xml, observation_items))
        .cast("bigint")
        .alias("observation_rows"),
        size(extract_document_items(parsed_xml, procedure_items))
        .cast("bigint")
        .alias("procedure_rows"),
    )


def corrupt_file_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write unparsable loads to a quarantine table, with the reason and any superseding load."""
    corrupt_df = corrupt_loads(read_documents(spark, data_dir))
    path = output or new_scratch_path(spark, "quarantine")
    return overwrite_table(
        corrupt_df, path, "Loads that are not well-formed XML", quality="quarantine"
    )


def quarantine_repair_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the corrupt documents that parse after simple repairs."""
    return repair_and_replay(
        read_documents(spark, data_dir), output or new_scratch_path(spark, "repair")
    )
