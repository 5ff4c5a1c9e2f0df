"""Extract scanned pages from documents that have a base64 body instead of sections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    length,
    octet_length,
    regexp_replace,
    sha2,
    unbase64,
    when,
)

from chartlake.documents.parse import parse_literal_documents
from chartlake.functions.values import matches
from chartlake.functions.xml_struct import (
    XML_WHITESPACE,
    every,
    literal,
    get_direct_text,
    prefix_paths,
)
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.table import overwrite_table

SCAN_PATH = "component/nonXMLBody/text"
_BASE64_PATTERN = "[A-Za-z0-9+/]++={0,2}"


def decode_scans(bronze: DataFrame) -> DataFrame:
    """Return one row per load with a scan; ``content`` is its bytes, or null for invalid base64."""
    documents = parse_literal_documents(
        bronze, [SCAN_PATH, *prefix_paths(SCAN_PATH, ["@mediaType", "@representation"])]
    )
    scan = col("scan")
    encoded = col("encoded")
    content = col("content")
    scans = documents.withColumn("scan", get(every(col("document"), SCAN_PATH), 0))
    is_valid_base64 = (
        (literal(scan, "@representation") == "B64")
        & (length(encoded) % 4 == 0)
        & matches(encoded, _BASE64_PATTERN)
    )
    return (
        scans.filter(scan.isNotNull())
        .withColumn(
            "encoded", regexp_replace(get_direct_text(scan), f"[{XML_WHITESPACE}]", "")
        )
        .withColumn("content", when(is_valid_base64, unbase64(encoded)))
        .select(
            "load_id",
            literal(scan, "@mediaType").alias("media_type"),
            content.isNotNull().alias("decoded"),
            octet_length(content).cast("bigint").alias("byte_count"),
            sha2(content, 256).alias("sha256"),
            content,
        )
    )


def scanned_body_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each load's decoded scan to a table and return the media types, sizes and checksums."""
    scans = decode_scans(read_documents(spark, data_dir))
    path = output or new_scratch_path(spark, "scans")
    return overwrite_table(scans, path, "Decoded scans by load", quality="silver").drop(
        "content"
    )
