"""Standard extraction steps, each run as a batch query over all loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, upper

from chartlake import model
from chartlake.documents.flatten import (
    explode_body_components,
    flat_observations,
    flat_procedures,
    add_header_columns,
)
from chartlake.documents.readers import PlainReader
from chartlake.functions.xml_struct import reach
from chartlake.sources.datasets import read_documents


def header_list(bronze: DataFrame) -> DataFrame:
    """Return one header row per parsable load, with the postal code in each gold table's format."""
    reader = PlainReader(model.HEADER_COLUMNS)
    return add_header_columns(reader.parse(bronze), reader).select(
        "load_id",
        "file_name",
        "file_modification_time",
        *model.HEADER_COLUMNS,
        upper("patient_zip").alias("procedure_zip"),
    )


def list_sections(bronze: DataFrame) -> DataFrame:
    """Return one row per body component that has a section, with its entry count."""
    # The parser prunes entries unless one of their fields is requested; proc_class is the cheapest.
    reader = PlainReader(("title", "author_org", *model.SECTION_COLUMNS, "proc_class"))
    components = explode_body_components(reader.parse(bronze), reader)
    entry_count = array_size(reach(col("component"), "section/entry"))
    return components.filter(col("component.section").isNotNull()).select(
        "load_id",
        col("component_no").alias("section_no"),
        "title",
        "author_org",
        *model.SECTION_COLUMNS,
        coalesce(entry_count, lit(0)).alias("entries"),
    )


def observation_list(bronze: DataFrame) -> DataFrame:
    """Return the flattened observation rows for every load."""
    reader = PlainReader(model.OBSERVATION_COLUMNS)
    return flat_observations(reader.parse(bronze), reader).select(
        "load_id", *reader.columns
    )


def extract_flat_procedures(bronze: DataFrame) -> DataFrame:
    """Return the flattened procedure rows for every load."""
    reader = PlainReader(model.PROCEDURE_COLUMNS)
    return flat_procedures(reader.parse(bronze), reader).select(
        "load_id", *reader.columns
    )


def document_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient and author of every parsable load, even if it produces no gold rows."""
    return header_list(read_documents(spark, data_dir))


def document_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections that the standard extraction reads."""
    return list_sections(read_documents(spark, data_dir))


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-merge observation rows of all document versions, for backfills."""
    return observation_list(read_documents(spark, data_dir))


def procedure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-merge procedure rows of all document versions, for backfills."""
    return extract_flat_procedures(read_documents(spark, data_dir))
