"""Validation of the header fields that the merge key and patient identity depend on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, size, when

from chartlake.documents import paths
from chartlake.documents.flatten import add_header_columns
from chartlake.documents.parse import parse_documents
from chartlake.functions.xml_variant import get_all_subtrees
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize, new_scratch_path
from chartlake.sources.table import overwrite_table


def _build_validation_rules() -> dict[str, Column]:
    component_count = size(get_all_subtrees(col("parsed_xml"), paths.BODY_COMPONENTS))
    first_name = col("patient_first_name")
    last_name = col("patient_last_name")
    return {
        "no_title": col("title").isNull(),
        "no_document_date": col("document_date").isNull(),
        "no_author_org": col("author_org").isNull(),
        "no_patient_dob": col("patient_dob").isNull(),
        "no_patient_name": first_name.isNull() | last_name.isNull(),
        "born_after_document": col("patient_dob") > col("document_date"),
        "no_sections": component_count == 0,
        "single_section": component_count == 1,
    }


def with_failed_rules(silver_df: DataFrame) -> DataFrame:
    """Return the parsed documents with header columns and a ``broken_rules`` array of failed rules."""
    failed_rules = [
        when(condition, name) for name, condition in _build_validation_rules().items()
    ]
    return add_header_columns(silver_df).withColumn(
        "broken_rules", array_compact(array(*failed_rules))
    )


def route_documents(silver_df: DataFrame, output: str) -> DataFrame:
    """Write valid documents to ``output/sound`` and invalid ones to ``output/failing``.

    Return one row per load and failed rule.
    """
    validated_df = materialize(with_failed_rules(silver_df))
    has_failures = size("broken_rules") > 0
    valid_df = validated_df.filter(~has_failures).drop("broken_rules")
    overwrite_table(
        valid_df, f"{output}/sound", "Documents that pass all rules", quality="silver"
    )
    invalid_df = overwrite_table(
        validated_df.filter(has_failures),
        f"{output}/failing",
        "Documents that fail",
        quality="quarantine",
    )
    return invalid_df.select(
        "load_id",
        explode("broken_rules").alias("broken_rule"),
        "file_path",
        "author_org",
    )


def document_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split documents by whether gold can key and attribute them, and report the failed rules."""
    silver_df = parse_documents(read_documents(spark, data_dir))
    return route_documents(silver_df, output or new_scratch_path(spark, "validation"))
