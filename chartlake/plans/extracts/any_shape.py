"""Extraction of raw string values, avoiding data loss from document shape or numeric typing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)

from chartlake import model
from chartlake.documents import paths
from chartlake.documents.parse import (
    parse_literal_documents,
    explode_literal_sections,
    numbered,
)
from chartlake.functions.times import any_precision_time, has_zone, time_precision
from chartlake.functions.xml_struct import every, literal, prefix_paths
from chartlake.sources.datasets import read_documents

# Candidate paths for each column, relative to a procedure element; the first non-null value is used.
_PROCEDURE_PATHS = {
    "proc_code": [paths.PROCEDURE.columns["proc_code"]],
    "proc_name": [paths.PROCEDURE.columns["proc_name"], "code/originalText"],
    "proc_code_system": [paths.PROCEDURE.columns["proc_code_system"]],
    "proc_time": [paths.PROCEDURE.columns["proc_date"], "effectiveTime/low/@value"],
    "proc_status": [paths.PROCEDURE.columns["proc_status"]],
    "proc_id": [paths.PROCEDURE.columns["proc_id"]],
    "proc_id_extension": [paths.PROCEDURE.columns["proc_id_extension"]],
    "proc_mood": [paths.PROCEDURE.columns["proc_mood"]],
    "proc_template_id": [paths.PROCEDURE.columns["proc_template_id"]],
}


def extract_all_observations(bronze: DataFrame) -> DataFrame:
    """Extract one row per coded result, medication and allergy in top-level section entries."""
    in_lab_section = col("section_code").isin(*model.LAB_SECTION_CODES)
    item_types = [
        (
            paths.RESULT,
            when(in_lab_section, model.LAB_RESULTS).otherwise(model.VITAL_SIGNS),
        ),
        (paths.MEDICATION, lit(model.MEDICATIONS)),
        (paths.ALLERGY, lit(model.ALLERGIES)),
    ]
    required_paths = [
        p
        for spec, _ in item_types
        for p in prefix_paths(f"entry/{spec.path}", spec.columns.values())
    ]
    entries = numbered(
        _extract_sections(bronze, required_paths), col("section.entry"), "entry"
    )
    items = concat(
        *[
            _extract_entry_observations(col("entry"), spec, data_type)
            for spec, data_type in item_types
        ]
    )
    observations = entries.select("*", inline(items)).filter(
        col("columns.obs_code").isNotNull()
    )
    return observations.select(
        "load_id",
        "section_no",
        "entry_no",
        "item_no",
        "data_type",
        "author_org",
        "section_code",
        "columns.*",
    ).withColumnRenamed("obs_date", "obs_time")


def _extract_entry_observations(
    entry: Column, spec: paths.ItemSpec, data_type: Column
) -> Column:
    def build_observation(element: Column, index: Column) -> Column:
        values = {name: literal(element, path) for name, path in spec.columns.items()}
        values.setdefault("obs_unit", lit(spec.fixed_unit))
        columns = struct(*[values[name].alias(name) for name in paths.RESULT.columns])
        return struct(
            (index + 1).alias("item_no"),
            data_type.alias("data_type"),
            columns.alias("columns"),
        )

    return transform(every(entry, spec.path), build_observation)


def all_procedures(bronze: DataFrame) -> DataFrame:
    """Extract one row per procedure in top-level section entries, with or without a code."""
    required_paths = prefix_paths(
        "entry/procedure",
        [p for candidates in _PROCEDURE_PATHS.values() for p in candidates],
    )
    sections = _extract_sections(bronze, required_paths)
    return numbered(
        sections, every(col("section"), "entry/procedure"), "procedure"
    ).select(
        "load_id",
        "section_no",
        "procedure_no",
        "author_org",
        "section_code",
        col("section_code").eqNullSafe(model.SURGICAL_SECTION_CODE).alias("surgical"),
        *[
            coalesce(*[literal(col("procedure"), path) for path in candidates]).alias(
                name
            )
            for name, candidates in _PROCEDURE_PATHS.items()
        ],
    )


def _extract_sections(bronze: DataFrame, section_paths: list[str]) -> DataFrame:
    author_path = paths.HEADER_PATHS["author_org"]
    code_path = paths.SECTION_PATHS["section_code"]
    required_paths = [
        author_path,
        *prefix_paths(paths.TOP_SECTIONS, [code_path, *section_paths]),
    ]
    documents = parse_literal_documents(bronze, required_paths)
    with_author = documents.withColumn(
        "author_org", literal(col("document"), author_path)
    )
    return explode_literal_sections(with_author).withColumn(
        "section_code", literal(col("section"), code_path)
    )


def extract_header_times(bronze: DataFrame) -> DataFrame:
    """Extract document and birth dates with their raw text, parsed timestamp and precision."""
    field_paths = {
        name: paths.HEADER_PATHS[name] for name in ("document_date", "patient_dob")
    }
    raw_times = parse_literal_documents(bronze, field_paths.values()).select(
        "load_id",
        *[
            literal(col("document"), path).alias(name)
            for name, path in field_paths.items()
        ],
    )
    raw_text = col("raw_text")
    is_valid = col("parsed_at").isNotNull()
    precision = when(is_valid, time_precision(raw_text)).when(
        raw_text.isNull(), "missing"
    )
    return (
        raw_times.unpivot("load_id", list(field_paths), "field", "raw_text")
        .withColumn("parsed_at", any_precision_time(raw_text))
        .withColumn("time_precision", precision.otherwise("invalid"))
        .withColumn("has_zone", when(is_valid, has_zone(raw_text)))
    )


def observations_any_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations, including those gold misses due to single or repeated elements."""
    return extract_all_observations(read_documents(spark, data_dir))


def procedures_any_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all procedures with full IDs, raw codes and start times, for any document shape."""
    return all_procedures(read_documents(spark, data_dir))


def document_times_any_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document and birth times, including partial and zoned values that gold leaves null."""
    return extract_header_times(read_documents(spark, data_dir))
