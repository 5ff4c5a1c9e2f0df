"""Flatten parsed documents into the rows that are merged into the gold tables.

In plain mode, the output depends on document structure: rows are extracted only from documents with
two or more body components, observations only from sections with a single entry, and results only
from organizers with two or more components. ``AnyShapeReader`` has none of these restrictions.

All item types in a section are collected into one array and exploded together, so flattening needs
a single scan and no shuffle.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, transform, upper, when

from chartlake import model
from chartlake.documents import paths
from chartlake.documents.parse import numbered
from chartlake.documents.readers import SILVER_READER, DocumentReader
from chartlake.functions.values import clean_zip, flat_map, make_struct

# Extracts a body component's items as an array of (``data_type``, ``columns``) structs. The reader
# must select the item code and ``section_code``, which are used to filter and classify the items.
ItemExtractor = Callable[[Column, DocumentReader], Column]

# Position of a flattened row within its document. A lab or surgical row comes right after the
# vital sign or direct procedure row produced from the same item.
ROW_POSITION_COLUMNS = ("component_no", "item_no")

_SECTION_PATHS = {name: f"section/{path}" for name, path in paths.SECTION_PATHS.items()}


@cache
def header_columns(reader: DocumentReader = SILVER_READER) -> tuple[Column, ...]:
    """Return the document, patient and author columns extracted from ``parsed_xml``."""
    converters = {
        "patient_zip": clean_zip,
        **dict.fromkeys(model.TIME_COLUMNS, reader.time),
    }
    header = reader.header(col("parsed_xml"))
    return tuple(
        (converters[n](text) if n in converters else text).alias(n)
        for n, text in header.items()
    )


def add_header_columns(
    silver: DataFrame, reader: DocumentReader = SILVER_READER
) -> DataFrame:
    """Filter to successfully parsed documents and add their header columns."""
    return silver.filter("parsed_xml IS NOT NULL").select("*", *header_columns(reader))


def explode_body_components(
    silver: DataFrame, reader: DocumentReader = SILVER_READER
) -> DataFrame:
    """Return one row per body ``component`` the reader finds, with header and section columns."""
    components = reader.components(col("parsed_xml"))
    components_df = numbered(
        add_header_columns(silver, reader), components, "component"
    ).drop("parsed_xml")
    return components_df.withColumns(reader.values(col("component"), _SECTION_PATHS))


def flat_observations(
    silver: DataFrame, reader: DocumentReader = SILVER_READER
) -> DataFrame:
    """Flatten to vital sign, lab, medication and allergy rows, keeping the other input columns."""
    return _flat_rows(silver, reader, observation_items, "obs_date")


def flat_procedures(
    silver: DataFrame, reader: DocumentReader = SILVER_READER
) -> DataFrame:
    """Flatten to procedure rows, keeping the other input columns and uppercasing the postal code."""
    procedures_df = _flat_rows(silver, reader, procedure_items, "proc_date")
    return _convert_column_if_selected(procedures_df, reader, "patient_zip", upper)


def _flat_rows(
    silver: DataFrame, reader: DocumentReader, items_of: ItemExtractor, time_column: str
) -> DataFrame:
    items_df = numbered(
        explode_body_components(silver, reader),
        _build_component_items(items_of, reader),
        "item",
    )
    flattened_df = items_df.select("*", "item.data_type", "item.columns.*").drop(
        "component", "item"
    )
    return _convert_column_if_selected(flattened_df, reader, time_column, reader.time)


@cache
def _build_component_items(items_of: ItemExtractor, reader: DocumentReader) -> Column:
    """Build the items expression. Cached, as this is slower than processing a small refresh."""
    return items_of(col("component"), reader)


def _convert_column_if_selected(
    df: DataFrame,
    reader: DocumentReader,
    name: str,
    convert: Callable[[Column], Column],
) -> DataFrame:
    return df.withColumn(name, convert(col(name))) if name in reader.columns else df


def extract_document_items(
    tree: Column, items_of: ItemExtractor, reader: DocumentReader = SILVER_READER
) -> Column:
    """Return the item columns of all of a document's flattened rows as one array, empty if none."""
    return flat_map(
        reader.components(tree), lambda component: items_of(component, reader)
    )["columns"]


def observation_items(component: Column, reader: DocumentReader) -> Column:
    """Extract a component's observations.

    Every result is emitted as a vital sign. Results in a lab section are also emitted as labs.
    """
    result_types = when(
        reader.value(component, _SECTION_PATHS["section_code"]).isin(
            *model.LAB_SECTION_CODES
        ),
        lit([model.VITAL_SIGNS, model.LAB_RESULTS]),
    ).otherwise(lit([model.VITAL_SIGNS]))
    results = flat_map(
        reader.members(component, "section/entry/organizer/component"),
        lambda member: reader.records(member, "observation", paths.RESULT.columns),
    )

    def extract_statements(spec: paths.ItemSpec) -> Column:
        records = reader.records(component, f"section/entry/{spec.path}", spec.columns)
        column_names = [name for name in paths.RESULT.columns if name in reader.columns]
        unit = lit(spec.fixed_unit)
        return transform(
            records,
            lambda row: make_struct(
                {n: unit if n == "obs_unit" else row[n] for n in column_names}
            ),
        )

    return concat(
        _tag_with_data_types(results, "obs_code", result_types),
        _tag_with_data_types(
            extract_statements(paths.MEDICATION), "obs_code", lit([model.MEDICATIONS])
        ),
        _tag_with_data_types(
            extract_statements(paths.ALLERGY), "obs_code", lit([model.ALLERGIES])
        ),
    )


def procedure_items(component: Column, reader: DocumentReader) -> Column:
    """Extract a component's procedures.

    A procedure in a single-entry section is emitted as a direct procedure, and also as a surgical
    procedure if the section is surgical.
    """
    column_paths = paths.PROCEDURE.columns
    multi_entry_items = flat_map(
        reader.members(component, "section/entry"),
        lambda entry: reader.records(entry, "procedure", column_paths),
    )
    single_entry_items = reader.records(
        component, "section/entry/procedure", column_paths
    )
    single_entry_types = when(
        reader.value(component, _SECTION_PATHS["section_code"])
        == model.SURGICAL_SECTION_CODE,
        lit([model.DIRECT_PROCEDURE, model.SURGICAL_PROCEDURE]),
    ).otherwise(lit([model.DIRECT_PROCEDURE]))
    return when(
        reader.is_repeated(component, "section/entry"),
        _tag_with_data_types(
            multi_entry_items, "proc_code", lit([model.MULTI_ENTRY_PROCEDURE])
        ),
    ).otherwise(
        _tag_with_data_types(single_entry_items, "proc_code", single_entry_types)
    )


def _tag_with_data_types(items: Column, code_field: str, data_types: Column) -> Column:
    """Drop items with a null code and emit each remaining item once per data type."""

    def tag_item(item: Column) -> Column:
        return transform(
            data_types,
            lambda data_type: make_struct({"data_type": data_type, "columns": item}),
        )

    return flat_map(
        F.filter(items, lambda item: item[code_field].isNotNull()), tag_item
    )
