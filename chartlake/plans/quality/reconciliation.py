"""Per-sender reconciliation of the loads and clinical items lost between bronze and gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from chartlake.documents import paths
from chartlake.documents.flatten import (
    extract_document_items,
    header_columns,
    observation_items,
    procedure_items,
)
from chartlake.documents.parse import parse_literal_documents, silver_state
from chartlake.documents.readers import PlainReader
from chartlake.functions.values import flat_map, sender
from chartlake.functions.xml_struct import (
    every,
    occurs_exactly_once,
    literal,
    prefix_paths,
)
from chartlake.model import DOCUMENT_KEY, LOAD_SEQUENCE
from chartlake.operators.keyed import join_on, latest_per_key
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize

EXTRACTION_OUTCOMES = (
    "lost_single_section",
    "lost_several_entries",
    "lost_single_component",
    "lost_other",
    "extracted",
)


def reconcile_layers(bronze_df: DataFrame) -> DataFrame:
    """Count each sender's loads by state, flattened rows, and gold rows left after deduplication."""
    reader = PlainReader(
        (*DOCUMENT_KEY, "section_code", "obs_code", "obs_id", "proc_code", "proc_id")
    )
    parsed_xml = col("parsed_xml")
    loads_df = materialize(
        reader.parse(bronze_df).select(
            sender(col("file_path")).alias("sender"),
            silver_state().alias("state"),
            *LOAD_SEQUENCE,
            *header_columns(reader),
            extract_document_items(parsed_xml, observation_items, reader)[
                "obs_id"
            ].alias("observation_ids"),
            extract_document_items(parsed_xml, procedure_items, reader)[
                "proc_id"
            ].alias("procedure_ids"),
        )
    )
    state = col("state")
    observation_count = size("observation_ids")
    procedure_count = size("procedure_ids")
    report_df = loads_df.groupBy("sender").agg(
        count("*").alias("loads"),
        count_if(state == "missing").alias("null_loads"),
        count_if(state == "corrupt").alias("corrupt_loads"),
        count_if(state == "parsed").alias("parsed_loads"),
        count_if(
            (state == "parsed") & (observation_count + procedure_count == 0)
        ).alias("empty_documents"),
        F.sum(observation_count).alias("observation_rows"),
        F.sum(procedure_count).alias("procedure_rows"),
    )
    gold_columns = {
        "gold_observations": "observation_ids",
        "gold_procedures": "procedure_ids",
    }
    for count_column, ids_column in gold_columns.items():
        items_df = loads_df.withColumn("item_id", explode(ids_column))
        latest_df = latest_per_key(items_df, [*DOCUMENT_KEY, "item_id"], LOAD_SEQUENCE)
        gold_counts_df = latest_df.groupBy("sender").agg(count("*").alias(count_column))
        report_df = join_on(report_df, gold_counts_df, ["sender"], "left")
    return report_df.fillna(0, list(gold_columns))


def count_extraction_losses(bronze_df: DataFrame) -> DataFrame:
    """Count coded items per sender and item kind, in total and by extraction outcome."""
    code_paths = [f"entry/{spec.path}/{spec.code_path}" for spec in paths.ITEM_SPECS]
    documents_df = parse_literal_documents(
        bronze_df, prefix_paths(paths.TOP_SECTIONS, code_paths)
    )
    body = every(col("document"), paths.BODY_COMPONENTS)
    bodies_df = documents_df.withColumn("body", body).select(
        sender(col("file_path")).alias("sender"),
        (size("body") == 1).alias("single_section"),
        occurs_exactly_once(col("document"), "component/structuredBody").alias(
            "body_reachable"
        ),
        "body",
    )
    entries_df = (
        bodies_df.withColumn("component", explode("body"))
        .withColumn(
            "section_reachable", occurs_exactly_once(col("component"), "section")
        )
        .withColumn("section", explode("component.section"))
        .withColumn("several_entries", size("section.entry") > 1)
        .withColumn("entry", explode("section.entry"))
    )
    items_df = entries_df.select(
        "*", inline(_describe_entry_items(col("entry")))
    ).filter("coded")
    needs_single_entry = col("item_kind") != paths.PROCEDURE.kind
    is_reachable = col("body_reachable") & col("section_reachable") & col("reachable")
    outcome = (
        when(col("single_section"), "lost_single_section")
        .when(needs_single_entry & col("several_entries"), "lost_several_entries")
        .when(col("single_component"), "lost_single_component")
        .when(~is_reachable, "lost_other")
        .otherwise("extracted")
    )
    return items_df.groupBy("sender", "item_kind").agg(
        count("*").alias("items"),
        *[count_if(outcome == name).alias(name) for name in EXTRACTION_OUTCOMES],
    )


def _describe_entry_items(entry: Column) -> Column:
    """Return one struct per item, with the entry-level flags that determine its extraction outcome."""

    def describe_items(
        parent: Column,
        spec: paths.ItemSpec,
        is_reachable: Column,
        is_single_component: Column,
    ) -> Column:
        tag = spec.path.rpartition("/")[2]
        is_reachable &= occurs_exactly_once(parent, f"{tag}/{spec.code_path}")
        return transform(
            every(parent, tag),
            lambda element: struct(
                lit(spec.kind).alias("item_kind"),
                literal(element, spec.code_path).isNotNull().alias("coded"),
                is_single_component.alias("single_component"),
                is_reachable.alias("reachable"),
            ),
        )

    def describe_results(organizer: Column) -> Column:
        is_reachable = occurs_exactly_once(entry, "organizer")
        is_single_component = occurs_exactly_once(organizer, "component")
        components = every(organizer, "component")
        return flat_map(
            components,
            lambda component: describe_items(
                component, paths.RESULT, is_reachable, is_single_component
            ),
        )

    direct_child_specs = (paths.MEDICATION, paths.ALLERGY, paths.PROCEDURE)
    return concat(
        flat_map(every(entry, "organizer"), describe_results),
        *[
            describe_items(entry, spec, lit(True), lit(False))
            for spec in direct_child_specs
        ],
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sender's record counts from bronze loads to gold rows."""
    return reconcile_layers(read_documents(spark, data_dir))


def extraction_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many coded items the standard extraction misses, by sender and reason."""
    return count_extraction_losses(read_documents(spark, data_dir))
