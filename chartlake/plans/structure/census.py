"""Profile every XML path and code in the documents, at any depth.

Each document is pre-aggregated in the task that parses it, so shuffles carry one row per distinct
path or code instead of one per element.
"""

from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from chartlake.documents.parse import visit_documents
from chartlake.functions.values import sender
from chartlake.functions.xml_walk import get_attribute_names, descendants, read_literal
from chartlake.operators.keyed import join_on
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize, new_scratch_path
from chartlake.sources.table import overwrite_table

# Sentinel path for the root element, which occurs exactly once in every parsable load.
_ROOT_PATH = ""


def profile_xml_paths(bronze: DataFrame) -> DataFrame:
    """Count occurrences, documents and maximum siblings for each element and attribute path."""
    schema = "xml_path string, occurrences bigint, siblings int"
    return (
        visit_documents(bronze, _count_paths, schema)
        .groupBy("xml_path")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("documents"),
            F.max("siblings").alias("max_siblings"),
        )
    )


def _count_paths(root: Element) -> Iterator[tuple]:
    paths, max_siblings = [], {}
    for path, element, position in descendants(root):
        paths.append(path)
        paths += [f"{path}/@{name}" for name in get_attribute_names(element)]
        if position > max_siblings.get(path, 1):
            max_siblings[path] = position
    return (
        (path, count, max_siblings.get(path, 1))
        for path, count in Counter(paths).items()
    )


def detect_path_drift(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Find element paths that a sender used only before ``cutoff``, or only on or after it.

    Senders are excluded unless they have parsable loads in both periods.
    """
    is_before_cutoff = col("load_datetime") < cutoff
    path_usage = materialize(
        visit_documents(
            bronze.withColumn("sender", sender(col("file_path"))),
            _collect_paths,
            "xml_path string",
        )
        .groupBy("sender", "xml_path")
        .agg(
            count_if(is_before_cutoff).alias("old"),
            count_if(~is_before_cutoff).alias("new"),
            F.min("load_datetime").alias("first_seen"),
            F.max("load_datetime").alias("last_seen"),
        )
    )
    old_count, new_count = col("old"), col("new")
    in_both_periods = (old_count > 0) & (new_count > 0)
    senders = path_usage.filter((col("xml_path") == _ROOT_PATH) & in_both_periods)
    totals = senders.select("sender", struct(old_count, new_count).alias("total"))
    return join_on(path_usage.filter(~in_both_periods), totals, ["sender"]).select(
        "sender",
        "xml_path",
        when(old_count > 0, "vanished").otherwise("appeared").alias("drift"),
        when(old_count > 0, col("total.old"))
        .otherwise(col("total.new"))
        .alias("period_loads"),
        (old_count + new_count).alias("loads_with"),
        "first_seen",
        "last_seen",
    )


def _collect_paths(root: Element) -> set[tuple]:
    return {(_ROOT_PATH,), *((path,) for path, _, _ in descendants(root))}


def count_code_mentions(bronze: DataFrame) -> DataFrame:
    """Count elements per code system, code and load, and flag codes that occur in the body."""
    schema = "code_system string, code string, mentions bigint, in_body boolean"
    mentions = visit_documents(bronze, _count_coded_elements, schema)
    return mentions.select("code_system", "code", "load_id", "mentions", "in_body")


def _count_coded_elements(root: Element) -> Iterator[tuple]:
    def count_codes(base_path: str) -> Counter:
        elements = root.iterfind(f"{base_path}//*[@codeSystem]")
        return Counter(
            (read_literal(e, "@codeSystem"), read_literal(e, "@code")) for e in elements
        )

    body_codes = count_codes("component/structuredBody")
    return (
        (*code, count, code in body_codes)
        for code, count in count_codes(".").items()
        if all(code)
    )


def xml_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' actual structure, which may differ from what extraction assumes."""
    return profile_xml_paths(read_documents(spark, data_dir))


def sender_schema_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Find elements that a sender started or stopped sending, a sign that its export changed."""
    return detect_path_drift(read_documents(spark, data_dir), cutoff)


def coded_element_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from codes to the loads that contain them."""
    # A sort scans its input twice, so materialize the parsed mentions first. Including load_id in
    # the sort key spreads a common code over many files, while lookups still skip files without it.
    mentions = materialize(count_code_mentions(read_documents(spark, data_dir)))
    index = mentions.orderBy("code", "code_system", "load_id")
    path = output or new_scratch_path(spark, "code_index")
    return overwrite_table(
        index, path, "Loads by the codes they mention", quality="gold"
    )
