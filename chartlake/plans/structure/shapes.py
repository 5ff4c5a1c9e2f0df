"""Profile how senders structure header elements and sections."""

import operator
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    to_variant_object,
    transform,
    when,
)

from chartlake.documents.parse import (
    parse_literal_documents,
    parse_documents,
    visit_documents,
)
from chartlake.documents.paths import (
    BODY_COMPONENTS,
    HEADER_PATHS,
    PATIENT_ROLE,
    SECTION_PATHS,
    TOP_SECTIONS,
)
from chartlake.functions.values import sender
from chartlake.functions.xml_struct import (
    every,
    to_field_name,
    occurs_exactly_once,
    literal,
    parse_plain_tree,
    prefix_paths,
)
from chartlake.functions.xml_variant import (
    is_repeated,
    is_structured,
    plain,
    get_subtree,
    variant_tree,
)
from chartlake.functions.xml_walk import read_literal
from chartlake.model import LOAD_SEQUENCE
from chartlake.operators.keyed import join_on, latest_per_key
from chartlake.sources.datasets import read_documents
from chartlake.sources.scratch import materialize

PROFILED_PATHS = (
    "title",
    "effectiveTime",
    "author",
    f"{PATIENT_ROLE}/addr",
    HEADER_PATHS["patient_street"],
    HEADER_PATHS["patient_zip"],
    HEADER_PATHS["patient_first_name"],
    BODY_COMPONENTS,
)
# The outermost profiled paths. Body components are projected to a single attribute, which is
# enough to count them without parsing their content.
_PROJECTED_PATHS = [
    f"{path}/@nullFlavor" if path == BODY_COMPONENTS else path
    for path in PROFILED_PATHS
    if not any(path.startswith(f"{other}/") for other in PROFILED_PATHS)
]


def outline_tree(text: Column) -> Column:
    """Parse XML into a pruned VARIANT that preserves the shapes of the profiled paths.

    This skips type inference, the parser's slowest step, for content that affects no shape. The
    content of a single body component does affect its shape, so those documents are fully parsed.
    """

    def to_pruned_variant(tree: Column) -> Column:
        can_prune = tree.isNotNull() & ~occurs_exactly_once(tree, BODY_COMPONENTS)
        return when(can_prune, _to_variant(tree, _PROJECTED_PATHS))

    pruned_tree = transform(
        array(parse_plain_tree(text, _PROJECTED_PATHS)), to_pruned_variant
    )[0]
    return coalesce(pruned_tree, variant_tree(text))


def _to_variant(element: Column, paths: Sequence[str]) -> Column:
    """Convert the given paths of a plain tree to VARIANT, using arrays only for repeated elements."""

    def unwrap_singleton(nodes: Column) -> Column:
        return when(array_size(nodes) == 1, nodes[0]).otherwise(nodes.cast("variant"))

    def build_map_entry(step: str) -> Column:
        field = element[to_field_name(step)]
        subpaths = [
            path.partition("/")[2] for path in paths if path.startswith(f"{step}/")
        ]
        if step.startswith("@"):
            value = field.cast("variant")
        else:
            children = (
                transform(field, lambda child: _to_variant(child, subpaths))
                if subpaths
                else field
            )
            value = transform(array(children), unwrap_singleton)[0]
        return when(field.isNotNull(), struct(lit(to_field_name(step)), value))

    steps = dict.fromkeys(path.partition("/")[0] for path in paths)
    return to_variant_object(
        map_from_entries(array_compact(array(*map(build_map_entry, steps))))
    )


def shape(tree: Column, path: str) -> Column:
    """Classify the shape of the element at ``path``; only a ``scalar`` reads cleanly with ``plain``."""
    steps = path.split("/")
    ancestor_paths = ["/".join(steps[:length]) for length in range(1, len(steps))]
    has_repeated_ancestor = reduce(
        operator.or_, [is_repeated(tree, p) for p in ancestor_paths], lit(False)
    )
    return (
        when(has_repeated_ancestor, "unreachable")
        .when(is_repeated(tree, path), "array")
        .when(get_subtree(tree, path).isNull(), "absent")
        .when(get_subtree(tree, f"{path}/@nullFlavor").isNotNull(), "null_flavor")
        .when(is_structured(tree, path), "object")
        .when(plain(tree, path).isNull(), "empty")
        .otherwise("scalar")
    )


def profile_element_shapes(silver: DataFrame) -> DataFrame:
    """Count documents per sender, profiled element and shape."""
    tree = col("parsed_xml")
    shapes = silver.filter(tree.isNotNull()).select(
        sender(col("file_path")).alias("sender"),
        *[shape(tree, path).alias(path.rpartition("/")[2]) for path in PROFILED_PATHS],
    )
    unpivoted = shapes.unpivot("sender", None, "element_name", "shape")
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("documents"))


def count_sections_per_organisation(bronze: DataFrame) -> DataFrame:
    """Count sections per organisation and section code, using each file's latest parsable load."""
    author_path = HEADER_PATHS["author_org"]
    code_path = SECTION_PATHS["section_code"]
    documents = parse_literal_documents(
        bronze, [author_path, *prefix_paths(TOP_SECTIONS, [code_path, "entry"])]
    )
    section_summaries = transform(
        every(col("document"), TOP_SECTIONS),
        lambda section: struct(
            literal(section, code_path).alias("section_code"),
            size(every(section, "entry")).alias("entries"),
        ),
    )
    loads = documents.select(
        "file_path",
        *LOAD_SEQUENCE,
        literal(col("document"), author_path).alias("author_org"),
        section_summaries.alias("outline"),
    )
    latest_loads = materialize(latest_per_key(loads, ["file_path"], LOAD_SEQUENCE))
    sections = latest_loads.select("author_org", "load_id", inline("outline"))
    counts = sections.groupBy("author_org", "section_code").agg(
        count("*").alias("sections"),
        count_if(col("entries") == 0).alias("empty_sections"),
        F.sum("entries").alias("entries"),
        count_distinct("load_id").alias("files"),
    )
    with_totals = join_on(
        counts, latest_loads.groupBy("author_org").count(), ["author_org"]
    )
    return with_totals.withColumn("file_share", col("files") / col("count")).drop(
        "count"
    )


def flatten_section_tree(bronze: DataFrame) -> DataFrame:
    """Return one row per section at any depth; a section without a code inherits its parent's."""
    schema = "numbers array<int>, section_title string, effective_code string, descendants int"
    return visit_documents(bronze, _walk_nested_sections, schema).select(
        "load_id",
        array_join(col("numbers").cast("array<string>"), ".").alias("section_path"),
        size("numbers").alias("depth"),
        "section_title",
        "effective_code",
        "descendants",
    )


def _walk_nested_sections(root: Element) -> Iterator[tuple]:
    visited, stack = [], [((), None, root)]
    while stack:
        section_path, code, parent = stack.pop()
        sections = parent.iterfind(
            "component/section" if section_path else TOP_SECTIONS
        )
        for position, section in enumerate(sections, 1):
            effective_code = (
                read_literal(section, SECTION_PATHS["section_code"]) or code
            )
            visited.append(((*section_path, position), effective_code, section))
            stack.append(visited[-1])
    # Parents are visited before their children, so iterate in reverse to count bottom-up.
    descendant_counts = Counter()
    for section_path, code, section in reversed(visited):
        descendant_counts[section_path[:-1]] += descendant_counts[section_path] + 1
        yield section_path, read_literal(
            section, SECTION_PATHS["section_title"]
        ), code, descendant_counts[section_path]


def element_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which senders repeat, add structure to or omit the header elements extraction needs."""
    return profile_element_shapes(
        parse_documents(read_documents(spark, data_dir), outline_tree)
    )


def section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sections each organisation currently sends and how many are empty."""
    return count_sections_per_organisation(read_documents(spark, data_dir))


def nested_section_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's section hierarchy, including subsections that extraction skips."""
    return flatten_section_tree(read_documents(spark, data_dir))
