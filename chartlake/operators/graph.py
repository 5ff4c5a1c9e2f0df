"""Root finding, ancestor lookup and connected components in a logarithmic number of iterations.

Each iteration joins materialized tables, which keeps lineage short and lets adaptive query
execution (AQE) split the skewed partitions caused by nodes with a high in-degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from chartlake.sources.scratch import materialize, materialize_with_metrics


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve (``node``, ``parent``) links to (``node``, ``root``, ``depth``) by pointer jumping.

    Each node has at most one parent, and roots have none. Roots and nodes whose path enters a
    cycle are omitted. Each iteration doubles the length of every unresolved path.
    """
    active_paths = parent_links.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("ended"),
    )
    resolved_paths = active_paths.limit(0)
    while True:
        next_hops = resolved_paths.unionByName(active_paths).select(
            col("node").alias("root"), struct("root", "depth", "ended").alias("onward")
        )
        extended_paths = active_paths.join(next_hops, "root", "left").select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        extended_paths, metrics = materialize_with_metrics(
            extended_paths, total=count("*"), ended=count_if("ended")
        )
        resolved_paths = resolved_paths.unionByName(extended_paths.filter("ended"))
        # The shortest active path to a root always resolves, so no progress means only cycles remain.
        if metrics["ended"] in (0, metrics["total"]):
            return resolved_paths.drop("ended")
        active_paths = extended_paths.filter("NOT ended")


def find_ancestors(parent_links: DataFrame) -> DataFrame:
    """Return all (``node``, ``ancestor``) pairs of a hierarchy, including each node with itself.

    ``parent_links`` has one (``node``, ``parent``) row per node. Traversal stops at a null or
    unknown parent, and cycle members are listed once. A node's ancestors are held in one array.
    """
    paths = parent_links.select(
        "node", array("node").alias("line"), col("parent").alias("next")
    )
    while True:
        ancestor_paths = paths.select(
            col("node").alias("next"), struct("line", "next").alias("above")
        )
        merged_path = array_union("line", coalesce("above.line", array()))
        next_node = when(
            ~array_contains(merged_path, col("above.next")), col("above.next")
        )
        extended_paths = paths.join(ancestor_paths, "next", "left").select(
            "node", merged_path.alias("line"), next_node.alias("next")
        )
        paths, metrics = materialize_with_metrics(extended_paths, open=count("next"))
        if metrics["open"] == 0:
            return paths.select("node", explode("line").alias("ancestor"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges (``a``, ``b``) with the smallest node in its component.

    Returns (``node``, ``component``), omitting each component's smallest node. Each iteration
    links nodes to their smallest neighbour and contracts the resulting trees to their roots.
    """
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    while True:
        non_loop_edges = edges.filter(col("a") != col("b"))
        oriented_edges = non_loop_edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            oriented_edges.distinct(), edges=count("*")
        )
        if metrics["edges"] == 0:
            return labels
        parent_links = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(materialize(parent_links)).select(
            "node", col("root").alias("component")
        )
        labels = _relabel(labels, "component", roots).unionByName(roots)
        edges = _relabel(_relabel(edges, "a", roots), "b", roots)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
