"""Roll up row and patient counts to every level of the code hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from chartlake.gold import read_current_items, count_rows_per_table
from chartlake.model import PATIENT_KEY
from chartlake.operators.graph import find_ancestors
from chartlake.sources.datasets import read_table


def roll_up_codes(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the codes, gold rows and distinct patients in each catalog code's subtree."""
    edges = catalog.select("code", "parent_code").toDF("node", "parent")
    ancestors = find_ancestors(edges).toDF("item_code", "code")
    per_patient = items.groupBy("item_code", *PATIENT_KEY).agg(*count_rows_per_table())
    usage_counts = (
        per_patient.join(ancestors, "item_code")
        .groupBy("code")
        .agg(
            F.sum("observation_rows").alias("observation_rows"),
            F.sum("procedure_rows").alias("procedure_rows"),
            count_distinct(*PATIENT_KEY).alias("patients"),
        )
    )
    subtree_sizes = ancestors.groupBy("code").agg(count("*").alias("codes_covered"))
    return subtree_sizes.join(usage_counts, "code", "left").fillna(0)


def code_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold rows and patients for each code and code group, at any depth."""
    return roll_up_codes(
        read_current_items(spark, data_dir), read_table(spark, data_dir, "code_catalog")
    )
