"""A star schema for reporting: one fact table and dimensions with stable surrogate keys."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, isnotnull, lit, when

from chartlake import model
from chartlake.gold import GOLD_TAGS, GOLD_MONTHLY_OPTIONS, union_as_items
from chartlake.operators.keyed import join_on
from chartlake.operators.ordered import sum_before, add_window_columns
from chartlake.plans.changes.merges import split_by_arrival
from chartlake.sources.datasets import read_table
from chartlake.sources.merged_table import KeyedTable
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.table import Table

# Natural key columns of each dimension.
DIMENSIONS = {
    "patient": model.PATIENT_KEY,
    "org": ("author_org",),
    "code": ("item_code",),
}
FACT_KEY = ("gold_table", "title", "document_date", "org_key", "item_id")
_CODE_COLUMNS = ("item_code", "code_kind", "code_name")
_MEASURES = ("data_type", "item_date", "obs_value", "obs_unit", "item_status")


class Warehouse:
    """Manages the ``facts``, ``patient_dimension``, ``org_dimension`` and ``code_dimension`` tables."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.dimensions = {
            name: Table(
                spark,
                f"{root_dir}/{name}_dimension",
                f"One row per {name}_key",
                GOLD_TAGS,
            )
            for name in DIMENSIONS
        }
        comment = "Current observations and procedures"
        self.facts = KeyedTable(
            spark,
            f"{root_dir}/facts",
            FACT_KEY,
            model.FEED_SEQUENCE,
            comment=comment,
            **GOLD_MONTHLY_OPTIONS,
        )

    def load(self, items: DataFrame, catalog: DataFrame, load_id: int) -> None:
        """Insert new dimension members from the change rows, then upsert the rows as facts.

        Dimensions are written first to preserve referential integrity. The load is skipped unless
        ``load_id`` is greater than the last committed batch ID. A row with a null in a dimension's
        natural key maps to that dimension's unknown member.
        """
        if load_id <= self.facts.commit().batch_id:
            return
        has_patient_key = forall(
            array(*map(isnotnull, model.PATIENT_KEY)), lambda not_null: not_null
        )
        items = items.withColumns(
            {name: when(has_patient_key, col(name)) for name in model.PATIENT_KEY}
        )
        code_attributes = catalog.select("code", "kind", "display_name").toDF(
            *_CODE_COLUMNS
        )
        facts = items
        for name, natural_key in DIMENSIONS.items():
            members = items.select(*natural_key).distinct()
            if name == "code":
                members = members.join(code_attributes, "item_code", "left")
            self._add_members(name, members)
            key_lookup = (
                self.dimensions[name].read().select(f"{name}_key", *natural_key)
            )
            facts = join_on(facts, key_lookup, natural_key)
        fact_columns = (
            *FACT_KEY,
            *model.FEED_SEQUENCE,
            "patient_key",
            "code_key",
            *_MEASURES,
        )
        self.facts.append(facts.select(*fact_columns), batch_id=load_id)

    def report(self) -> DataFrame:
        """Return the fact table joined to all dimensions."""
        facts = self.facts.read()
        for name, dimension in self.dimensions.items():
            facts = facts.join(dimension.read(), f"{name}_key")
        return facts

    def _add_members(self, name: str, members: DataFrame) -> None:
        """Append new members with sequential surrogate keys.

        Keys continue from the stored row count, which is safe because members are never deleted.
        """
        table = self.dimensions[name]
        surrogate_key = f"{name}_key"
        natural_key = DIMENSIONS[name]
        table.create(
            members.select(lit(0).cast("bigint").alias(surrogate_key), "*").schema
        )
        latest_commit = table.commit()
        new_members = join_on(
            members, table.read().select(*natural_key), natural_key, "left_anti"
        )
        new_members = new_members.withColumn(
            "first", lit(latest_commit.base_rows + latest_commit.appended_rows + 1)
        )
        numbered = add_window_columns(
            new_members, ["first"], natural_key, earlier=sum_before(lit(1))
        )
        table.append(
            numbered.selectExpr(f"first + earlier AS {surrogate_key}", *members.columns)
        )


def warehouse_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load both feeds into a star schema in two batches split at ``cutoff``; return the joined facts."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    feeds = [
        read_table(spark, data_dir, name)
        for name in ("observation_feed", "procedure_feed")
    ]
    for load_id, changes in enumerate(
        zip(*[split_by_arrival(feed, cutoff) for feed in feeds])
    ):
        warehouse.load(
            union_as_items(*changes),
            read_table(spark, data_dir, "code_catalog"),
            load_id,
        )
    dimension_columns = [
        name for table in warehouse.dimensions.values() for name in table.read().columns
    ]
    return warehouse.report().select(
        "gold_table", "change_id", "data_type", "item_date", *dimension_columns
    )
