"""Medallion pipeline: landing folder to raw bronze, parsed silver and two keyed gold tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    dense_rank,
    lit,
)
from pyspark.sql.types import StructType

from chartlake import model
from chartlake.documents.flatten import (
    ROW_POSITION_COLUMNS,
    flat_observations,
    flat_procedures,
)
from chartlake.documents.readers import SILVER_READER, AnyShapeReader, SilverReader
from chartlake.functions.xml_variant import CORRUPT_RECORD
from chartlake.session import configure_for_xml
from chartlake.sources.catalog import keep_view_current
from chartlake.sources.files import Location
from chartlake.sources.landing import (
    BRONZE_SCHEMA,
    FILE_VERSION_COLUMNS,
    read_new_files,
)
from chartlake.sources.merged_table import KeyedTable
from chartlake.sources.scratch import temporary_steps
from chartlake.sources.table import Table, Transform
from chartlake.streaming import flow
from chartlake.streaming.flow import Flow

_PROCESSING_TIME_COLUMNS = ("load_datetime", "insert_date")


class Lake:
    """The bronze, silver and two gold tables under ``root``, and the flows between them.

    Gold keeps the row from the latest file version for each key. Ties are broken by the greater
    ``load_key``, the bronze column that distinguishes loads with the same timestamp, then by the
    later position in the document. Gold stores these tie-breakers, so the result does not depend
    on how rows were batched.

    ``any_shape`` selects a separate pair of gold tables that retain all items regardless of
    document structure or duplicate ids, and preserve leading zeros and partial timestamps. They
    read from bronze because silver has already dropped the leading zeros. ``on_write`` is called
    with the table after each committed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        load_key: str = "rel_path",
        any_shape: bool = False,
        on_write: Callable[[Table], None] | None = None,
    ):
        self.spark = configure_for_xml(spark)
        self.root = root
        self._databases = Location(spark, f"{root}/databases")
        self.any_shape = any_shape
        self.load = ("file_modification_time", load_key)
        self._tie_breakers = (load_key, *ROW_POSITION_COLUMNS)

        def handle_write(table: Table) -> None:
            self._update_names(table)
            if on_write:
                on_write(table)

        def table_args(name: str, quality: str, comment: str) -> dict:
            suffix = "_any_shape" if any_shape and quality == "gold" else ""
            options = {
                "comment": comment,
                "tags": {"quality": quality},
                "on_write": handle_write,
            }
            return {"spark": spark, "path": f"{root}/{name}{suffix}", **options}

        self.bronze = Table(
            **table_args("bronze", "bronze", "Clinical XML files, one row per version")
        )
        self.silver = Table(
            **table_args("silver", "silver", "Parsed documents, and corrupt texts")
        )
        self.observations = KeyedTable(
            keys=model.FULL_OBSERVATION_KEY if any_shape else model.OBSERVATION_KEY,
            sequence=(*self.load, *ROW_POSITION_COLUMNS),
            by_month="document_date",
            stamps=["insert_date"],
            **table_args(
                model.OBSERVATIONS,
                "gold",
                "Current vitals, labs, medications and allergies",
            ),
        )
        self.procedures = KeyedTable(
            keys=model.FULL_PROCEDURE_KEY if any_shape else model.PROCEDURE_KEY,
            sequence=(*self.load, *ROW_POSITION_COLUMNS),
            by_month="document_date",
            **table_args(model.PROCEDURES, "gold", "Current procedures"),
        )
        self.tables = (self.bronze, self.silver, self.observations, self.procedures)
        self.erased = Table(
            spark, f"{root}/erased", "Loads that must never be loaded again"
        )

        def build_gold_flow(transform: Transform, table: KeyedTable) -> Flow:
            source = self.bronze if any_shape else self.silver
            return Flow(
                source, transform, table, partial(self._numbered_items, table.keys)
            )

        self.silver_flow = Flow(self.bronze, SILVER_READER.parse, self.silver)
        self.observation_flow = build_gold_flow(
            self._observation_rows, self.observations
        )
        self.procedure_flow = build_gold_flow(self._procedure_rows, self.procedures)
        self.gold_flows = (self.observation_flow, self.procedure_flow)

    def refresh(self, input_dir: str | None = None, overwrites: bool = True) -> None:
        """Incrementally update all layers from a landing folder."""
        self.ingest(input_dir, overwrites)
        self.propagate()

    def ingest(self, input_dir: str | None = None, overwrites: bool = True) -> None:
        """Append new files to bronze, and re-ingest overwritten files if ``overwrites`` is set.

        ``input_dir`` defaults to the ``spark.chartlake.inputPath`` setting. Progress is tracked in
        the tables themselves, so an interrupted load resumes with the remaining files.
        """
        loaded_files = None
        if self.bronze.version():
            loaded_files = self.loaded().select(
                *FILE_VERSION_COLUMNS[: 2 if overwrites else 1]
            )
        with temporary_steps():
            for batch_df in read_new_files(self.spark, input_dir, loaded_files):
                self.bronze.append(batch_df)
        self.bronze.create(StructType.fromDDL(BRONZE_SCHEMA))

    def loaded(self) -> DataFrame:
        """Return all past loads, including deleted or erased ones so they are never re-ingested."""
        loads = self.bronze.ever_written().select(*self.load)
        return loads.unionByName(self.erased.read()) if self.erased.version() else loads

    def propagate(self) -> None:
        """Propagate bronze appends to silver and gold. Updates and deletes are not propagated."""
        flow.run_flows(self.silver_flow)
        for gold_flow in self.gold_flows:
            # Erasure removes appended files, so a new table cannot replay them from the beginning.
            if not gold_flow.target.version() and self.erased.version():
                gold_flow.rebuild()
        flow.run_flows(*self.gold_flows)
        for table in self.tables:
            self._update_names(table)

    def full_refresh(self) -> None:
        """Rebuild silver and gold from the current bronze; incremental runs resume from there."""
        self.silver_flow.rebuild()
        flow.rebuild(*self.gold_flows)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read a table's user-facing columns, which exclude the gold tie-breakers."""
        return table.read(version).select(*self._visible_columns(table))

    def changes(self, table: Table, after: int, until: int | None = None) -> DataFrame:
        """Return a table's inserts, updates and deletes since version ``after``."""
        keys = table.keys if isinstance(table, KeyedTable) else self.load
        until = table.version() if until is None else until
        changes_df = table.changes(
            after, until, keys, (*_PROCESSING_TIME_COLUMNS, *self._tie_breakers)
        )
        return changes_df.select("change_type", *self._visible_columns(table))

    def describe(self) -> DataFrame:
        """Return one row per table with its quality tag, comment, version and size."""

        def describe_table(table: Table) -> DataFrame:
            head = table.commit()
            return table.read(head.version).agg(
                lit(table.name).alias("table_name"),
                lit(head.tags["quality"]).alias("quality"),
                lit(head.comment).alias("comment"),
                lit(head.version).alias("version"),
                lit(len(self._visible_columns(table))).alias("column_count"),
                count("*").alias("row_count"),
            )

        return reduce(DataFrame.unionByName, map(describe_table, self.tables))

    def sizes(self) -> DataFrame:
        """Return the current row counts as a single row, for reconciliation between layers."""
        silver_df = self.silver.read()
        metric_dfs = {
            "bronze_rows": self.bronze.read(),
            "silver_rows": silver_df,
            "corrupt_rows": silver_df.filter(col(CORRUPT_RECORD).isNotNull()),
            "observation_keys": self.observations.read(),
            "procedure_keys": self.procedures.read(),
        }
        tagged_dfs = [
            df.select(lit(name).alias("counted")) for name, df in metric_dfs.items()
        ]
        counts = [count_if(col("counted") == name).alias(name) for name in metric_dfs]
        return reduce(DataFrame.unionByName, tagged_dfs).agg(*counts)

    def rows_per_file(self) -> DataFrame:
        """Count ``stored_rows`` by ``layer_table``, file name and modification time."""
        file_key = ("file_name", "file_modification_time")
        dfs = [
            t.read().select(lit(t.name).alias("layer_table"), *file_key)
            for t in self.tables
        ]
        grouped = reduce(DataFrame.unionByName, dfs).groupBy("layer_table", *file_key)
        return grouped.agg(count("*").alias("stored_rows"))

    def register(self, database: str) -> None:
        """Register the four tables as views in a catalog database, creating it if needed.

        The registration is persisted in the lake, so every later write, from any process, points
        the table's view at the newly committed version.
        """
        (self._databases / database).make_folder()
        for table in self.tables:
            self._update_names(table)

    def _update_names(self, table: Table) -> None:
        for folder in (self._databases / "*").matches() if table.version() else []:
            keep_view_current(
                table, folder.rpartition("/")[2], self._visible_columns(table)
            )

    def _numbered_items(self, key_columns: tuple[str, ...], df: DataFrame) -> DataFrame:
        """Number the items that share an id in a document. An item with two rows counts once."""
        if not self.any_shape:
            return df
        is_second_row = col("data_type").isin(
            model.LAB_RESULTS, model.SURGICAL_PROCEDURE
        )
        id_window = Window.partitionBy(*self.load, *key_columns[:-1])
        rank_window = id_window.orderBy(
            "component_no", col("item_no") - is_second_row.cast("int")
        )
        return df.withColumn(model.OCCURRENCE_COLUMN, dense_rank().over(rank_window))

    def _visible_columns(self, table: Table) -> list[str]:
        hidden_columns = self._tie_breakers if isinstance(table, KeyedTable) else ()
        return [
            name for name in table.commit().row_type.names if name not in hidden_columns
        ]

    def _observation_rows(self, documents: DataFrame) -> DataFrame:
        flat_df = self._flat_rows(documents, flat_observations, "obs")
        return flat_df.withColumn("insert_date", current_timestamp())

    def _procedure_rows(self, documents: DataFrame) -> DataFrame:
        return self._flat_rows(documents, flat_procedures, "proc")

    def _flat_rows(
        self, documents: DataFrame, flatten: Callable[..., DataFrame], prefix: str
    ) -> DataFrame:
        columns = {"obs": model.OBSERVATION_COLUMNS, "proc": model.PROCEDURE_COLUMNS}[
            prefix
        ]
        if self.any_shape:
            columns = (*columns, f"{prefix}_id_extension")
            reader = AnyShapeReader(columns)
            flat_df = flatten(reader.parse(documents), reader)
        else:
            flat_df = flatten(documents, SilverReader(columns))
        return flat_df.select(*columns, *self._tie_breakers)
