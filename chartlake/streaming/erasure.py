"""Erase patient data from every layer of a lake. Source files remain in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartlake.documents.edits import DELETE, edited_loads
from chartlake.documents.flatten import add_header_columns
from chartlake.documents.readers import PlainReader
from chartlake.functions.xml_variant import CORRUPT_RECORD
from chartlake.model import DOCUMENT_KEY, PATIENT_KEY
from chartlake.operators.keyed import join_on
from chartlake.sources.scratch import materialize_lookup, materialize, temporary_steps
from chartlake.streaming.flow import Flow, run_flows, run_concurrently
from chartlake.streaming.lake import Lake


def find_patients_of_deleted_loads(
    bronze_df: DataFrame, edits_df: DataFrame
) -> DataFrame:
    """Return the distinct patient keys of the parsable loads that have a DELETE edit."""
    reader = PlainReader(PATIENT_KEY)
    deletes_df = edits_df.filter(col("edit_kind") == DELETE)
    documents_df = reader.parse(
        edited_loads(bronze_df.select("load_id", "value"), deletes_df)
    )
    return (
        add_header_columns(documents_df, reader)
        .select(*PATIENT_KEY)
        .dropna()
        .distinct()
    )


def erase_patients(lake: Lake, patients_df: DataFrame) -> list[str]:
    """Erase the patients' loads and any corrupt loads with the same paths, including all history.

    The loads are first recorded as erased, so a refresh cannot re-ingest them. Bronze and silver
    then rewrite only the files that contain them. Gold is rebuilt without their rows, restoring
    from silver any rows they had overwritten. Every step is idempotent, so rerunning completes an
    interrupted erasure and has no effect after a completed one.

    The library removes only files written by this ``lake`` instance. The returned paths are
    obsolete files from other runs: **the erasure is not complete until the caller removes them.**
    """
    lake.propagate()
    alternate_flows = Lake(
        lake.spark, lake.root, any_shape=not lake.any_shape
    ).gold_flows
    existing_alternate_flows = [
        flow for flow in alternate_flows if flow.target.version()
    ]
    run_flows(*existing_alternate_flows)
    gold_flows = [*lake.gold_flows, *existing_alternate_flows]

    load_key = list(lake.load)
    silver_df = lake.silver.read()
    load_to_patient_df = add_header_columns(silver_df).select(*load_key, *PATIENT_KEY)
    patient_loads_df = materialize(
        load_to_patient_df.join(
            materialize_lookup(patients_df), list(PATIENT_KEY)
        ).select(*load_key)
    )
    corrupt_df = silver_df.filter(col(CORRUPT_RECORD).isNotNull()).select(*load_key)
    to_erase_df = patient_loads_df.unionByName(
        corrupt_df.join(patient_loads_df, "rel_path", "left_semi")
    )
    # Also record loads deleted by an edit: they exist only in the history about to be purged.
    retained_df = lake.bronze.read().select(*load_key).subtract(to_erase_df)
    lake.erased.create(to_erase_df.schema)
    lake.erased.append(lake.loaded().subtract(retained_df).subtract(lake.erased.read()))

    erased_df = materialize_lookup(lake.erased.read())

    def drop_erased(df: DataFrame) -> DataFrame:
        return df.join(erased_df, load_key, "left_anti").select(*df.columns)

    def erase_from_gold(flow: Flow) -> None:
        unmerged_df = flow.target.unmerged()
        to_delete_df = unmerged_df.join(erased_df, load_key, "left_semi")
        if to_delete_df.isEmpty():
            return
        if flow.source.path == lake.silver.path:
            _rebuild_gold_table(flow, drop_erased(unmerged_df), to_delete_df)
        else:
            flow.rebuild()

    layers = (lake.bronze, lake.silver)
    run_concurrently(
        lake.spark, lambda table: table.rewrite(erased_df, drop_erased), layers
    )
    run_concurrently(lake.spark, erase_from_gold, gold_flows)
    tables = [lake.bronze, lake.silver, *(flow.target for flow in gold_flows)]
    return [path for table in tables for path in table.remove_obsolete()]


def _rebuild_gold_table(
    flow: Flow, retained_df: DataFrame, to_delete_df: DataFrame
) -> None:
    """Rebuild a gold table from ``retained_df`` and the rows that ``to_delete_df`` had overwritten.

    A row only overwrites rows with the same ``DOCUMENT_KEY``, so no other load is flattened again.
    """
    version = flow.source.version()
    silver_df = flow.source.read(version)
    with temporary_steps():
        document_keys_df = materialize_lookup(
            to_delete_df.select(*DOCUMENT_KEY).distinct()
        )
        affected_loads_df = join_on(
            add_header_columns(silver_df), document_keys_df, DOCUMENT_KEY, "left_semi"
        )
        restored_df = flow.finish(
            flow.transform(affected_loads_df.select(*silver_df.columns))
        )
        flow.target.replace(
            retained_df.unionByName(restored_df), source_version=version
        )
