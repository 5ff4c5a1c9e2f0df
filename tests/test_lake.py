"""End-to-end tests from landing to gold, covering overwrites, crashes, edits and full refreshes."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from chartlake import model
from chartlake.sources.files import Location
from chartlake.sources.landing import INPUT_PATH_SETTING, read_new_files
from chartlake.streaming.lake import Lake
from tests.support import cda
from tests.support.cda import at
from tests.support.compare import apply_changes, rows, collect_row_counts
from tests.support.stops import SimulatedCrash, stopping


def report(blood_pressure, title="Summary"):
    readings = cda.organizer(cda.result("r1", blood_pressure), cda.result("r2", "80"))
    return cda.document(
        cda.section(readings), cda.section(cda.procedure()), title=title
    )


def read_blood_pressures(lake):
    pressure_df = lake.read(lake.observations).filter("obs_id = 'r1'")
    return sorted(
        collect_row_counts(pressure_df.select("title", "obs_value")).elements()
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return str(landing_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.mark.parametrize("overwrites", [True, False])
def test_ingests_whole_files_with_metadata(lake, landing, settings, overwrites):
    contents = {
        "a.xml": "<r>é\r\n</r>\n",
        "north/deep/er/b+1 %20.xml": "not XML",
        "s/c.xml": "<r/>",
    }
    for path, text in {**contents, "north/empty.xml": ""}.items():
        cda.write_landing_file(landing, path, text, at(days=-400))
    with settings({INPUT_PATH_SETTING: landing}):
        lake.ingest(overwrites=overwrites)
        lake.ingest(overwrites=overwrites)
    assert rows(lake.bronze.read().drop("load_datetime").orderBy("rel_path")) == [
        {
            "rel_path": path,
            "value": text,
            "file_path": f"file:{landing}/{path}",
            "file_name": os.path.basename(path),
            "file_size": len(text.encode()),
            "file_block_start": 0,
            "file_block_length": len(text.encode()),
            "file_modification_time": at(days=-400),
        }
        for path, text in contents.items()
    ]


@pytest.mark.parametrize(
    "overwrites, loaded", [(True, "first newer older"), (False, "first")]
)
def test_overwritten_file_is_reingested_if_modification_time_is_unseen(
    lake, landing, overwrites, loaded
):
    for text, day in (("first", 5), ("newer", 6), ("older", 1), ("known", 5)):
        cda.write_landing_file(landing, "north/a.xml", text, at(days=day))
        lake.ingest(landing, overwrites)
    assert sorted(row.value for row in lake.bronze.read().collect()) == loaded.split()


@pytest.mark.parametrize("overwrites", [True, False])
def test_ingests_all_files_despite_special_names_paging_and_batching(
    lake, landing, monkeypatch, overwrites
):
    for limit_name in ("FILES_PER_PAGE", "FILES_PER_GROUP", "HIDDEN_FILES_PER_GROUP"):
        monkeypatch.setattr(f"chartlake.sources.landing.{limit_name}", 2)
    paths = [
        "s/_b.xml",
        "_north/c.xml",
        ".d",
        "e._COPYING_",
        "f[1]*{,}?.xml",
        "g=1/12:30.xml.gz",
    ]
    paths += ["h[2] 12:30.xml", "i\\j.xml"]
    for path in paths:
        cda.write_landing_file(landing, path, path, at())
    cda.write_landing_file(landing, "slow.xml", "", at())
    lake.ingest(landing, overwrites)
    cda.write_landing_file(landing, "slow.xml", "slow.xml", at())
    lake.ingest(landing, overwrites)
    ingested = collect_row_counts(lake.bronze.read().select("rel_path", "value"))
    assert ingested == Counter((path, path) for path in [*paths, "slow.xml"])


def test_skips_files_modified_or_deleted_after_listing(spark, landing, monkeypatch):
    cda.write_landing_file(landing, "same.xml", "same", at())
    listing = list(Location(spark, landing).filled_files())
    for name in ("changed.xml", "_changed.xml"):
        cda.write_landing_file(landing, name, "newer", at(days=1))
    for name in ("changed.xml", "_changed.xml", "gone.xml", "_gone.xml"):
        listing.append((f"file:{landing}/{name}", listing[0][1]))
    monkeypatch.setattr(Location, "filled_files", lambda _: listing)
    batches = read_new_files(spark, landing)
    assert [row["value"] for batch_df in batches for row in rows(batch_df)] == ["same"]


def test_supports_storage_accessible_only_through_spark_session(
    spark, tmp_path, landing
):
    mount_key = "fs.viewfs.mounttable.clinic.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    cda.write_landing_file(landing, "north/a b.xml", report("120"), at())
    cda.write_landing_file(landing, "north/_c.xml", report("130", "Note"), at())
    lake = Lake(spark, "viewfs://clinic/data/lake")
    lake.refresh("viewfs://clinic/data/landing zone")
    assert read_blood_pressures(lake) == [("Note", "130"), ("Summary", "120")]


def test_ingest_raises_if_landing_path_is_unset_or_missing(lake, landing):
    with pytest.raises(ValueError, match=INPUT_PATH_SETTING):
        lake.ingest()
    with pytest.raises(FileNotFoundError, match="misspelt"):
        lake.ingest(f"{landing}/misspelt")


def test_refresh_upserts_latest_version_without_deleting_keys(lake, landing):
    cda.write_landing_file(landing, "a.xml", report("120"), at(days=2))
    cda.write_landing_file(landing, "b.xml", report("130", "Note"), at(days=2))
    lake.refresh(landing)
    snapshot = collect_row_counts(lake.read(lake.observations))
    snapshot_version = lake.observations.version()

    cda.write_landing_file(landing, "a.xml", report("125"), at(days=3))
    cda.write_landing_file(landing, "late.xml", report("90", "Note"), at(days=1))
    # Simulate an interrupted transfer by truncating the file.
    cda.write_landing_file(landing, "b.xml", report("135", "Note")[:200], at(days=3))
    lake.refresh(landing)
    assert read_blood_pressures(lake) == [("Note", "130"), ("Summary", "125")]
    assert collect_row_counts(lake.sizes()) == Counter([(5, 5, 1, 4, 2)])
    changes_df = lake.changes(lake.observations, snapshot_version)
    assert apply_changes(snapshot, changes_df) == collect_row_counts(
        lake.read(lake.observations)
    )
    for table in (lake.bronze, lake.silver):
        inserts_df = lake.changes(table, table.version() - 1).select(
            "change_type", "rel_path"
        )
        assert collect_row_counts(inserts_df) == Counter(
            ("insert", f"{name}.xml") for name in ("a", "b", "late")
        )

    versions = [table.version() for table in lake.tables]
    lake.refresh(landing)
    assert [table.version() for table in lake.tables] == versions


def test_tables_have_expected_columns_comments_and_tags(spark, lake, landing):
    lake.refresh(landing)
    lake.register("default")
    assert spark.table("observations").columns == [
        *model.OBSERVATION_COLUMNS,
        "insert_date",
    ]
    assert spark.table("procedures").columns == list(model.PROCEDURE_COLUMNS)

    cda.write_landing_file(landing, "a.xml", report("120"), at())
    lake.refresh(landing)
    assert (
        spark.sql("SELECT parsed_xml:title::string FROM silver").first()[0] == "Summary"
    )
    metadata_df = lake.describe().filter("comment != ''")
    assert collect_row_counts(metadata_df.drop("comment", "version")) == Counter(
        [
            ("bronze", "bronze", 9, 1),
            ("silver", "silver", 11, 1),
            ("observations", "gold", 25, 2),
            ("procedures", "gold", 27, 1),
        ]
    )


@pytest.mark.parametrize("published", [False, True])
def test_refresh_recovers_from_crash_at_any_layer_without_loss_or_duplicates(
    lake, landing, published
):
    for file_count, table in enumerate(lake.tables, 1):
        cda.write_landing_file(
            landing, f"{file_count}.xml", report("120", table.name), at()
        )
        with stopping(table.name, published), pytest.raises(
            (SimulatedCrash, StreamingQueryException)
        ):
            lake.refresh(landing)
        rows_per_file = 2 if table is lake.observations else 1
        assert table.read().count() == rows_per_file * (file_count - 1 + published)
        lake.refresh(landing)
        assert collect_row_counts(lake.sizes()) == Counter(
            [(file_count, file_count, 0, 2 * file_count, file_count)]
        )


def test_bronze_edits_propagate_to_gold_only_on_full_refresh(lake, landing):
    cda.write_landing_file(landing, "old.xml", report("120"), at(days=1))
    cda.write_landing_file(landing, "new.xml", report("125"), at(days=2))
    lake.refresh(landing)
    delete_condition = col("rel_path") == "new.xml"
    keys_df = lake.bronze.read().filter(delete_condition).select("rel_path")
    lake.bronze.rewrite(keys_df, lambda df: df.filter(~delete_condition))
    lake.propagate()
    assert read_blood_pressures(lake) == [("Summary", "125")]
    lake.full_refresh()
    assert read_blood_pressures(lake) == [("Summary", "120")]

    cda.write_landing_file(landing, "more.xml", report("130", "Note"), at())
    lake.refresh(landing)
    assert read_blood_pressures(lake) == [("Note", "130"), ("Summary", "120")]
    assert sorted(row.rel_path for row in lake.silver.read().collect()) == [
        "more.xml",
        "old.xml",
    ]


def test_next_run_completes_full_refresh_that_crashed_after_silver(lake, landing):
    cda.write_landing_file(landing, "a.xml", report("120"), at())
    lake.refresh(landing)
    all_keys_df = lake.bronze.read().select("rel_path")
    lake.bronze.rewrite(
        all_keys_df, lambda df: df.withColumn("value", lit(report("99")))
    )
    with stopping("silver", published=True), pytest.raises(SimulatedCrash):
        lake.full_refresh()
    lake.propagate()
    assert read_blood_pressures(lake) == [("Summary", "99")]


def test_any_shape_gold_coexists_with_standard_gold(spark, tmp_path, lake, landing):
    single_result_xml = cda.document(
        cda.section(cda.organizer(cda.result("r1", "0120"))), title="Single"
    )
    cda.write_landing_file(landing, "a.xml", single_result_xml, at())
    lake.refresh(landing)
    any_shape_lake = Lake(spark, str(tmp_path / "lake"), any_shape=True)
    any_shape_lake.refresh(landing)
    assert (read_blood_pressures(lake), read_blood_pressures(any_shape_lake)) == (
        [],
        [("Single", "0120")],
    )


def test_any_shape_gold_keeps_separate_rows_for_items_with_same_id(
    spark, tmp_path, landing
):
    def make_lab_report(first_name, *values):
        extensions = ["a", "b", "c", "c"]
        results = [
            cda.result("r1", v).replace("007", e) for v, e in zip(values, extensions)
        ]
        section = cda.section(cda.organizer(*results), code=model.LAB_SECTION_CODES[0])
        return cda.document(section, given=f"<given>{first_name}</given>")

    lake = Lake(spark, str(tmp_path / "lake"), any_shape=True)
    cda.write_landing_file(
        landing, "ana.xml", make_lab_report("Ana", "1", "2", "3", "4"), at()
    )
    cda.write_landing_file(landing, "bo.xml", make_lab_report("Bo", "5"), at())
    lake.refresh(landing)
    assert [value for _, value in read_blood_pressures(lake)] == list("12345")
    cda.write_landing_file(
        landing, "ana.xml", make_lab_report("Ana", "1", "7", "3", "8"), at(days=1)
    )
    lake.refresh(landing)
    assert [value for _, value in read_blood_pressures(lake)] == list("13578")
