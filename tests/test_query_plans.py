"""Tests for the physical plan properties that performance at scale depends on."""

import re
from pathlib import Path

import pytest
from chartlake.documents.flatten import flat_observations, flat_procedures
from chartlake.documents.parse import parse_documents
from chartlake.gold import read_current_observations
from chartlake.plans.changes.merges import merge_backlog
from chartlake.plans.extracts import any_shape, standard
from chartlake.sources.datasets import read_table
from chartlake.sources.merged_table import KeyedTable
from chartlake.sources.scratch import materialize
from chartlake.sources.table import Table
from tests.support.compare import get_physical_plan


def steps(df):
    """Return the operator names in the physical plan, from the scans upward."""
    return re.findall(r"(?m)^\(\d+\) (\w+)", get_physical_plan(df))


@pytest.mark.parametrize(
    "extract",
    [standard.header_list, standard.observation_list, any_shape.all_procedures],
)
def test_extraction_parses_once_and_never_shuffles(spark, awkward_dir, extract):
    df = extract(read_table(spark, awkward_dir, "bronze_files")).filter(
        "author_org IS NOT NULL"
    )
    assert get_physical_plan(df).count("StructField(representedOrganization") == 1
    assert steps(df).count("Scan") == 1
    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython"} & set(steps(df))


@pytest.mark.parametrize("flatten", [flat_observations, flat_procedures])
def test_flatten_scans_silver_once_without_shuffle(spark, awkward_dir, flatten):
    silver_df = materialize(
        parse_documents(read_table(spark, awkward_dir, "bronze_files"))
    )
    assert [op for op in steps(flatten(silver_df)) if op in ("Scan", "Exchange")] == [
        "Scan"
    ]


def test_current_observations_use_group_limit_pushdown_and_column_pruning(
    spark, awkward_dir
):
    codes_df = read_current_observations(spark, awkward_dir).select("obs_code")
    operators = [op for op in steps(codes_df) if op in ("WindowGroupLimit", "Exchange")]
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]
    assert "patient" not in re.search("ReadSchema: .*", get_physical_plan(codes_df))[0]


def test_keyed_table_pushes_key_filter_down_to_file_scans(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], ["version"])
    for version, num_keys in enumerate([100, 2]):
        table.append(spark.range(num_keys).selectExpr("id", f"{version} AS version"))
    assert get_physical_plan(table.read().filter("id = 1")).count("EqualTo(id,1)") >= 2
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())


def test_append_only_change_feed_scans_only_new_files(spark, tmp_path):
    table = Table(spark, tmp_path)
    for start in (0, 10):
        table.append(spark.range(start, start + 10).selectExpr("id", "'text' AS value"))
    changes_df = table.changes(table.version() - 1, table.version(), ["id"])
    assert [op for op in steps(changes_df) if op in ("Scan", "Exchange")] == ["Scan"]
    assert changes_df.count() == 10


def create_monthly_table(spark, path):
    """Return a keyed table with 12 monthly partitions of 10 rows each, and a one-row update."""
    timestamp_expr = "make_timestamp(2024, id % 12 + 1, 15, 0, 0, 0) AS at"
    table = KeyedTable(spark, path, ["id", "at"], ["version"], by_month="at")
    table.append(spark.range(120).selectExpr("id", timestamp_expr, "0 AS version"))
    return table, spark.range(2, 3).selectExpr("id", timestamp_expr, "1 AS version")


def corrupt_other_months(table):
    """Deliberately corrupt every partition except March so that reading any of them fails."""
    for file in Path(table.path).rglob("*.parquet"):
        if "202403" not in file.parent.name:
            file.write_bytes(b"x" * file.stat().st_size)


def test_small_batch_reads_only_affected_partitions(spark, tmp_path):
    table, batch_df = create_monthly_table(spark, tmp_path)
    corrupt_other_months(table)
    table.append(batch_df)
    changes_df = table.changes(table.version() - 1, table.version(), table.keys)
    assert sorted(changes_df.select("id", "version").collect()) == [(2, 0), (2, 1)]


def test_backlog_merge_does_not_read_or_rewrite_untouched_rows(spark, tmp_path):
    table, backlog_df = create_monthly_table(spark, tmp_path)
    corrupt_other_months(table)
    merged_df = merge_backlog(table, backlog_df).filter("outcome != 'untouched'")
    assert merged_df.select("id", "outcome").collect() == [(2, "updated")]
    assert table.commit().new_rows == 1


def test_write_splits_only_large_partitions_into_multiple_files(
    spark, tmp_path, settings
):
    def write_and_count_files(num_rows, num_months):
        timestamp_expr = (
            f"make_timestamp(2024, id % {num_months} + 1, 15, 0, 0, 0) AS at"
        )
        table = KeyedTable(
            spark, tmp_path / str(num_rows), ["id", "at"], ["version"], by_month="at"
        )
        table.append(
            spark.range(num_rows).selectExpr("id", timestamp_expr, "0 AS version")
        )
        assert table.read().count() == num_rows
        return [
            len(list(p.glob("*.parquet")))
            for p in Path(table.path).rglob("stored_month=*")
        ]

    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(small_partition_conf):
        assert write_and_count_files(600, 12) == [1] * 12
        assert write_and_count_files(60_000, 1)[0] > 1
