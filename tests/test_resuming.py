"""Tests for resuming jobs: restarts and late-arriving files must not change the final result."""

import os
import shutil
import time
from pathlib import Path

import pytest

from chartlake.gold import observation_table, procedure_table
from chartlake.jobs import discover_jobs
from chartlake.plans.changes.merges import read_commit_feed, procedure_batch_merge
from chartlake.sources.table import Table
from tests.support.compare import assert_same_rows, rows
from tests.support.expected import expected_rows


def test_single_file_feed_is_merged_in_multiple_batches(spark, sample_dir, tmp_path):
    discover_jobs()["document_replace_merge"](spark, sample_dir, str(tmp_path))
    assert Table(spark, tmp_path / "issued_procedures").commit().batch_id >= 2


def test_backlog_merge_is_idempotent(spark, awkward_dir, tmp_path):
    table = procedure_table(spark, str(tmp_path))
    first_df = procedure_batch_merge(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rows(table.read()), rows(first_df.drop("outcome")))
    version = table.version()
    second_df = procedure_batch_merge(spark, awkward_dir, str(tmp_path))
    assert table.version() == version
    assert_same_rows(rows(second_df.drop("outcome")), rows(first_df.drop("outcome")))
    assert {row["outcome"] for row in rows(second_df)} == {"ignored", "untouched"}


@pytest.mark.parametrize(
    "name, table_at",
    [
        ("observation_change_feed", observation_table),
        ("procedure_commit_feed", procedure_table),
    ],
)
def test_change_feed_job_is_idempotent(spark, awkward_dir, tmp_path, name, table_at):
    table = table_at(spark, str(tmp_path))
    job = discover_jobs()[name]
    job(spark, awkward_dir, str(tmp_path))
    version = table.version()
    assert_same_rows(
        rows(job(spark, awkward_dir, str(tmp_path))), expected_rows(name, awkward_dir)
    )
    assert table.version() == version


def test_commit_feed_reads_version_ranges_after_compaction(spark, sample_dir, tmp_path):
    full_feed = rows(
        discover_jobs()["procedure_commit_feed"](spark, sample_dir, str(tmp_path))
    )
    table = procedure_table(spark, str(tmp_path))
    table.compact()
    for after_version, end_version in ((1, 3), (4, 4)):
        expected = [
            row
            for row in full_feed
            if after_version < row["commit_version"] <= end_version
        ]
        assert_same_rows(
            rows(read_commit_feed(table, after_version, end_version)), expected
        )
