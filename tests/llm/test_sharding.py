"""Tests for stratified sharding: shard sizes, slot numbering and source distribution."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartlake.llm import queries
from chartlake.llm.corpus import seeded_fraction
from chartlake.llm.offsets import add_cumulative_offsets
from chartlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_corpus_df, edge_case_records, stored_rows
from tests.support.compare import rows, collect_row_counts


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark, corpus_dir):
    records = stored_rows(corpus_dir)
    sharded_rows = rows(queries.stratified_shards(spark, corpus_dir))
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in records]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    ) == Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts)
    assert {(row["law"], row["grown_shard"]) for row in sharded_rows} == {
        ("rows", None)
    }
    for shard in range(8):
        rows_in_shard = [row for row in sharded_rows if row["shard"] == shard]
        assert abs(len(rows_in_shard) - len(records) / 8) < 1
        assert sorted(row["slot"] for row in rows_in_shard) == list(
            range(len(rows_in_shard))
        )
        source_counts = Counter(row["source"] for row in rows_in_shard)
        for source, count in Counter(source for *_, source in records).items():
            assert abs(source_counts[source] - count / 8) < 2


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    records = [
        (doc_id, "", "hot" if doc_id % 3 else f"tiny {doc_id}") for doc_id in range(600)
    ]

    def collect_assignments(num_partitions, seed):
        sharded_df = assign_shards(
            make_corpus_df(spark, records, num_partitions), 4, seed
        )
        return collect_row_counts(sharded_df.select("doc_id", "shard", "slot", "total"))

    baseline = collect_assignments(1, seed=0)
    assert baseline == collect_assignments(7, seed=0) != collect_assignments(1, seed=1)
    assert {extra for *_, extra in baseline} == {"extra"}
    singleton_counts = Counter(
        shard for doc_id, shard, *_ in baseline if doc_id % 3 == 0
    )
    assert all(35 < singleton_counts[shard] < 65 for shard in range(4))
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_corpus_df(spark, []), 0)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        make_corpus_df(spark, edge_case_records()),
        str(tmp_path / "shards"),
        shards=2,
        rows_per_file=5,
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df.select("doc_id", "text", "source")) == Counter(
        edge_case_records()
    )
    assert collect_row_counts(written_df.select("shard", "part", "slot")) == Counter(
        (shard, slot // 5, slot) for shard in range(2) for slot in range(8)
    )


def test_cumulative_offsets_match_per_group_window_sum(spark):
    df = spark.range(500).selectExpr("id", "nullif(least(id % 7, 2), 0) AS kind")
    sort_key = seeded_fraction(3, col("id") % 90)
    window = Window.partitionBy("kind")
    preceding_sum = F.sum("id").over(window.orderBy(sort_key, "id")) - col("id")
    actual_df = add_cumulative_offsets(df, ["kind"], sort_key, ["id"], col("id"))
    expected_df = df.select(
        "id", preceding_sum.alias("before"), F.sum("id").over(window).alias("total")
    )
    assert collect_row_counts(
        actual_df.select(*expected_df.columns)
    ) == collect_row_counts(expected_df)
