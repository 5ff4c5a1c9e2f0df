"""End-to-end pipeline tests on injected test cases, edge-case rows and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from chartlake.llm import queries
from chartlake.llm.__main__ import main
from chartlake.sources.scratch import materialize
from tests.llm.corpora import edge_case_records, random_text, write_input_tables
from tests.support.compare import rows, collect_row_counts


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    clean = [
        (n, random_text(n, 150), "web" if n % 4 else "news") for n in range(100, 200)
    ]
    # Synthetic test data: toxic documents and duplicates of clean documents.
    toxic = [
        (n, f"{random_text(n, 150)} you stupid idiot", "web") for n in range(200, 230)
    ]
    exact_duplicates = [
        (n + 200, text.replace(" ", "", 1), source) for n, text, source in clean[:5]
    ]
    near_duplicates = [
        (n + 300, f"{text} one more line", source) for n, text, source in clean[5:10]
    ]
    edge_cases = edge_case_records()
    labels = [(n, int(n >= 200)) for n in range(100, 225)]
    data_dir = write_input_tables(
        tmp_path,
        clean + toxic + exact_duplicates + near_duplicates + edge_cases,
        labels,
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    *document_dfs, packed_df = results
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    inputs, *filtered, mixed = (
        collect_row_counts(df.select("doc_id", "text", "source")) for df in document_dfs
    )

    assert filtered[0] == inputs - Counter(toxic)
    assert filtered[1] == filtered[0] - Counter(
        exact_duplicates + [edge_cases[n] for n in (0, 1, 4, 7, 9, 12, 14)]
    )
    assert filtered[2] == filtered[1] - Counter([*near_duplicates, edge_cases[5]])
    assert mixed.keys() <= filtered[2].keys() and mixed != filtered[2]
    first_piece_counts = Counter(
        row["doc_id"] for row in rows(packed_df) if row["piece"] == 0
    )
    assert first_piece_counts == Counter(doc_id for doc_id, _, _ in mixed.elements())


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert rows(job(spark, empty_corpus_dir)) == []
