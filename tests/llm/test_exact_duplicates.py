"""Test exact deduplication against the reference SQL, including fingerprint collisions."""

import random

import duckdb
import pyarrow.parquet as pq

from chartlake.jobs import get_reference_sql
from chartlake.llm import queries
from chartlake.llm.exact_duplicates import PolynomialHash, group_exact_duplicates
from tests.llm.corpora import to_arrow_table, make_corpus_df
from tests.support.compare import assert_same_rows, rows


def expected_groups(documents, *excluded_columns):
    connection = duckdb.connect().register("documents", documents)
    cursor = connection.execute(get_reference_sql(queries.exact_duplicates))
    names = [column[0] for column in cursor.description]
    return [
        {n: v for n, v in zip(names, row) if n not in excluded_columns}
        for row in cursor.fetchall()
    ]


def test_groups_documents_by_normalised_text(spark, corpus_dir):
    expected = expected_groups(pq.read_table(f"{corpus_dir}/documents.parquet"))
    assert any(row["group_size"] > 1 for row in expected)
    assert_same_rows(rows(queries.exact_duplicates(spark, corpus_dir)), expected)


def test_chunk_hashes_sum_to_full_fingerprint():
    data = random.Random(0).randbytes(1000)
    for polynomial in (PolynomialHash(chunk_bytes=7), PolynomialHash(chunk_bytes=1000)):
        hash_chunk, modulus = polynomial.hasher(), polynomial.modulus
        chunk_hashes = [
            hash_chunk(chunk, i) for i, chunk in enumerate(polynomial.cut(data))
        ]
        assert [sum(terms) % modulus for terms in zip(*chunk_hashes)] == [
            sum(byte * base**offset for offset, byte in enumerate(data)) % modulus
            for base in polynomial.bases
        ]


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # With base 1, all anagrams collide. Two of these differ only in their last chunk.
    texts = ["abcdef", "abc def", "abcdfe", "a bcdfe ", "fedcba"] + ["abcdef"] * 20
    records = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    groups = group_exact_duplicates(
        make_corpus_df(spark, records), PolynomialHash(chunk_bytes=2, bases=(1,))
    )
    expected = expected_groups(to_arrow_table(records), "text_sha256")
    assert_same_rows(rows(groups.drop("key", "label")), expected)
