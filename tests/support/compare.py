"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from chartlake.sources.datasets import SCHEMAS


def rows(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_row_counts(df):
    """Collect a DataFrame as a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def apply_column_function(spark, column_fn, texts):
    """Apply a column function to each string and return a mapping of input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = rows(df.withColumn("result", column_fn(df["text"])))
    return {row["text"]: row["result"] for row in results}


def apply_changes(snapshot, changes_df):
    """Apply a change feed to a Counter of rows, which must contain every delete and preimage."""
    is_removal = col("change_type").isin("delete", "update_preimage")
    removed, added = (
        collect_row_counts(changes_df.filter(condition).drop("change_type"))
        for condition in (is_removal, ~is_removal)
    )
    assert removed <= snapshot
    return snapshot - removed + added


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_duckdb(data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0]), (
            list(actual[0]),
            list(expected[0]),
        )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            n: (actual_row[n], expected_row[n])
            for n in actual_row
            if not _values_equal(actual_row[n], expected_row[n])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    normalized = [
        v.astimezone(UTC) if isinstance(v, datetime) else v for v in row.values()
    ]
    return (
        [repr(value) for value in normalized if not isinstance(value, float)],
        [value for value in normalized if isinstance(value, float)],
    )
