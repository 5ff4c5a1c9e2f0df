"""Expected job output, from the reference SQL if present, otherwise from the brute-force version."""

import json

from chartlake.jobs import discover_jobs, get_reference_sql
from tests.support import brute_force
from tests.support.compare import query_duckdb, rows, table

JOBS = discover_jobs()
EXACT_JOBS = [
    n for n, job in JOBS.items() if get_reference_sql(job) or hasattr(brute_force, n)
]


def expected_rows(job_name, data_dir):
    if sql := get_reference_sql(JOBS[job_name]):
        return query_duckdb(data_dir, sql)
    loads = table(data_dir, "bronze_files")
    edits = table(data_dir, "bronze_edits")
    return list(getattr(brute_force, job_name)(loads, edits))
