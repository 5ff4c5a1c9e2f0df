"""Tests for the star schema load."""

from importlib.resources import files

from chartlake.plans.results import warehouse
from tests.support.compare import (
    assert_same_rows,
    query_duckdb,
    rows,
    collect_row_counts,
)


def test_facts_join_dimensions_on_stable_surrogate_keys(spark, data_dir, tmp_path):
    facts = rows(warehouse.warehouse_star_load(spark, data_dir, str(tmp_path)))
    for name, columns in warehouse.DIMENSIONS.items():
        key_pairs = {
            (fact.pop(f"{name}_key"), tuple(fact[c] for c in columns)) for fact in facts
        }
        assert (
            len(key_pairs) == len(dict(key_pairs)) == len(set(dict(key_pairs).values()))
        )
    sql = files(warehouse.__package__).joinpath("warehouse_facts.sql").read_text()
    assert_same_rows(facts, query_duckdb(data_dir, sql))

    star_schema = warehouse.Warehouse(spark, str(tmp_path))
    for dimension in star_schema.dimensions.values():
        assert collect_row_counts(dimension.read(version=2)) <= collect_row_counts(
            dimension.read()
        )
    tables = [star_schema.facts, *star_schema.dimensions.values()]
    versions = [table.version() for table in tables]
    warehouse.warehouse_star_load(spark, data_dir, str(tmp_path))
    assert [table.version() for table in tables] == versions
