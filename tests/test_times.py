"""Tests for HL7 timestamps, run far from UTC to expose any dependence on the session time zone."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from chartlake.functions import times
from tests.support.compare import apply_column_function

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=UTC)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_gold_timestamps_require_exactly_fourteen_digits(spark, settings, ansi):
    invalid = [
        "20240310",
        "202403100230",
        "20240310023000-0500",
        "20230229000000",
        "",
        None,
    ]
    expected = {
        "20240310023000": utc_datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, times.full_time, expected) == expected


def test_parses_timestamps_with_any_precision_and_offset(spark):
    invalid = [
        "20230229",
        "2024010224",
        "20240102030460",
        "2024+1801",
        "0999",
        "9999",
        "2024.5",
    ]
    expected = {
        "2024": utc_datetime(2024, 1, 1),
        "20240229": utc_datetime(2024, 2, 29),
        "202401020304-0530": utc_datetime(2024, 1, 2, 8, 34),
        "20240102030405.25+1800": utc_datetime(2024, 1, 1, 9, 4, 5, 250000),
        **dict.fromkeys(invalid),
    }
    assert apply_column_function(spark, times.any_precision_time, expected) == expected


def test_precision_is_the_last_field_present(spark):
    expected = {
        "2024+0100": "year",
        "2024010203": "hour",
        "20240102030405.0": "fraction",
    }
    assert apply_column_function(spark, times.time_precision, expected) == expected


def test_dates_use_utc_before_and_after_epoch(spark):
    expected = {
        "20240101000000": date(2024, 1, 1),
        "19691231235959": date(1969, 12, 31),
    }
    assert (
        apply_column_function(
            spark, lambda col: times.utc_date(times.full_time(col)), expected
        )
        == expected
    )


def test_elapsed_time_rounds_down(spark):
    def elapsed_seconds(col):
        end = times.any_precision_time(col)
        return times.elapsed_units(
            lit(utc_datetime(2024, 1, 1)), end, timedelta(seconds=1)
        )

    expected = {"20240101000001.9": 1, "20231231235959.9": -1}
    assert apply_column_function(spark, elapsed_seconds, expected) == expected
