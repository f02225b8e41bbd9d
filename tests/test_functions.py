"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.functions.json_values import Json
from tillbook.functions.periods import week_label
from tillbook.functions.text import mask
from tillbook.operators.merchants import with_business_hours


@pytest.fixture
def check(spark):
    """Check an expression against ``{input: expected}`` cases for a Berlin merchant open from 18:00 to 02:00."""
    columns = ["merchant_id", "timezone", "business_open_time", "business_close_time"]
    merchants = spark.createDataFrame([(1, "Europe/Berlin", "18:00", "02:00")], columns)

    def assert_cases(expression, cases: dict) -> None:
        df = spark.range(1).select(
            F.lit(1).alias("merchant_id"), F.explode(F.lit(list(cases))).alias("given")
        )
        assert (
            dict(
                with_business_hours(df, merchants)
                .select("given", expression(F.col("given")))
                .collect()
            )
            == cases
        )

    return assert_cases


def test_json_integer_parsing(check):
    valid_cases = {
        "12": 12,
        '"12"': 12,
        '"+3"': 3,
        "12.9": 12,
        "-0.9": 0,
        "1e3": 1000,
        '""': 0,
        "null": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        '"12.5"',
        '"1,200"',
        '" 7"',
        '"7\\n"',
        '"null"',
        "true",
        "[]",
        '{"value":1}',
        str(2**63),
        "1e30",
    ]
    check(
        lambda text: Json(F.parse_json(text)).integer(),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_wall_clock_timestamp_parsing(check):
    valid_cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.1234567-23:59": datetime(2025, 3, 9, 2, 30, 0, 123456),
    }
    invalid_inputs = [
        "",
        "2025-03-09",
        "2025-02-29T00:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:00+0900",
        "20250309T023000",
    ]
    check(clock.clock_reading, valid_cases | dict.fromkeys(invalid_inputs))


def test_dst_gaps_and_overlaps_use_the_earlier_offset(check):
    cases = {
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 1, 30),
        "2024-10-27T02:30:00": datetime(2024, 10, 27, 0, 30),
    }
    check(
        clock.utc_reading,
        cases | {"2025-03-30T02:30:00-00:30": datetime(2025, 3, 30, 3)},
    )


def test_trading_date_rolls_over_at_opening_time(check):
    cases = {
        "2025-01-02T02:10:00": 1,
        "2025-01-02T17:59:59.999999": 1,
        "2025-01-02T18:00:00": 2,
        "2025-01-02T17:00:00Z": 2,
    }
    check(
        lambda text: F.day(clock.trading_date(clock.parse_local_timestamp(text))), cases
    )


def test_week_labels_use_the_iso_year(check):
    check(
        week_label,
        {
            date(2024, 12, 29): "2024-W52",
            date(2024, 12, 30): "2025-W01",
            date(2027, 1, 3): "2026-W53",
        },
    )


def test_masking(check):
    check(mask, {"": "", "1234": "****", "12345": "*2345", "🌶🌶🌶🌶🌶": "*🌶🌶🌶🌶"})
