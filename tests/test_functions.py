"""Tests comparing column helpers with plain Python reference results."""

from datetime import date, timedelta
from fractions import Fraction
from math import floor

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tests.support import collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, *columns):
    table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
    result = spark.createDataFrame(table).select(
        function(*map(F.col, table.column_names))
    )
    return [value for (value,) in collect_rows(result)]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.blank_to_empty,
            {
                None: "",
                " ": "",
                "NuLL ": "",
                " null": " null",
                "null\n": "null\n",
                " 1,2 ": " 1,2",
            },
        ),
        (
            text.is_placeholder,
            {None: None, "": True, " Null ": True, "nul": False, "\t": False},
        ),
        (
            text.parse_integer,
            {
                " +07 ": 7,
                "-0": 0,
                "1.0": None,
                "1\n": None,
                "١": None,
                "9" * 19: None,
                "": None,
            },
        ),
        (
            text.canonical_integer,
            {" +007 ": "7", "-00": "0", "000": "0", "-010": "-10", "9" * 30: "9" * 30},
        ),
        (
            text.parse_date,
            {
                " 2020-02-29 ": "2020-02-29",
                "2021-02-29": None,
                "2021-1-1": None,
                "0000-01-01": None,
            },
        ),
        (
            text.parse_timestamp,
            {"2021-03-14 02:30:00": "2021-03-14 02:30:00", "2021-03-14 24:00:00": None},
        ),
        (
            text.parse_kilometres,
            {"4.3km": 4.3, " 4  KM ": 4.0, "4.": None, "4.5.6": None, "9" * 400: None},
        ),
        (
            text.parse_minutes,
            {
                "17 Minutes": 17,
                "1minute": 1,
                "0": 0,
                "17 min": None,
                "2147483648": None,
            },
        ),
        (text.list_ids, {"3, x,03 ,,1,": [3, 3, 1], "": [], None: None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_parsers(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@pytest.mark.parametrize("first_weekday", dates.WEEKDAYS)
def test_week_of_year_matches_python_reference(spark, first_weekday):
    days = [date(2019, 1, 1) + timedelta(offset) for offset in range(2600)]
    expected = []
    for day in days:
        is_new_year = (day.month, day.day) == (1, 1)
        expected.append(
            1
            if is_new_year
            else expected[-1] + (dates.WEEKDAYS[day.weekday()] == first_weekday)
        )
    assert (
        evaluate(spark, lambda day: dates.week_of_year(day, first_weekday), days)
        == expected
    )


def test_epoch_month_round_trips_before_and_after_1970(spark):
    days = [date(1900, 1, 31), date(1969, 12, 31), date(2020, 2, 29)]
    month_starts = evaluate(
        spark, lambda day: dates.month_start(dates.epoch_month(day)), days
    )
    assert month_starts == ["1900-01-01", "1969-12-01", "2020-02-01"]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    def diff_minutes(start, end):
        return dates.minutes_between(
            text.parse_timestamp(start), text.parse_timestamp(end)
        )

    starts = ["2021-03-01 10:00:50", "2021-03-14 01:45:00", "1970-01-01 00:00:10"]
    ends = ["2021-03-01 10:10:05", "2021-03-14 02:15:00", "1969-12-31 23:59:50"]
    assert evaluate(spark, diff_minutes, starts, ends) == [10, 30, -1]
    hour_starts = evaluate(
        spark,
        lambda end: dates.hour_start(dates.epoch_hour(text.parse_timestamp(end))),
        ends,
    )
    assert hour_starts == [
        "2021-03-01 10:00:00",
        "2021-03-14 02:00:00",
        "1969-12-31 23:00:00",
    ]


def test_integer_division_truncates_toward_zero(spark):
    assert evaluate(spark, numbers.int_div, [7, -7, 1, None], [2, 2, 0, 1]) == [
        3,
        -3,
        None,
        None,
    ]


def test_rounded_ratio_rounds_exact_decimals_half_up(spark):
    def round_to_two_places(value):
        return numbers.rounded_ratio(numbers.to_exact_decimal(value), F.lit(1), 2)

    assert evaluate(spark, round_to_two_places, [1.005, 8.125, 8.1249999, 2.675]) == [
        1.01,
        8.13,
        8.12,
        2.68,
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 10**12), st.integers(1, 10**15)),
        min_size=20,
        max_size=50,
    )
)
def test_percent_matches_exact_fraction_rounded_half_up(spark, pairs):
    pairs = [*pairs, (1, 16), (1, 2000), (10**12, 2000 * 10**12 + 1)]
    expected = [
        floor(Fraction(1000 * part, total) + Fraction(1, 2)) / 10
        for part, total in pairs
    ]
    assert evaluate(spark, numbers.percent, *map(list, zip(*pairs))) == expected
