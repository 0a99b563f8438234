"""Tests comparing each query with its reference SQL on realistic, edge-case and empty tables."""

import os

import pytest

from tallyhouse.plans.index import QUERIES
from tallyhouse.plans.specs import has_spec
from tests.support import assert_matches_spec

CASES = [
    (name, dataset)
    for name in QUERIES
    if has_spec(name)
    for dataset in ("sample_dir", "messy_dir", "empty_dir")
]
STREAM_CASES = [case for case in CASES if case[0].startswith("streams/")]


def assert_query_matches_spec(spark, name, data_dir):
    assert_matches_spec(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(("name", "tables"), STREAM_CASES)
def test_streaming_query_matches_reference_sql(spark, request, name, tables):
    assert_query_matches_spec(spark, name, request.getfixturevalue(tables))


@pytest.mark.parametrize(
    "name",
    [
        "loyalty/restaurant_load",
        "delivery/clean_runs",
        "delivery/speed",
        "delivery/ingredient_usage",
    ],
)
def test_text_parsing_matches_spec_with_ansi_mode_disabled(
    spark, configure, messy_dir, name
):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_query_matches_spec(spark, name, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "delivery/speed",
        "subscriptions/events_since",
        "subscriptions/plan_mix_at",
        "subscriptions/plan_mix_at_inclusive",
    ],
)
def test_sorted_by_first_column_with_nulls_first(spark, messy_dir, name):
    keys = [row[0] for row in QUERIES[name](spark, messy_dir).collect()]
    assert len(set(keys)) > 2
    assert keys == sorted(keys, key=lambda key: (key is not None, key))
