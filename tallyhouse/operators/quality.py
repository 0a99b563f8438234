"""Shared helpers for data quality reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_quality_report(
    df: DataFrame, row_count: Column, **checks: Column
) -> DataFrame:
    """Evaluate all checks in one pass and return one row per ``check_name`` with its failure count as ``bad_rows``.

    An input row can fail multiple checks.
    """
    counts = df.agg(
        row_count.alias("checked_rows"),
        *(check.alias(name) for name, check in checks.items())
    )
    unpivoted = counts.unpivot("checked_rows", list(checks), "check_name", "bad_rows")
    return unpivoted.select("check_name", "bad_rows", "checked_rows")


def count_nulls(column: str) -> Column:
    """Count the rows where ``column`` is null."""
    return F.count_if(F.col(column).isNull())


def count_duplicates(key: str) -> Column:
    """Count rows with a duplicate non-null key, excluding each key's first occurrence."""
    return F.count(key) - F.count_distinct(key)
