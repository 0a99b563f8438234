"""Relational helpers shared by the operators."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def count_by_keys(
    df: DataFrame, *keys: Column | str, name: str = "copies"
) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash to the grouping keys to speed up windows and aggregations that sort by string keys.

    Spark's sort is fast only when the first eight bytes of the leading key differ, and card codes share that prefix.
    """
    return [F.xxhash64(*keys), *keys]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    metrics = union_by_name(*metric_dfs)
    return metrics.agg(*(F.max(column).alias(column) for column in metrics.columns))


def fill_missing_months(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add missing months, with measures set to 0, to a DataFrame with one row per ``key`` and ``month_no``.

    Each key's series runs from its own first month to its own last month, unless ``first`` or ``last`` extends it.
    """
    month = F.col("month_no")
    window = Window.partitionBy(key).orderBy(month)
    start = (
        month
        if first is None
        else F.when(F.lag(month).over(window).isNull(), first).otherwise(month)
    )
    stop = F.coalesce(F.lead(month).over(window) - 1, month if last is None else last)
    exploded = df.withColumn("_span", F.sequence(start, stop)).withColumn(
        "_month", F.explode("_span")
    )
    return exploded.select(
        key,
        F.col("_month").alias("month_no"),
        *(
            F.when(F.col("_month") == month, F.col(measure)).otherwise(0).alias(measure)
            for measure in measures
        ),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect a small DataFrame to the driver, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
