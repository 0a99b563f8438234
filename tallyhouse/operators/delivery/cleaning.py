"""Clean the two raw feeds. Both steps preserve every row and require no shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    blank_to_empty,
    is_placeholder,
    parse_kilometres,
    parse_minutes,
    parse_timestamp,
)

MEASURE_PARSERS = {
    "pickup_time": parse_timestamp,
    "distance": parse_kilometres,
    "duration": parse_minutes,
}

# Defaults used under ``missing_as_zero`` when a raw measure is an empty string or the string "null".
ZERO_MEASURES = {
    "pickup_time": "TIMESTAMP_NTZ '1900-01-01 00:00:00'",
    "distance": "0.0D",
    "duration": "0",
}


def clean_items(customer_orders: DataFrame) -> DataFrame:
    """Normalize empty topping lists to ``''`` and trim trailing spaces from the rest."""
    return customer_orders.withColumns(
        {name: blank_to_empty(F.col(name)) for name in ("exclusions", "extras")}
    )


def clean_runs(runner_orders: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Parse the string measures into a timestamp, kilometres and minutes; normalize missing cancellations to ``''``.

    Missing and unparseable measures become null. With ``missing_as_zero``, which the standard report uses, empty
    strings and the string ``null`` become :data:`ZERO_MEASURES` instead, and so are included in averages.
    """
    cleaned = {"cancellation": blank_to_empty(F.col("cancellation"))}
    for name, parse in MEASURE_PARSERS.items():
        raw = F.col(name)
        default = F.when(is_placeholder(raw), F.expr(ZERO_MEASURES[name]))
        cleaned[name] = (
            F.coalesce(parse(raw), default) if missing_as_zero else parse(raw)
        )
    return runner_orders.withColumns(cleaned)


def is_unparseable(measure: str) -> Column:
    """Return whether the raw ``measure`` fails to parse and is neither null nor a missing-value placeholder."""
    raw = F.col(measure)
    return (
        raw.isNotNull() & MEASURE_PARSERS[measure](raw).isNull() & ~is_placeholder(raw)
    )


def staged_runs(runner_orders: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """Apply :func:`clean_runs` and add ``unreadable``: the raw row and its unparseable ``columns``, or null if none."""
    cleaned = clean_runs(
        runner_orders.withColumn("unreadable", F.struct("*")), missing_as_zero
    )
    raw = F.col("unreadable")
    failures = {
        name: F.col(name).isNull() & ~is_placeholder(raw[name])
        for name in MEASURE_PARSERS
    }
    names = F.array(
        *(F.when(parse_failed, name) for name, parse_failed in failures.items())
    )
    return cleaned.withColumn(
        "unreadable",
        F.when(reduce(or_, failures.values()), raw.withField("columns", names)),
    )


def unreadable_runs(staged: DataFrame) -> DataFrame:
    """Return the raw runs that failed parsing in :func:`staged_runs`, one row per run and ``unreadable_column``."""
    raw = staged.filter(F.col("unreadable").isNotNull()).select("unreadable.*")
    exploded = raw.withColumn("unreadable_column", F.explode("columns")).drop("columns")
    return exploded.filter(F.col("unreadable_column").isNotNull())


def is_delivered() -> Column:
    """Return whether a cleaned run was delivered (not cancelled)."""
    return F.col("cancellation") == ""


def is_changed() -> Column:
    """Return whether a cleaned item has any exclusion or extra."""
    return (F.col("exclusions") != "") | (F.col("extras") != "")


def measured_trips(runs: DataFrame) -> DataFrame:
    """Return delivered runs with a pickup time and a positive distance and duration."""
    columns = ("order_id", "runner_id", "pickup_time", "distance", "duration")
    # The generator blocks predicate pushdown. Without it, Spark would reparse each measure for every predicate.
    delivered = runs.filter(is_delivered()).select(
        F.inline(F.array(F.struct(*columns)))
    )
    return delivered.filter(
        F.col("pickup_time").isNotNull()
        & (F.col("distance") > 0)
        & (F.col("duration") > 0)
    )
