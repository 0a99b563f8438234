"""Parse a batch of raw text rows (``row_no``, ``target_table``, ``cells``) into typed restaurant records.

String and null cells are loaded unchanged. If any cell fails schema validation, the entire row is rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import parse_date, parse_integer
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.sources.schemas import SCHEMAS

RESTAURANT_TABLES = ("purchases", "menu", "members")


def parse_valid_rows(raw_rows: DataFrame, table: str) -> DataFrame:
    """Parse the rows for ``table`` that conform to its declared schema."""
    valid_rows = raw_rows.filter(
        (F.col("target_table") == table) & _get_rejection_reason(table).isNull()
    )
    return valid_rows.select(
        *(value.alias(name) for name, value in _parse_columns(table).items())
    )


def rejected_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_valid_rows` does not load into any table, with the first failure ``reason``."""
    target_table = F.col("target_table")
    reason = F.when(
        target_table.isNull() | ~target_table.isin(*RESTAURANT_TABLES),
        "unknown target table",
    )
    for table in RESTAURANT_TABLES:
        reason = reason.when(target_table == table, _get_rejection_reason(table))
    return filter_not_null(raw_rows.withColumn("reason", reason), "reason")


def get_latest_member_changes(raw_rows: DataFrame) -> DataFrame:
    """Return each customer's ``join_date`` from their last member row (by ``row_no``) with a valid ID and date."""
    parsed_columns = _parse_columns("members")
    return (
        _validate_member_rows(raw_rows)
        .filter(F.col("reason").isNull())
        .groupBy(parsed_columns["customer_id"].alias("customer_id"))
        .agg(F.max_by(parsed_columns["join_date"], "row_no").alias("join_date"))
    )


def get_rejected_member_changes(raw_rows: DataFrame) -> DataFrame:
    """Return the invalid member rows that :func:`get_latest_member_changes` skips, each with a ``reason``."""
    return filter_not_null(_validate_member_rows(raw_rows), "reason")


def _validate_member_rows(raw_rows: DataFrame) -> DataFrame:
    null_checks = (
        F.when(_get_cell(index).isNull(), f"{name} is missing")
        for index, name in enumerate(SCHEMAS["members"])
    )
    reason = F.coalesce(_get_rejection_reason("members"), *null_checks)
    return raw_rows.filter(F.col("target_table") == "members").withColumn(
        "reason", reason
    )


def _get_cell(index: int) -> Column:
    return F.get("cells", index)


def _parse_columns(table: str) -> dict[str, Column]:
    return {
        name: _parse_cell(_get_cell(index), data_type)
        for index, (name, data_type) in enumerate(SCHEMAS[table].items())
    }


def _parse_cell(cell: Column, data_type: str) -> Column:
    if data_type == "string":
        return cell
    return parse_date(cell) if data_type == "date" else parse_integer(cell, data_type)


def _get_rejection_reason(table: str) -> Column:
    """Return the reason a row fails schema validation for ``table``, or null if it is valid."""
    schema = SCHEMAS[table]
    reason = F.when(
        ~F.array_size("cells").eqNullSafe(len(schema)), f"expected {len(schema)} cells"
    )
    for index, (name, value) in enumerate(_parse_columns(table).items()):
        reason = reason.when(
            _get_cell(index).isNotNull() & value.isNull(),
            f"{name} is not a valid {schema[name]}",
        )
    return reason
