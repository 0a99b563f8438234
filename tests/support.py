"""Helpers to build small tables and to compare results as multisets of rows."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.specs import load_spec_sql
from tallyhouse.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Dates and timestamps may be given as ISO strings."""
    parsers = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
    rows = list(rows)
    columns = {}
    for index, (column, dtype) in enumerate(SCHEMAS[table_name].items()):
        values = [row[index] for row in rows]
        if dtype in parsers:
            values = [
                parsers[dtype](value) if isinstance(value, str) else value
                for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_files(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples, preserving order and converting dates and timestamps to ISO strings."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Doubles are compared with a tolerance."""
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, wanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query run against ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = [
            (name, str(dtype))
            for name, dtype, *_ in connection.execute(sql).description
        ]
        expected_rows = connection.fetchall()
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in result.dtypes
    ] == expected_schema, f"{result.dtypes} != {expected_schema}"
    assert_rows(result, expected_rows)


def assert_matches_spec(result: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the named SQL specification run against ``data_dir``."""
    assert_matches_sql(result, load_spec_sql(spec_name), data_dir)


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
