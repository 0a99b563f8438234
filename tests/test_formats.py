"""Tests that other input formats produce the same results as Parquet."""

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.plans.index import QUERIES
from tallyhouse.sources import csv_dialect
from tallyhouse.sources.readers import (
    MissingColumnError,
    read_validated_tables,
    read_table,
    list_stored_tables,
)
from tallyhouse.sources.schemas import SCHEMAS
from tests.support import (
    append_parquet_files,
    make_arrow_table,
    assert_matches_spec,
    assert_rows,
)

SOURCE_TABLES = ["customer_orders", "runner_orders"]


@pytest.mark.parametrize(
    ("kind", "options"), [("orc", {}), ("csv", csv_dialect.WRITE_OPTIONS)]
)
def test_batch_and_streaming_queries_read_orc_and_csv(
    spark, messy_dir, tmp_path, kind, options
):
    for name in SOURCE_TABLES:
        read_table(spark, messy_dir, name).write.save(
            str(tmp_path / f"{name}.{kind}"), kind, **options
        )
    assert list_stored_tables(spark, str(tmp_path)) == SOURCE_TABLES
    for query in ("delivery/order_facts", "streams/order_pickups"):
        assert_matches_spec(QUERIES[query](spark, str(tmp_path)), query, messy_dir)


def test_csv_reader_distinguishes_null_from_empty_string(spark, tmp_path):
    header = ",".join(SCHEMAS["customer_orders"])
    (tmp_path / "customer_orders.csv").write_text(
        f'{header}\r\n1,,3,"",null,2021-03-14 02:30:00\r\n2,5,3,"1, 2",,\r\n'
    )
    expected = [
        (1, None, 3, "", "null", "2021-03-14 02:30:00"),
        (2, 5, 3, "1, 2", None, None),
    ]
    assert_rows(
        *read_validated_tables(spark, str(tmp_path), "customer_orders"), expected
    )


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("customer_id,start_date\n1,2021-01-01\n", MissingColumnError),
        (
            "plan_id,customer_id,start_date\n0,1,2021-01-01\n",
            (PySparkException, Py4JJavaError),
        ),
        (
            "customer_id,plan_id,start_date\n1,trial,2021-01-01\n",
            (PySparkException, Py4JJavaError),
        ),
    ],
    ids=["missing column", "swapped columns", "wrong type"],
)
def test_rejects_csv_with_schema_mismatch(spark, tmp_path, text, error):
    (tmp_path / "subscriptions.csv").write_text(text)
    with pytest.raises(error):
        read_validated_tables(spark, str(tmp_path), "subscriptions")[0].collect()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table menu"):
        read_table(spark, str(tmp_path), "menu")


def test_reads_partitioned_table_with_narrow_ids_using_declared_schema(
    spark, messy_dir, tmp_path
):
    subscriptions = read_table(spark, messy_dir, "subscriptions")
    downcast_df = subscriptions.selectExpr(
        "int(customer_id)", "plan_id", "start_date", "year(start_date) AS year"
    )
    downcast_df.write.parquet(
        str(tmp_path / "subscriptions.parquet"), partitionBy=["year", "plan_id"]
    )
    read_table(spark, messy_dir, "subscription_plans").write.parquet(
        str(tmp_path / "subscription_plans.parquet")
    )

    assert_rows(
        *read_validated_tables(spark, str(tmp_path), "subscriptions"), subscriptions
    )
    assert_matches_spec(
        QUERIES["streams/current_plans"](spark, str(tmp_path)),
        "streams/current_plans",
        messy_dir,
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("customer_orders", "order_time"),
        ("members", "join_date"),
        ("load_rows", "cells"),
    ],
)
def test_detects_missing_column_of_any_type_in_later_file(
    spark, messy, tmp_path, table, column
):
    data_dir = append_parquet_files(tmp_path / "my data", **{table: messy[table]})
    pq.write_table(
        make_arrow_table(table, messy[table]).drop_columns(column),
        f"{data_dir}/{table}.parquet/short.parquet",
    )
    with pytest.raises(
        MissingColumnError, match=f"short.parquet lacks the column.s. {column}"
    ):
        read_validated_tables(spark, data_dir, table)


def test_all_null_columns_and_extreme_values_are_not_reported_as_missing(
    spark, tmp_path
):
    rows = [(None, None, None), (-(2**63) + 1, "\U0010ffff", -(2**31) + 1)]
    rows += [(-9193846502718374651, "\U0010ffff absent column", -2139475861)]
    for row in rows:
        append_parquet_files(tmp_path, menu=[row])
    assert_rows(*read_validated_tables(spark, str(tmp_path), "menu"), rows)


@pytest.mark.parametrize(
    ("kind", "errors"), [("orc", ()), ("csv", (PySparkException, Py4JJavaError))]
)
def test_rejects_later_partition_with_missing_column(
    spark, messy_dir, tmp_path, kind, errors
):
    menu = read_table(spark, messy_dir, "menu")
    path = str(tmp_path / f"menu.{kind}")
    for day in (1, 2):
        menu.write.save(f"{path}/day={day}", kind, **csv_dialect.WRITE_OPTIONS)
    read_validated_tables(spark, str(tmp_path), "menu")
    menu.drop("price").write.save(f"{path}/day=3", kind, **csv_dialect.WRITE_OPTIONS)
    with pytest.raises((MissingColumnError, *errors)):
        read_validated_tables(spark, str(tmp_path), "menu")
