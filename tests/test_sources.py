"""Tests for table publishing and incremental updates."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import writers
from tallyhouse.sources.files import generate_output_path, get_shared_folder
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.readers import read_table
from tallyhouse.sources.schemas import get_schema_ddl
from tests.faults import stop_at_write
from tests.support import append_parquet_files, assert_rows, make_df


def make_menu_df(spark, *rows):
    return make_df(spark, "menu", rows)


def test_republishing_overwrites_table(spark, tmp_path):
    writers.write_table(
        make_menu_df(spark, (1, "soup", 5), (2, "stew", 9)), str(tmp_path), "menu"
    )
    writers.write_table(make_menu_df(spark, (3, "tea", 2)), str(tmp_path), "menu")
    assert_rows(read_table(spark, str(tmp_path), "menu"), [(3, "tea", 2)])


@pytest.mark.parametrize(
    ("write", "name"),
    [(writers.write_table, "menu"), (writers.write_spreadsheets, "menu.csv")],
)
def test_failed_overwrite_preserves_published_table(spark, tmp_path, write, name):
    menu = make_menu_df(spark, (1, "soup", 5))
    write(menu, str(tmp_path), name)
    with pytest.raises(PySparkException):
        write(
            menu.repartition(1).withColumn(
                "price", F.raise_error(F.lit("lost")).cast("int")
            ),
            str(tmp_path),
            name,
        )
    assert_rows(read_table(spark, str(tmp_path), "menu"), [(1, "soup", 5)])


def test_overwriting_source_table_succeeds_and_retains_previous_version(
    spark, tmp_path
):
    menu = writers.write_table(
        make_menu_df(spark, (1, "soup", 5)), str(tmp_path), "menu"
    )
    assert_rows(
        writers.write_table(
            menu.withColumn("price", menu.price + 1), str(tmp_path), "menu"
        ),
        [(1, "soup", 6)],
    )
    (previous_path,) = tmp_path.glob("_editions/menu.parquet/*/previous")
    assert_rows(spark.read.parquet(str(previous_path)), [(1, "soup", 5)])


def test_externally_written_table_is_not_overwritten(spark, tmp_path):
    data_dir = append_parquet_files(tmp_path, menu=[(1, "soup", 5)])
    with pytest.raises(FileExistsError):
        writers.write_table(make_menu_df(spark), data_dir, "menu")
    with pytest.raises(FileExistsError):
        writers.write_tables(
            {"specials": make_menu_df(spark), "menu": make_menu_df(spark)}, data_dir
        )
    assert [path.name for path in tmp_path.iterdir()] == ["menu.parquet"]
    assert_rows(read_table(spark, data_dir, "menu"), [(1, "soup", 5)])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t#\0né🍜', max_size=5), min_size=30, max_size=60
    )
)
@example([None, "", " ", '""', "null", "customer_id", "a\r\nb", "x" * 5000])
def test_csv_export_round_trips(spark, texts):
    rows = [(text, None, None) for text in texts] + [
        ("A", "0001-01-01", -1),
        ("B", "2021-03-14", 2**62),
    ]
    ledger = make_df(spark, "purchases", rows).withColumn(
        "last_column", F.col("customer_id")
    )
    assert_rows(
        writers.write_spreadsheets(
            ledger, generate_output_path(spark, "csv"), "ledger"
        ),
        ledger,
    )


def test_csv_export_splits_into_files_with_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "SPREADSHEET_ROWS", 2)
    writers.write_spreadsheets(
        make_menu_df(spark, *[(1, "soup", 5)] * 3).coalesce(1), str(tmp_path), "menu"
    )
    lines_per_file = sorted(
        path.read_text().splitlines() for path in (tmp_path / "menu").glob("*.csv")
    )
    header = "product_id,product_name,price"
    assert lines_per_file == [[header, "1,soup,5"], [header, "1,soup,5", "1,soup,5"]]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_local_mode_creates_checkpoint_dir():
    spark_context = mock.Mock(master="local[2]", getCheckpointDir=lambda: None)
    checkpoint_dir = get_shared_folder(
        SimpleNamespace(conf={}, sparkContext=spark_context)
    )
    assert Path(checkpoint_dir).is_dir()
    spark_context.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_append_skips_replayed_batch_and_rejects_out_of_order_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "log", get_schema_ddl("menu"))
    table.append(make_menu_df(spark, (1, "soup", 5)), 2)
    table.append(make_menu_df(spark, (1, "soup", 5)), 10)
    assert_rows(table.append(make_menu_df(spark, (9, "other", 9)), 2), [(1, "soup", 5)])
    with pytest.raises(ValueError, match="already holds batch 10"):
        table.append(make_menu_df(spark), 3)
    assert_rows(table.read(), [(1, "soup", 5)] * 2)
    assert_rows(table.read(before=10), [(1, "soup", 5)])


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "prices", get_schema_ddl("menu"), ["product_id"]
    )
    table.upsert(make_menu_df(spark, (1, "soup", 5)), 0)
    with pytest.raises(PySparkException):
        table.upsert(table.read().withColumn("price", F.raise_error(F.lit("lost"))), 1)
    # Simulate a killed job by writing a data file without the _SUCCESS marker.
    partial_file = Path(table.path, "batch=1", "part-0.parquet")
    partial_file.parent.mkdir(exist_ok=True)
    partial_file.write_bytes(b"made up and cut short")
    assert_rows(table.read(), [(1, "soup", 5)])

    table.upsert(make_menu_df(spark, (1, "soup", 6)), 1)
    assert_rows(table.read(), [(1, "soup", 6)])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "prices",
        get_schema_ddl("menu"),
        ["product_id"],
        merge_every=2,
    )
    snapshots, expected = [], {}
    for batch_id, keys in enumerate([(1, 2, None), (2,), (3, None), (1,), (), (3,)]):
        snapshots.append(list(expected.values()))
        expected |= {key: (key, "dish", batch_id) for key in keys}
        table.upsert(make_menu_df(spark, *(expected[key] for key in keys)), batch_id)
        assert_rows(table.read(), expected.values())

    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "level2=0_3",
        "batch=4",
        "batch=5",
    }
    assert_rows(table.read(before=4), snapshots[4])
    assert_rows(table.written_by(2), [(3, "dish", 2), (None, "dish", 2)])
    lookup_keys = make_menu_df(spark, (None, "", 0), (1, "", 0), (3, "", 0)).select(
        "product_id"
    )
    assert_rows(
        table.read(matching=lookup_keys), [expected[None], expected[1], expected[3]]
    )


def test_read_scans_few_directories_after_many_batches_and_interrupted_compaction(
    spark, tmp_path
):
    table = AppendTable(
        spark, str(tmp_path), "log", "id bigint", sort_by="id", merge_every=3
    )
    for batch_id in range(29):
        if batch_id == 9:
            with stop_at_write(2):
                table.append(
                    spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
                )
            assert_rows(table.read(), spark.range(batch_id))
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 7

    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "level3=0_26",
        "batch=27",
        "batch=28",
    }
    assert_rows(table.read(), spark.range(29))
    assert_rows(table.read(before=14), spark.range(14))
