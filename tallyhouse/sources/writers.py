"""Publish results as named tables in an output folder.

Republishing a table overwrites it entirely, so a rerun never duplicates rows and recovers from partial writes. The
previous version stays readable while the new one is written, and is then archived under ``_editions`` so that a bad
run can be rolled back. Every writer returns the data read back from storage.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import csv_dialect
from tallyhouse.sources.files import join_path, exists, rename, table_entry, touch

CONCURRENT_WRITES = 6
SPREADSHEET_ROWS = 1_000_000


def reserve_output_paths(spark: SparkSession, folder: str, *entries: str) -> None:
    """Reserve paths in an output folder, or raise without reserving any if one holds data from another source.

    This prevents a mistyped output location, such as the input folder, from overwriting unrelated data.
    """
    unreserved = [
        entry
        for entry in entries
        if not exists(spark, join_path(folder, "_published", entry))
    ]
    if conflicts := [
        entry for entry in unreserved if exists(spark, join_path(folder, entry))
    ]:
        raise FileExistsError(
            f"{folder} holds {', '.join(conflicts)} from another source; choose another output folder"
        )
    for entry in unreserved:
        touch(spark, join_path(folder, "_published", entry))


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a DataFrame as the Parquet table ``name``."""
    spark = frame.sparkSession
    path = _publish(spark, folder, table_entry(name), frame.write.parquet)
    return spark.read.schema(frame.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Publish multiple tables concurrently, so that straggler tasks in one write do not leave the cluster idle."""
    spark = next(iter(tables.values())).sparkSession
    reserve_output_paths(spark, folder, *map(table_entry, tables))
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_table), df, folder, name
            )
            for name, df in tables.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_spreadsheets(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a DataFrame as a folder of CSV files with headers, each within a spreadsheet's row limit."""
    spark = frame.sparkSession
    writer = frame.write.options(
        **csv_dialect.WRITE_OPTIONS, maxRecordsPerFile=SPREADSHEET_ROWS
    )
    path = _publish(spark, folder, name, writer.csv)
    return spark.read.schema(frame.schema).options(**csv_dialect.READ_OPTIONS).csv(path)


def _publish(
    spark: SparkSession, folder: str, entry: str, write: Callable[[str], None]
) -> str:
    """Publish ``entry`` using ``write`` and return its path. Existing data is unavailable only between two renames."""
    reserve_output_paths(spark, folder, entry)
    path = join_path(folder, entry)
    if not exists(spark, path):
        write(path)
        return path
    version_dir = join_path(
        folder, "_editions", entry, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
    )
    write(join_path(version_dir, "next"))
    rename(spark, path, join_path(version_dir, "previous"))
    rename(spark, join_path(version_dir, "next"), path)
    spark.catalog.refreshByPath(path)
    return path
