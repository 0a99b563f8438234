"""Read input tables with their declared schemas.

A table ``name`` is the file or folder ``name.parquet`` in a data folder. Database exports can be read directly as
``name.orc`` or ``name.csv``. CSV files are not splittable across tasks, so large tables need multiple files.
"""

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.relational import union_by_name
from tallyhouse.sources import csv_dialect
from tallyhouse.sources.files import (
    join_path,
    exists,
    is_folder,
    table_entry,
    get_table_path,
)
from tallyhouse.sources.schemas import SCHEMAS, get_schema_ddl

# Supported file formats and their reader options, in lookup order.
FORMATS = {"parquet": {}, "orc": {}, "csv": csv_dialect.READ_OPTIONS}

# Per-type defaults for columns missing from a file. The values are arbitrary and far outside the range of real data.
MISSING_COLUMN_SENTINELS = {
    "int": "-2139475861",
    "bigint": "-9193846502718374651L",
    "date": "DATE '8731-04-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ '8731-04-17 05:13:29.481733'",
    "string": "'\U0010ffff absent column'",
    "array<string>": "array('\U0010ffff absent column')",
}


class MissingColumnError(ValueError):
    """Raised when a stored table is missing a declared column."""


def list_stored_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the declared tables that exist in a data folder."""
    return [
        name
        for name in SCHEMAS
        if any(exists(spark, get_table_path(folder, name, fmt)) for fmt in FORMATS)
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table lazily. No file is opened until an action runs."""
    fmt = _detect_format(spark, folder, name)
    df = spark.read.load(
        get_table_path(folder, name, fmt), fmt, get_schema_ddl(name), **FORMATS[fmt]
    )
    return _select_declared_columns(df, name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def require_columns(spark: SparkSession, folder: str, *names: str) -> None:
    """Raise if any file of a table is missing a declared column, which Spark would otherwise read as all null."""
    for name in names:
        fmt = _detect_format(spark, folder, name)
        path = get_table_path(folder, name, fmt)
        if len(_require_columns_in_first_file(spark, path, fmt, name).inputFiles()) > 1:
            for (file_uri,) in _find_files_with_sentinels(
                spark, path, fmt, name
            ).toLocalIterator():
                _require_columns_in_first_file(
                    spark, unquote(file_uri), fmt, name, basePath=path
                )


def _require_columns_in_first_file(
    spark: SparkSession, path: str, fmt: str, name: str, **options: str
) -> DataFrame:
    inferred_df = spark.read.load(path, fmt, **FORMATS[fmt], **options)
    if missing := [
        column
        for column in SCHEMAS[name]
        if column not in map(str.lower, inferred_df.columns)
    ]:
        raise MissingColumnError(f"{path} lacks the column(s) {', '.join(missing)}")
    return inferred_df


def _find_files_with_sentinels(
    spark: SparkSession, path: str, fmt: str, name: str
) -> DataFrame:
    """Return the paths of files that yield a sentinel when missing columns default to their sentinel values.

    The scan runs on the executors and works on any file system. Sentinels are outside the range of real data, so in
    formats with statistics, valid files are skipped based on their footers. A CSV file with a mismatched header fails
    as soon as it is opened.
    """
    df = spark.read.load(path, fmt, _build_sentinel_schema(name), **FORMATS[fmt])
    sentinel_dfs = (df.filter(_is_sentinel(name, column)) for column in SCHEMAS[name])
    return union_by_name(
        *(sentinel_df.select("_metadata.file_path") for sentinel_df in sentinel_dfs)
    ).distinct()


def _build_sentinel_schema(name: str) -> StructType:
    schema = StructType.fromDDL(get_schema_ddl(name))
    for field in schema:
        field.metadata = {
            "EXISTS_DEFAULT": MISSING_COLUMN_SENTINELS[SCHEMAS[name][field.name]]
        }
    return schema


def _is_sentinel(name: str, column: str) -> Column:
    return F.col(column) == F.expr(MISSING_COLUMN_SENTINELS[SCHEMAS[name][column]])


def read_validated_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    """Validate tables with :func:`require_columns`, then read them. Jobs call this before writing any output."""
    require_columns(spark, folder, *names)
    return read_tables(spark, folder, *names)


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, validating the columns of its first file if one exists.

    If a later file is missing a column that the query uses, its micro-batch fails at read time, so validation needs no
    extra Spark job. The stream can be restarted once the file is replaced under the same name.
    """
    fmt = _detect_format(spark, folder, name)
    path = get_table_path(folder, name, fmt)
    try:
        _require_columns_in_first_file(spark, path, fmt, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if not is_folder(spark, path):
        # The file stream source accepts a single file only through a glob pattern.
        path = join_path(folder, "{" + table_entry(name, fmt) + "}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **FORMATS[fmt]
    )
    if fmt == "csv":
        # Spark already validates every CSV file's header against the schema.
        return _select_declared_columns(
            reader.load(path, fmt, get_schema_ddl(name)), name
        )
    return reader.load(path, fmt, _build_sentinel_schema(name)).select(
        *(_raise_if_column_missing(name, column) for column in SCHEMAS[name])
    )


def _raise_if_column_missing(name: str, column: str) -> Column:
    error_message = F.concat(
        F.col("_metadata.file_path"), F.lit(f" lacks the column {column}")
    )
    return (
        F.when(_is_sentinel(name, column), F.raise_error(error_message))
        .otherwise(F.col(column))
        .alias(column)
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select only the declared columns, because Spark appends partition columns even if the schema omits them."""
    return df.select(*SCHEMAS[name])


def _detect_format(spark: SparkSession, folder: str, name: str) -> str:
    for fmt in FORMATS:
        if exists(spark, get_table_path(folder, name, fmt)):
            return fmt
    raise FileNotFoundError(
        f"{folder} holds no table {name} ending in {', '.join(FORMATS)}"
    )
