"""Register published tables in the Spark catalog so they can be queried as ``namespace.table``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import qualify_path, get_table_path


def create_namespace(
    spark: SparkSession, namespace: str, base_dir: str, allow_relocation: bool = False
) -> None:
    """Create a namespace for the tables in ``base_dir``.

    Raise ``ValueError`` if it already exists at another location, unless ``allow_relocation`` is set and all its tables
    are external. Relocating drops those tables from the catalog but leaves their data files in place.
    """
    if not (namespace.isascii() and namespace.isidentifier()):
        raise ValueError(f"{namespace!r} is not a plain namespace name")
    location = qualify_path(spark, base_dir)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{escaped_location}'"
    )
    current_location = unquote(
        dict(spark.sql(f"DESCRIBE NAMESPACE `{namespace}`").collect())["Location"]
    )
    if qualify_path(spark, current_location) == location:
        return
    tables = [
        table for table in spark.catalog.listTables(namespace) if not table.isTemporary
    ]
    if not allow_relocation or any(table.tableType != "EXTERNAL" for table in tables):
        raise ValueError(
            f"the namespace {namespace} already belongs to {current_location}"
        )
    for table in tables:
        spark.sql(f"DROP TABLE `{namespace}`.`{table.name}`")
    spark.sql(f"ALTER NAMESPACE `{namespace}` SET LOCATION '{escaped_location}'")


def register_table(
    spark: SparkSession, namespace: str, base_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Register a published table in the catalog, or refresh it if already registered, and return it."""
    qualified_name = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(qualified_name):
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)
    return spark.catalog.createTable(
        qualified_name,
        qualify_path(spark, get_table_path(base_dir, name)),
        "parquet",
        schema,
    )
