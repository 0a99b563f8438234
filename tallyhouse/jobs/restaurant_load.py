"""Load the restaurant tables from a batch of raw text rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.loyalty.text_rows import (
    RESTAURANT_TABLES,
    rejected_rows,
    parse_valid_rows,
)
from tallyhouse.sources.catalog import create_namespace, register_table
from tallyhouse.sources.readers import read_validated_tables
from tallyhouse.sources.writers import write_tables


def load_restaurant(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    namespace: str = "restaurant",
    move: bool = False,
) -> dict[str, DataFrame]:
    """Create ``purchases``, ``menu`` and ``members`` in a catalog namespace and populate them from ``load_rows``.

    The tables are written to ``output_dir``, which can then be used as input to the loyalty jobs. Invalid rows go to
    ``rejected_rows`` with a reason. Set ``move`` to allow repointing a namespace from an earlier load's directory.
    Returns the four tables keyed by name.
    """
    (load_rows,) = read_validated_tables(spark, input_dir, "load_rows")
    create_namespace(spark, namespace, output_dir, move)
    tables = {table: parse_valid_rows(load_rows, table) for table in RESTAURANT_TABLES}
    written_tables = write_tables(
        {**tables, "rejected_rows": rejected_rows(load_rows)}, output_dir
    )
    return {
        name: register_table(spark, namespace, output_dir, name, df.schema)
        for name, df in written_tables.items()
    }
