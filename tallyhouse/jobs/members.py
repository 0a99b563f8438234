"""Maintain a table with one join date per loyalty member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.loyalty.activity import first_join_dates
from tallyhouse.operators.loyalty.text_rows import (
    get_latest_member_changes,
    get_rejected_member_changes,
)
from tallyhouse.sources.files import checkpoint_dataframe
from tallyhouse.sources.incremental import AppendTable, KeyedTable, reserve_batch
from tallyhouse.sources.readers import read_validated_tables
from tallyhouse.sources.schemas import get_schema_ddl

INITIAL_BATCH_ID = 0


def get_member_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the member table, which records the batch id and type of each member's last change."""
    schema = f"{get_schema_ddl('members')}, changed_in bigint, last_change string"
    return KeyedTable(spark, output_dir, "current_members", schema, ["customer_id"])


def upsert_members(
    spark: SparkSession, input_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Upsert sign-ups and join date corrections from ``load_rows`` into the member table.

    The first run initializes the table from ``members``; later batches need only ``load_rows``. Batch ids must
    increase, and reusing an id with different rows is rejected. Invalid member rows are quarantined in
    ``rejected_member_rows``. Returns all members with their ``outcome`` for this batch.
    """
    if batch <= INITIAL_BATCH_ID:
        raise ValueError(f"batches of changes are numbered from {INITIAL_BATCH_ID + 1}")
    (load_rows,) = read_validated_tables(spark, input_dir, "load_rows")
    table = get_member_table(spark, output_dir)
    reserve_batch(table, batch, load_rows)
    if table.last_batch() is None:
        initial_members = first_join_dates(
            *read_validated_tables(spark, input_dir, "members")
        )
        table.upsert(
            initial_members.withColumns(
                {"changed_in": F.lit(INITIAL_BATCH_ID), "last_change": F.lit("loaded")}
            ),
            INITIAL_BATCH_ID,
        )

    quarantine = AppendTable(
        spark,
        output_dir,
        "rejected_member_rows",
        f"{get_schema_ddl('load_rows')}, reason string",
    )
    quarantine.append(get_rejected_member_changes(load_rows), batch)
    incoming = checkpoint_dataframe(get_latest_member_changes(load_rows))
    changes = _filter_effective_changes(
        incoming, table.read(before=batch, matching=incoming.select("customer_id"))
    )
    table.upsert(changes.withColumn("changed_in", F.lit(batch)), batch)

    outcome = F.when(F.col("changed_in") == batch, F.col("last_change")).otherwise(
        "unchanged"
    )
    return table.read(before=batch + 1).select(
        "customer_id", "join_date", outcome.alias("outcome")
    )


def _filter_effective_changes(
    changes: DataFrame, existing_members: DataFrame
) -> DataFrame:
    existing_dates = existing_members.select(
        "customer_id",
        F.col("join_date").alias("stored_date"),
        F.lit("updated").alias("kind"),
    )
    return (
        changes.join(existing_dates, "customer_id", "left")
        .filter(~F.col("join_date").eqNullSafe(F.col("stored_date")))
        .select(
            "customer_id",
            "join_date",
            F.coalesce("kind", F.lit("inserted")).alias("last_change"),
        )
    )
