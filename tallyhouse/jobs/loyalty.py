"""Publish the restaurant's standard report and ledgers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import shared_probes
from tallyhouse.operators.loyalty import dishes, membership
from tallyhouse.operators.loyalty.points import STANDARD_RULES, PointsRules
from tallyhouse.operators.loyalty.summary import customer_summary
from tallyhouse.operators.loyalty.text_rows import RESTAURANT_TABLES
from tallyhouse.sources.readers import read_validated_tables
from tallyhouse.sources.writers import write_spreadsheets, write_tables


@shared_probes()
def publish_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    month: int = 1,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Write the twelve restaurant report tables and return the key metrics per customer.

    Seven of the reports are derived from two wider tables to avoid rescanning the purchases.
    """
    purchases, menu, members = read_validated_tables(
        spark, input_dir, *RESTAURANT_TABLES
    )
    base_reports = {
        "customer_summary": customer_summary(purchases, menu, members, month, rules),
        "member_ranking": membership.member_ranking(purchases, menu, members),
        "last_items_before_joining": membership.last_items_before_joining(
            purchases, menu, members
        ),
        "first_items": dishes.first_items(purchases, menu),
        "best_seller_by_customer": dishes.best_seller_by_customer(purchases, menu),
        "favourite_items": dishes.favourite_items(purchases, menu),
    }
    written_tables = write_tables(base_reports, output_dir)
    write_tables(
        _build_derived_reports(
            written_tables["customer_summary"], written_tables["member_ranking"]
        ),
        output_dir,
    )
    return written_tables["customer_summary"].drop(
        "total_items", "member_items_in_month", "member_points_in_month"
    )


def _build_derived_reports(
    summary: DataFrame, ranked_ledger: DataFrame
) -> dict[str, DataFrame]:
    def select_customer_metrics(item_count_col: str, **metric_cols: str) -> DataFrame:
        columns = (
            F.col(source_col).alias(alias) for alias, source_col in metric_cols.items()
        )
        return summary.filter(F.col(item_count_col) > 0).select("customer_id", *columns)

    return {
        "member_ledger": ranked_ledger.drop("ranking"),
        "first_items_as_member": ranked_ledger.filter(F.col("ranking") == 1).select(
            "customer_id", "product_name"
        ),
        "visit_days": summary.select("customer_id", "days_visited"),
        "total_spend": select_customer_metrics(
            "total_items", total_amount_spent="total_amount_spent"
        ),
        "points": select_customer_metrics("total_items", total_points="total_points"),
        "points_welcome_week": select_customer_metrics(
            "member_items_in_month", total_points="member_points_in_month"
        ),
        "spend_before_joining": select_customer_metrics(
            "items_before_joining",
            total_items="items_before_joining",
            total_amount_spent="spent_before_joining",
        ),
    }


def publish_ledger(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the purchase ledger as CSV files that staff can open in a spreadsheet."""
    ledger = membership.member_ledger(
        *read_validated_tables(spark, input_dir, *RESTAURANT_TABLES)
    )
    return write_spreadsheets(ledger, output_dir, "member_ledger")


def publish_ranked_ledger(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the purchase ledger as CSV files, with each member's purchases ranked by date."""
    ledger = membership.member_ranking(
        *read_validated_tables(spark, input_dir, *RESTAURANT_TABLES)
    )
    return write_spreadsheets(ledger, output_dir, "member_ranking")
