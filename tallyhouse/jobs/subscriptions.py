"""Publish the standard subscription report and the payment ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import combine_metrics
from tallyhouse.operators.subscriptions import (
    billing,
    churn,
    moves,
    plan_mix,
    signups,
    upgrades,
)
from tallyhouse.sources.readers import read_validated_tables
from tallyhouse.sources.writers import write_table, write_tables


def publish_report(
    spark: SparkSession, input_dir: str, output_dir: str, year: int = 2020
) -> DataFrame:
    """Write the eleven subscription report tables and return the headline metrics.

    Annual plan sign-ups cover ``year``, the plan mix and downgrades are computed as of year end, and recent events are
    those after year end.
    """
    year_end = date(year, 12, 31)
    subscriptions, plans = read_validated_tables(
        spark, input_dir, "subscriptions", "subscription_plans"
    )
    reports = {
        "customer_count": signups.count_customers(subscriptions),
        "trials_by_month": signups.count_trials_by_month(subscriptions, plans),
        "events_since": signups.events_since(
            subscriptions, plans, since=date(year + 1, 1, 1)
        ),
        "annual_upgrades": signups.count_annual_upgrades(subscriptions, plans, year),
        "churn_rate": churn.calculate_churn_rate(subscriptions, plans),
        "churn_after_trial": churn.calculate_churn_after_trial(subscriptions, plans),
        "plan_after_trial": moves.count_plans_after_trial(subscriptions, plans),
        "downgrades": moves.downgrades_in_plan_order(
            subscriptions, plans, until=year_end
        ),
        "plan_mix_at": plan_mix.plan_mix_at(subscriptions, plans, as_of=year_end),
        "days_to_annual": upgrades.calculate_avg_days_to_annual(subscriptions, plans),
        "days_to_annual_bins": upgrades.bin_days_to_annual(subscriptions, plans),
    }
    written_tables = write_tables(reports, output_dir)
    annual_customers = written_tables["annual_upgrades"].withColumnRenamed(
        "customer_count", "annual_customers"
    )
    return combine_metrics(
        written_tables["customer_count"], written_tables["churn_rate"], annual_customers
    )


def publish_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    through: date = date(2022, 6, 30),
) -> DataFrame:
    """Write the ``payments`` table, with all payments and renewals due on or before the given date."""
    tables = read_validated_tables(
        spark, input_dir, "subscriptions", "subscription_plans", "plan_prices"
    )
    return write_table(
        billing.build_payment_schedule(*tables, through), output_dir, "payments"
    )
