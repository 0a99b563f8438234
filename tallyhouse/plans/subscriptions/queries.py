"""Subscription lifecycle queries over ``subscriptions``, ``subscription_plans`` and ``plan_prices``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import plan_periods
from tallyhouse.jobs.subscriptions import publish_payments, publish_report
from tallyhouse.models.churn_risk import score_churn_risk
from tallyhouse.models.plan_forecast import forecast_plan_mix
from tallyhouse.operators.subscriptions import (
    billing,
    churn,
    moves,
    plan_mix,
    signups,
    upgrades,
)
from tallyhouse.operators.subscriptions.audit import audit_subscriptions
from tallyhouse.sources.files import generate_output_path
from tallyhouse.sources.readers import read_table, read_tables


def _read_subscription_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "subscriptions", "subscription_plans")


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unknown plans, and duplicate or conflicting changes in the subscription history."""
    return audit_subscriptions(*_read_subscription_tables(spark, data_dir))


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eleven report tables and return the all-time customer count, churn and annual plan sign-ups."""
    return publish_report(
        spark, data_dir, generate_output_path(spark, "subscription-report")
    )


def plan_periods_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the plan periods table through 2020, then merge in all later changes."""
    return plan_periods.backfill(
        spark, data_dir, generate_output_path(spark, "plan-periods")
    )


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers across the full subscription history."""
    return signups.count_customers(read_table(spark, data_dir, "subscriptions"))


def trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts by month of year."""
    return signups.count_trials_by_month(*_read_subscription_tables(spark, data_dir))


def trials_by_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trial starts by year and month."""
    return signups.count_trials_by_month(
        *_read_subscription_tables(spark, data_dir), by="month_start"
    )


def events_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count start events per plan after 2020."""
    return signups.events_since(*_read_subscription_tables(spark, data_dir))


def annual_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers who started the annual plan in 2020."""
    return signups.count_annual_upgrades(*_read_subscription_tables(spark, data_dir))


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn events as a count and as a percentage of customers."""
    return churn.calculate_churn_rate(*_read_subscription_tables(spark, data_dir))


def churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials followed directly by churn, with the percentage of customers rounded down."""
    return churn.calculate_churn_after_trial(
        *_read_subscription_tables(spark, data_dir)
    )


def churn_after_trial_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials followed directly by churn, with the percentage of customers rounded to the nearest integer."""
    return churn.calculate_churn_after_trial(
        *_read_subscription_tables(spark, data_dir), rounding="nearest"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each monthly cohort's retention at every subsequent month end."""
    return churn.calculate_cohort_retention(*_read_subscription_tables(spark, data_dir))


def winbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize win-back counts and time to reactivation by churn month and previous plan."""
    return churn.summarize_winbacks(*_read_subscription_tables(spark, data_dir))


def plan_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from a trial to each plan."""
    return moves.count_plans_after_trial(*_read_subscription_tables(spark, data_dir))


def downgrades_in_plan_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pro monthly customers through 2020 by their next plan, with rows ordered by plan ID."""
    return moves.downgrades_in_plan_order(*_read_subscription_tables(spark, data_dir))


def downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of customers who moved from pro monthly down to basic monthly during 2020."""
    return moves.count_downgrades(*_read_subscription_tables(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plan-to-plan transition with its share and the time spent on the previous plan."""
    return moves.summarize_plan_transitions(*_read_subscription_tables(spark, data_dir))


def plan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each plan's survival curve in days, treating open periods as right-censored."""
    return moves.plan_survival(*_read_subscription_tables(spark, data_dir))


def days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average number of days from trial to the annual plan."""
    return upgrades.calculate_avg_days_to_annual(
        *_read_subscription_tables(spark, data_dir)
    )


def days_to_annual_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days from trial to the annual plan into the standard report's 30-day bins."""
    return upgrades.bin_days_to_annual(*_read_subscription_tables(spark, data_dir))


def days_to_annual_aligned_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group days from trial to the annual plan into bins whose edges match their labels, with per-bin averages."""
    return upgrades.bin_days_to_annual_aligned(
        *_read_subscription_tables(spark, data_dir)
    )


def plan_mix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per plan as of 2020-12-31, excluding customers who changed plan on that date."""
    return plan_mix.plan_mix_at(*_read_subscription_tables(spark, data_dir))


def plan_mix_at_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per plan as of 2020-12-31, including changes made on that date."""
    return plan_mix.plan_mix_at(
        *_read_subscription_tables(spark, data_dir), inclusive=True
    )


def monthly_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per plan at each month end, along with customers gained and lost."""
    return plan_mix.calculate_monthly_plan_mix(
        *_read_subscription_tables(spark, data_dir)
    )


def plan_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the plan mix for the twelve months after 2020."""
    return forecast_plan_mix(*_read_subscription_tables(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the 90-day churn risk of each subscriber active at the end of 2020."""
    return score_churn_risk(*_read_subscription_tables(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate month-end recurring revenue (MRR), splitting its change into new, upgrade, downgrade and churn."""
    return billing.calculate_monthly_revenue(
        *_read_subscription_tables(spark, data_dir),
        read_table(spark, data_dir, "plan_prices")
    )


def payments_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all payments due through 2022-06-30, including renewals."""
    return publish_payments(spark, data_dir, generate_output_path(spark, "payments"))
