"""Forecast the plan mix with a Markov chain over month-end states."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import filter_not_null, union_by_name
from tallyhouse.operators.subscriptions.history import (
    customer_history_window,
    get_deduplicated_events,
)
from tallyhouse.sources.files import stored


def forecast_plan_mix(
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: date = date(2020, 12, 31),
    months: int = 12,
) -> DataFrame:
    """Forecast customers per plan for ``months`` months after the month end ``as_of``, assuming no new customers.

    Monthly transition rates between plans are estimated from all consecutive month ends up to ``as_of``.
    """
    events = get_deduplicated_events(
        subscriptions.filter(F.col("start_date") <= as_of), plans
    )
    spells = stored(_spell_counts(events, as_of), "plan-spells")
    transition_rates = stored(_monthly_transition_rates(spells), "plan-rates")
    current_customers = total(F.when(F.col("next_plan_id").isNull(), F.col("spells")))
    monthly_mixes = [
        spells.groupBy("plan_id").agg(current_customers.alias("expected_customers"))
    ]
    for month in range(1, months + 1):
        next_mix = (
            list_join(transition_rates, monthly_mixes[-1], "plan_id")
            .groupBy(F.col("next_plan_id").alias("plan_id"))
            .agg(
                F.sum(F.col("expected_customers") * F.col("rate")).alias(
                    "expected_customers"
                )
            )
        )
        monthly_mixes.append(
            stored(next_mix.select(F.lit(month).alias("months_ahead"), "*"), "plan-mix")
        )
    return union_by_name(*monthly_mixes[1:])


def _spell_counts(events: DataFrame, as_of: date) -> DataFrame:
    """Count ``spells`` and their monthly self-transitions (``stays``) per plan and next plan (null if ongoing).

    A spell is a period on one plan that starts with a customer's last event of a month. Events superseded in the same
    month count as 0, but their plan still appears in the forecast.
    """
    month = F.col("month_no")
    starts_spell = F.col("starts_spell")
    first_forecast_month = epoch_month(F.lit(as_of)) + 1
    later_events = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("start_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn("month_no", epoch_month(F.col("start_date")))
        .withColumn(
            "month_ends",
            F.coalesce(
                F.lead(month).over(customer_history_window()), first_forecast_month
            )
            - month,
        )
        .withColumn("starts_spell", F.col("month_ends") > 0)
        .withColumn(
            "next_plan_id",
            F.last(F.when(starts_spell, F.col("plan_id")), ignorenulls=True).over(
                later_events
            ),
        )
        .groupBy("plan_id", "next_plan_id")
        .agg(
            F.count_if(starts_spell).alias("spells"),
            (F.sum("month_ends") - F.count_if(starts_spell)).alias("stays"),
        )
    )


def _monthly_transition_rates(spells: DataFrame) -> DataFrame:
    """Return each plan's monthly transition ``rate`` to ``next_plan_id``. Plans with no observations are absorbing."""
    self_transitions = (
        spells.groupBy("plan_id")
        .agg(F.sum("stays").alias("cases"))
        .withColumn("next_plan_id", F.col("plan_id"))
    )
    transitions = filter_not_null(spells, "next_plan_id").select(
        "plan_id", "next_plan_id", F.col("spells").alias("cases")
    )
    rate = F.try_divide("cases", F.sum("cases").over(Window.partitionBy("plan_id")))
    return union_by_name(
        self_transitions, transitions.filter(F.col("cases") > 0)
    ).withColumn("rate", F.coalesce(rate, F.lit(1.0)))
