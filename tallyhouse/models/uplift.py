"""Estimate the incremental spend from enrolling each non-member in the loyalty programme.

A pre/post comparison of members overstates the effect, because customers tend to join while they are active. Joiners
are therefore matched with controls who visited in the same month without joining, and who had the same new-customer
status and prior spend tier. The join month is excluded from the outcome.

Some controls join later. Including them biases the estimate downward, as they are also treated. Excluding them biases
it upward, as it overrepresents churned customers. The estimate is the midpoint of these bounds, and its error includes
half the gap. It is still observational and subject to unobserved confounding, so validate it with a randomized trial.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month
from tallyhouse.functions.numbers import coalesce_zero, total
from tallyhouse.operators.loyalty.activity import (
    customer_days,
    first_join_date,
    total_signups,
)
from tallyhouse.operators.recency import latest_day
from tallyhouse.operators.relational import filter_not_null, prepend_key_hash
from tallyhouse.sources.files import checkpoint_dataframe


def expansion_uplift(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    months: int = 3,
    as_of: date | None = None,
    clip_quantile: float = 0.995,
) -> DataFrame:
    """Estimate enrolment uplift, returning one row per purchasing customer who has never signed up.

    ``recent_spend`` covers the last ``months`` complete months, and ``spend_tier`` is its log2 bucket.
    ``uplift`` is the expected incremental spend over ``months`` months if the customer enrols on their next visit,
    reported with ``uplift_error`` and the tier's ``matched_joiners``. If no joiners could be matched, it is 0 with a
    null error. ``visit_chance`` is the probability of a visit within a month, and ``expected_uplift`` is
    ``uplift * visit_chance``; its sum is the expected gain from enrolling every visitor for one month.
    ``worth_enrolling`` flags customers whose uplift exceeds twice its error.

    Only months that are complete on ``as_of`` are used. It defaults to the latest purchase date, ignoring outlier
    dates. Outcomes are winsorized at ``clip_quantile`` so that one widely shared card cannot dominate the estimate;
    set it to 1 to disable clipping.
    """
    as_of_date = F.lit(as_of or latest_day(purchases, "order_date")).cast("date")
    last_month = epoch_month(F.date_add(as_of_date, 1)) - 1
    activity = checkpoint_dataframe(_customer_months(purchases, menu, members, months))
    prospects = checkpoint_dataframe(
        _get_non_member_tiers(activity, last_month, months)
    )
    # A tier is the log2 of a 64-bit number, so per-tier tables have at most 64 rows.
    effects = _estimate_tier_effects(
        activity.filter(F.col("month_no") + months <= last_month), clip_quantile
    ).toArrow()
    per_tier, (default_uplift, default_error) = _shrink_tier_effects(effects)
    retention = prospects.groupBy(F.col("earlier_tier").alias("spend_tier")).agg(
        F.count("*").alias("observed"), F.count_if("came").alias("returned")
    )
    scored = prospects.join(
        F.broadcast(purchases.sparkSession.createDataFrame(per_tier)),
        "spend_tier",
        "left",
    )

    uplift = F.coalesce("uplift", F.lit(default_uplift))
    error = F.coalesce("error", F.lit(default_error))
    visit_probability = (coalesce_zero("returned") + 1) / (
        coalesce_zero("observed") + 2
    )
    return scored.join(F.broadcast(retention), "spend_tier", "left").select(
        "customer_id",
        "recent_spend",
        "spend_tier",
        coalesce_zero("joiners").alias("matched_joiners"),
        uplift.alias("uplift"),
        error.alias("uplift_error"),
        visit_probability.alias("visit_chance"),
        (uplift * visit_probability).alias("expected_uplift"),
        (uplift > 2 * error).eqNullSafe(True).alias("worth_enrolling"),
    )


def _spend_tier(spend: Column | str) -> Column:
    return F.floor(F.log2(F.greatest(spend, F.lit(0)) + 1)).cast("int")


def _customer_months(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, months: int
) -> DataFrame:
    """Return one row per customer and month with a visit, with spend in the preceding and following ``months``."""
    window = Window.partitionBy(prepend_key_hash("customer_id")).orderBy("month_no")
    return (
        customer_days(filter_not_null(purchases, "customer_id"), menu, members)
        .withColumns(
            {
                "join_month": epoch_month(first_join_date()),
                "is_member": total_signups() > 0,
            }
        )
        .filter("visited")
        .groupBy(
            "customer_id",
            "is_member",
            "join_month",
            epoch_month(F.col("day")).alias("month_no"),
        )
        .agg(total("spend").alias("spend"))
        .withColumns(
            {
                "is_new": F.lag("month_no").over(window).isNull(),
                "spend_before": coalesce_zero(
                    F.sum("spend").over(window.rangeBetween(-months, -1))
                ),
                "spend_after": coalesce_zero(
                    F.sum("spend").over(window.rangeBetween(1, months))
                ),
            }
        )
    )


def _estimate_tier_effects(activity: DataFrame, clip_quantile: float) -> DataFrame:
    """Return matched ``joiners``, the mean effect (``lead``), its ``variance`` and ``half_gap`` per ``spend_tier``."""
    month = F.col("month_no")
    eligible = activity.filter(~F.col("is_member") | (month <= F.col("join_month")))
    outcome_cap = eligible.agg(
        F.percentile_approx("spend_after", clip_quantile)
    ).scalar()
    is_treated = month.eqNullSafe(F.col("join_month"))
    outcome = F.col("outcome")
    is_never_treated = ~F.col("is_member")
    n_treated = F.col("joiners")
    n_control = F.col("others")
    strata = (
        eligible.withColumn("outcome", F.least("spend_after", outcome_cap))
        .groupBy(month, "is_new", _spend_tier("spend_before").alias("spend_tier"))
        .agg(
            F.count_if(is_treated).alias("joiners"),
            F.count_if(is_never_treated).alias("others"),
            (
                F.avg(F.when(is_treated, outcome)) - F.avg(F.when(~is_treated, outcome))
            ).alias("low"),
            (
                F.avg(F.when(is_treated, outcome))
                - F.avg(F.when(is_never_treated, outcome))
            ).alias("high"),
            # Floor the variance at 1: spend is in whole units, so even identical outcomes have limited precision.
            F.greatest(F.var_samp(outcome), F.lit(1.0)).alias("spread"),
        )
        .filter((n_treated > 0) & (n_control > 0))
    )
    low, high = (
        F.sum(F.col(bound) * n_treated) / F.sum(n_treated) for bound in ("low", "high")
    )
    return strata.groupBy("spend_tier").agg(
        F.sum(n_treated).alias("joiners"),
        ((high + low) / 2).alias("lead"),
        ((high - low) / 2).alias("half_gap"),
        (
            F.sum(F.col("spread") * n_treated * (1 + n_treated / n_control))
            / F.sum(n_treated) ** 2
        ).alias("variance"),
    )


def _shrink_tier_effects(
    effects: pa.Table,
) -> tuple[pa.Table, tuple[float, float | None]]:
    """Return each tier's ``uplift`` and ``error``, plus fallback values for tiers without joiners.

    Empirical Bayes shrinks each tier's effect toward the overall mean. Shrinkage is stronger when the between-tier
    variance is small relative to the tier's sampling variance.
    """
    joiners, effect, variance, gap = (
        effects[name].to_numpy() for name in ("joiners", "lead", "variance", "half_gap")
    )
    weight = joiners / max(joiners.sum(), 1)
    overall_effect = weight @ effect
    overall_variance = weight**2 @ variance
    overall_gap = weight @ gap
    between_variance = max(
        weight @ ((effect - overall_effect) ** 2 - (1 - weight) * variance), 0.0
    )
    reliability = between_variance / (between_variance + variance)
    pooled_gap = reliability * gap + (1 - reliability) * overall_gap
    per_tier = {
        "spend_tier": effects["spend_tier"],
        "joiners": effects["joiners"],
        "uplift": reliability * effect + (1 - reliability) * overall_effect,
        "error": np.sqrt(
            reliability * variance
            + (1 - reliability) ** 2 * overall_variance
            + pooled_gap**2
        ),
    }
    default_error = (
        float(np.sqrt(between_variance + overall_variance + overall_gap**2))
        if len(effect)
        else None
    )
    return pa.table(per_tier), (float(overall_effect), default_error)


def _get_non_member_tiers(
    activity: DataFrame, last_month: Column, months: int
) -> DataFrame:
    """Return each non-member's current tier, prior-month tier (null if new) and whether they visited last month."""
    month = F.col("month_no")

    def sum_trailing_spend(end_month: Column) -> Column:
        return total(
            F.when(month.between(end_month - months + 1, end_month), F.col("spend"))
        )

    return (
        activity.filter(~F.col("is_member"))
        .groupBy("customer_id")
        .agg(
            sum_trailing_spend(last_month).alias("recent_spend"),
            _spend_tier(sum_trailing_spend(last_month)).alias("spend_tier"),
            F.when(
                F.min(month) < last_month,
                _spend_tier(sum_trailing_spend(last_month - 1)),
            ).alias("earlier_tier"),
            (F.count_if(month == last_month) > 0).alias("came"),
        )
    )
