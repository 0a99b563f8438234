"""Restaurant sales and loyalty queries over ``purchases``, ``menu``, ``members`` and ``load_rows``."""

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import loyalty as loyalty_jobs
from tallyhouse.jobs.members import upsert_members
from tallyhouse.jobs.restaurant_load import load_restaurant
from tallyhouse.models import baskets, recommender, segments, uplift
from tallyhouse.operators.loyalty import dishes, membership, points, spend, visits
from tallyhouse.operators.loyalty.audit import restaurant_audit
from tallyhouse.operators.loyalty.text_rows import RESTAURANT_TABLES
from tallyhouse.operators.relational import union_by_name
from tallyhouse.sources.files import generate_output_path
from tallyhouse.sources.readers import read_table, read_tables


def restaurant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw text batch into three typed tables and return their union, tagged by target table."""
    namespace = f"restaurant_{crc32(str(data_dir).encode()):08x}"
    tables = load_restaurant(
        spark, data_dir, generate_output_path(spark, "restaurant"), namespace, move=True
    )
    return union_by_name(
        *(
            tables[name].select(F.lit(name).alias("target_table"), "*")
            for name in RESTAURANT_TABLES
        )
    )


def members_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the members table, upsert the raw text batch, and label each member as inserted, updated or unchanged."""
    return upsert_members(
        spark, data_dir, generate_output_path(spark, "members"), batch=1
    )


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values, unknown dishes and duplicate IDs that would distort the report."""
    return restaurant_audit(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve report tables and return each customer's visits, spend, points and pre-membership purchases."""
    return loyalty_jobs.publish_report(
        spark, data_dir, generate_output_path(spark, "loyalty-report")
    )


def member_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every purchase with its dish, price and the customer's membership status at purchase time."""
    return loyalty_jobs.publish_ledger(
        spark, data_dir, generate_output_path(spark, "ledger")
    )


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger with member purchases ranked by date per customer."""
    return loyalty_jobs.publish_ranked_ledger(
        spark, data_dir, generate_output_path(spark, "ranked-ledger")
    )


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate total spend per customer."""
    return spend.calculate_total_spend(
        *read_tables(spark, data_dir, "purchases", "menu")
    )


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each member's item count and spend before their join date."""
    return spend.calculate_spend_before_joining(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to spend deciles to identify high-spending non-members."""
    return spend.assign_spend_deciles(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visit days per customer."""
    return visits.count_visit_days(read_table(spark, data_dir, "purchases"))


def visit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's visit date range, gaps, longest streak and most frequent day of week."""
    return visits.summarize_visit_patterns(read_table(spark, data_dir, "purchases"))


def lapsed_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regular customers who have been inactive much longer than their typical gap between visits."""
    return visits.lapsed_regulars(*read_tables(spark, data_dir, "purchases", "members"))


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dishes each customer bought on their first purchase date."""
    return dishes.first_items(*read_tables(spark, data_dir, "purchases", "menu"))


def best_seller_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchases of the best-selling dish."""
    return dishes.best_seller_by_customer(
        *read_tables(spark, data_dir, "purchases", "menu")
    )


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased dishes."""
    return dishes.favourite_items(*read_tables(spark, data_dir, "purchases", "menu"))


def menu_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dishes by monthly revenue, including customer reach and member sales."""
    return dishes.menu_performance(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def first_items_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first dishes each member bought after joining."""
    return membership.first_items_as_member(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def last_items_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last dishes each member bought before joining."""
    return membership.last_items_before_joining(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def program_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare member visits and spend in the 90 days before and after joining, by join-month cohort."""
    return membership.program_effect(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the total loyalty points for each customer's purchases."""
    return points.points(*read_tables(spark, data_dir, "purchases", "menu"))


def points_welcome_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate members' January points, with double points for the bonus dish and the first week of membership."""
    return points.points_in_month(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def points_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each member's points balance as of 2021-01-31."""
    return points.points_balance(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements with each member's item count, points earned and running balance."""
    return points.build_monthly_statements(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of dishes, with a minimum support of 0.2% of visits."""
    return baskets.frequent_baskets(read_table(spark, data_dir, "purchases"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(
        *read_tables(spark, data_dir, "purchases", "menu")
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five dishes each customer has not bought, using a model trained on purchases before 2022."""
    return recommender.recommend_dishes(
        *read_tables(spark, data_dir, "purchases", "menu")
    )


def expansion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three-month spend uplift from enrolling each non-member."""
    return uplift.expansion_uplift(
        *read_tables(spark, data_dir, "purchases", "menu", "members")
    )
