"""Tests that partition counts scale with input size so that rows per task stay bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.delivery import orders, trips
from tallyhouse.operators.loyalty import dishes
from tests.support import assert_rows

ROWS_PER_TASK = 20_000
SIZES = (40_000, 640_000)


@pytest.fixture(autouse=True)
def small_cluster(configure, monkeypatch):
    """Scale task size down for test data and configure too few shuffle partitions for the larger inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "16k",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def iter_plan_nodes(plan) -> Iterator:
    yield plan
    children = plan.children()
    for child in (
        [plan.plan()]
        if "QueryStage" in plan.nodeName()
        else map(children.apply, range(children.size()))
    ):
        yield from iter_plan_nodes(child)


def get_max_groups_per_task(df: DataFrame) -> float:
    """Execute the query and return the highest average group count per task across its HashAggregate nodes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    return max(
        node.metrics().apply("numOutputRows").value()
        / node.inputRDDs().head().getNumPartitions()
        for node in iter_plan_nodes(plan)
        if node.nodeName() == "HashAggregate"
    )


@pytest.mark.parametrize("key", ["id", "int(id)", "if(id % 3 = 0, 7, id)"])
@pytest.mark.parametrize("rows", SIZES)
def test_skew_join_partition_count_scales_with_row_count(spark, rows, key):
    joined_df = joins.skew_join(
        spark.range(rows).selectExpr(f"{key} AS id"), spark.range(rows), "id"
    )
    assert joined_df.rdd.getNumPartitions() == rows // ROWS_PER_TASK
    assert joined_df.count() == rows


@pytest.mark.parametrize("member_count", [10, 10_000])
@pytest.mark.parametrize("rows", SIZES)
def test_buyer_count_has_bounded_groups_per_task(spark, rows, member_count):
    purchases_df = spark.range(rows, numPartitions=2).selectExpr(
        "string(id) AS customer_id",
        "date '2021-03-05' AS order_date",
        "id % 2 AS product_id",
    )
    members_df = spark.range(member_count).selectExpr(
        "string(id) AS customer_id", "date '2021-03-01' AS join_date"
    )
    menu_df = spark.range(2).selectExpr(
        "id AS product_id", "'soup' AS product_name", "3 AS price"
    )
    result_df = dishes.menu_performance(purchases_df, menu_df, members_df)
    assert get_max_groups_per_task(result_df) <= ROWS_PER_TASK
    assert [(row.buyers, row.member_items) for row in result_df.collect()] == [
        (rows // 2, member_count // 2)
    ] * 2


@pytest.mark.parametrize("rows", SIZES)
def test_avg_distance_has_bounded_groups_per_task(spark, rows):
    ids_df = spark.range(rows // 2, numPartitions=2)
    items_df = ids_df.selectExpr("id div 2 AS order_id", "id div 2 % 2 AS customer_id")
    runner_orders_df = ids_df.selectExpr(
        "id AS order_id", "id % 4 + 0.5D AS distance", "'' AS cancellation"
    )
    result_df = trips.avg_distance(
        orders.delivered_pizzas(items_df, runner_orders_df), grain="order"
    )
    assert get_max_groups_per_task(result_df) <= ROWS_PER_TASK
    assert_rows(result_df, [(0, 1.5), (1, 2.5)])


def test_spread_splits_hot_key_across_partitions_and_preserves_row_count(spark):
    skewed_df = spark.range(300_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 7, id) AS order_id"
    )
    partition_sizes = [
        size
        for _, size in joins.spread(skewed_df, "order_id", 24)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 30_000
