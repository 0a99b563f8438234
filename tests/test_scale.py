"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs import loyalty
from tallyhouse.operators import joins
from tallyhouse.operators.delivery import cleaning, orders, trips, waits
from tallyhouse.operators.loyalty import membership, points, spend
from tallyhouse.operators.subscriptions import churn, upgrades
from tallyhouse.plans.index import QUERIES
from tallyhouse.sources import lookups
from tallyhouse.sources.files import stored
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tests.support import assert_rows, make_df

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
COPIES = 300_000


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.value_counts().field("counts").to_pylist()


@pytest.fixture
def salt_everything(configure, monkeypatch):
    """Force salted joins on small tables by disabling broadcasts and lowering the hot key threshold."""
    configure({**NO_BROADCASTS, "spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr(joins, "MAX_LIST_BYTES", -1)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_PROBE_HITS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(joins, "SALTS_PER_PARTITION", 1)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, salt_everything, how, match_nulls):
    customers = (
        ["hot"] * 9
        + [None] * 5
        + ["hot but unmatched"] * 4
        + ["cold", "cold and unmatched"]
    )
    purchases = make_df(
        spark, "purchases", [(customer, None, 1) for customer in customers]
    ).repartition(3)
    members = make_df(
        spark,
        "members",
        [("hot", "2021-01-01"), ("hot", None), (None, "2021-01-02"), ("cold", None)],
    )
    salted = joins.skew_join(
        purchases, members, "customer_id", how=how, match_nulls=match_nulls
    )

    left_key = F.col("customer_id")
    right_key = F.col("card")
    condition = left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
    assert "_salt" in get_physical_plan(salted)
    assert_rows(
        salted,
        purchases.join(members.toDF("card", "join_date"), condition, how).drop("card"),
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_matches_unsalted_join(
    spark, salt_everything, how, match_nulls
):
    days = ["2021-01-01", "2021-01-02", None]
    purchase_rows = [("hot", day, 1) for day in [*days, "2021-01-03"]] * 4 + [
        ("cold", days[0], 1),
        (None, None, 1),
    ]
    member_rows = [("hot", days[0]), ("hot", None), (None, None)] * 5 + [
        ("hot", days[1])
    ]
    purchases = make_df(spark, "purchases", purchase_rows).repartition(3)
    members = (
        make_df(spark, "members", member_rows)
        .toDF("customer_id", "order_date")
        .repartition(2)
    )
    keys = members.columns

    salted = joins.two_sided_skew_join(
        purchases, members, *keys, other_probe=members, how=how, match_nulls=match_nulls
    )
    assert "_lane" in get_physical_plan(salted)
    if match_nulls:
        assert_rows(salted, joins.null_safe_join(purchases, members, *keys, how=how))
    else:
        assert_rows(salted, purchases.join(members, keys, how))


def test_salted_join_matches_int_and_bigint_keys(spark, salt_everything):
    facts = spark.range(20).selectExpr("int(least(id, 2)) AS id")
    salted = joins.skew_join(facts, spark.range(3), "id")
    assert "_salt" in get_physical_plan(salted)
    assert_rows(salted, facts)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, configure, hot_key
):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    facts = spark.range(COPIES, numPartitions=24).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    joined = joins.skew_join(facts, facts.groupBy("key").count(), "key", how="left")
    assert sum(count_rows_per_task(joined)) == COPIES
    assert max(count_rows_per_task(joined)) < COPIES / 10


@pytest.mark.parametrize(
    "operator",
    [
        membership.member_ledger,
        membership.member_ranking,
        membership.first_items_as_member,
    ],
)
def test_skewed_member_rows_are_distributed_across_partitions(
    spark, configure, operator
):
    configure(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    members = spark.range(COPIES, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 'HOUSE', string(id)) AS customer_id",
        "date '2021-01-01' AS join_date",
    )
    purchases = make_df(
        spark, "purchases", [("HOUSE", "2021-02-01", 1), ("1", "2021-02-01", 1)]
    )
    result = operator(purchases, make_df(spark, "menu", [(1, "soup", 3)]), members)
    assert sum(count_rows_per_task(result)) == COPIES // 3 + 1
    assert max(count_rows_per_task(result)) < COPIES / 10


def test_lookup_table_is_broadcast_only_when_small(spark, configure):
    configure(NO_BROADCASTS)
    facts = spark.range(1000)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.list_join(facts, spark.range(100), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.list_join(facts, spark.range(10**9), "id")
    )


def copies(spark, table, *rows):
    return (
        make_df(spark, table, rows)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))
        .drop("copy")
    )


def test_many_to_many_hot_key_is_aggregated_without_join_explosion(spark):
    pair_count = COPIES**2

    purchases = copies(spark, "purchases", ("A", "2021-01-01", 1))
    members = copies(spark, "members", ("A", "2021-01-05"))
    menu = make_df(spark, "menu", [(1, "soup", 3)])
    assert_rows(
        spend.calculate_spend_before_joining(purchases, menu, members),
        [("A", pair_count, 3 * pair_count)],
    )
    assert_rows(
        points.points_balance(purchases, menu, members), [("A", 30 * pair_count)]
    )

    items = copies(spark, "customer_orders", (1, 5, 1, "", "", "2021-03-01 10:00:00"))
    runs = cleaning.clean_runs(
        copies(spark, "runner_orders", (1, 9, "2021-03-01 10:12:00", "2.5km", "9", ""))
    )
    assert_rows(
        orders.largest_order(orders.delivered_pizzas(items, runs)), [(pair_count,)]
    )
    assert_rows(trips.avg_distance(orders.delivered_pizzas(items, runs)), [(5, 2.5)])
    assert_rows(waits.prep_minutes_by_size(items, runs), [(pair_count, 12)])

    changes = copies(spark, "subscriptions", (1, 0, "2020-01-01"), (1, 3, "2020-01-08"))
    plans = make_df(spark, "subscription_plans", [(0, "trial"), (3, "pro annual")])
    assert_rows(
        upgrades.bin_days_to_annual_aligned(changes, plans),
        [("0-30 days", pair_count, 7)],
    )
    assert_rows(churn.calculate_churn_after_trial(changes, plans), [(0, 0)])


@pytest.mark.parametrize(
    ("name", "fragment"),
    [
        ("loyalty/points_balance", "LessThanOrEqual(order_date,2021-01-31)"),
        (
            "loyalty/total_spend",
            "ReadSchema: struct<customer_id:string,product_id:bigint>",
        ),
        (
            "delivery/hourly_volume",
            "ReadSchema: struct<order_id:bigint,order_time:timestamp_ntz>",
        ),
        (
            "delivery/delivered_by_type",
            "ReadSchema: struct<order_id:bigint,pizza_id:bigint>",
        ),
        (
            "delivery/delivered_by_type",
            "ReadSchema: struct<order_id:bigint,cancellation:string>",
        ),
        ("subscriptions/annual_upgrades", "GreaterThanOrEqual(start_date,2020-01-01)"),
        ("subscriptions/plan_mix_at", "LessThanOrEqual(start_date,2020-12-31)"),
    ],
)
def test_salting_preserves_predicate_pushdown_and_column_pruning(
    spark, configure, salt_everything, messy_dir, name, fragment
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert fragment in get_physical_plan(QUERIES[name](spark, messy_dir))


@pytest.mark.parametrize(
    "name",
    [
        "loyalty/monthly_statements",
        "loyalty/spend_deciles",
        "delivery/active_customers",
        "delivery/top_extra",
        "subscriptions/days_to_annual_bins",
        "subscriptions/monthly_plan_mix",
        "subscriptions/plan_after_trial",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_global_window(spark, messy_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_labelling_does_not_shuffle_orders(spark, configure, messy_dir):
    configure(NO_BROADCASTS)
    plan = get_physical_plan(QUERIES["delivery/item_labels"](spark, messy_dir))
    assert "Exchange" not in plan[: plan.index("FileScan parquet [order_id")]


def count_history_rows_scanned(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    history_scans = [
        scan
        for scan in scans
        if "Scan parquet" in scan.nodeName() and "/history/" in scan.toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in history_scans)


@pytest.mark.parametrize(
    ("recent", "max_blocks"), [(100, 50_000), (5000, 50_000), (5000, 100)]
)
def test_append_table_lookup_of_recent_and_old_keys_skips_most_rows(
    spark, configure, monkeypatch, tmp_path, recent, max_blocks
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    monkeypatch.setattr(lookups, "MAX_BLOCKS", max_blocks)
    history = AppendTable(
        spark, str(tmp_path), "history", "order_id bigint", sort_by="order_id"
    )
    order_ids = spark.range(COPIES).selectExpr(
        "if(id % 1000 = 500, NULL, id) AS order_id"
    )
    history.append(order_ids.coalesce(1).sortWithinPartitions(F.rand(0)), 0)

    lookup_keys = stored(
        order_ids.filter(
            f"order_id IS NULL OR order_id = 7 OR order_id >= {COPIES - recent}"
        ),
        "wanted",
    )
    matched = history.read(matching=lookup_keys)
    assert_rows(matched, lookup_keys)
    assert 0 < count_history_rows_scanned(matched) < COPIES / 20


def test_keyed_table_lookup_of_sparse_keys_skips_most_rows(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    history = KeyedTable(
        spark, str(tmp_path), "history", "card string, points bigint", ["card"]
    )
    customers = spark.range(COPIES, numPartitions=1).selectExpr(
        "concat('C', id) AS card", "id AS points"
    )
    history.upsert(customers, 0)
    history.upsert(
        customers.filter("points % 10000 = 0").withColumn("points", F.lit(-1)), 1
    )

    matched = history.read(
        matching=stored(customers.filter("points % 5000 = 0").select("card"), "wanted")
    )
    assert_rows(
        matched,
        [
            (f"C{index}", index if index % 10_000 else -1)
            for index in range(0, COPIES, 5000)
        ],
    )
    assert 0 < count_history_rows_scanned(matched) < COPIES / 5


def test_loyalty_report_samples_each_table_and_key_once(
    spark, configure, monkeypatch, messy_dir, tmp_path
):
    configure(NO_BROADCASTS)
    df_class = type(spark.range(0))
    collected_plans = []
    collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collected_plans.append(get_physical_plan(df)) or collect(df),
    )
    loyalty.publish_report(spark, messy_dir, str(tmp_path))
    assert sum("Sample" in plan for plan in collected_plans) == 2


def test_staging_parses_each_measure_once(spark, messy_dir):
    plan = get_physical_plan(
        cleaning.staged_runs(spark.read.parquet(f"{messy_dir}/runner_orders.parquet"))
    )
    assert plan.count("FileScan") == 1 and plan.count("regexp_extract") == 2
