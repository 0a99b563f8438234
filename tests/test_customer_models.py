"""Test baskets, recommendations, segments and uplift against brute force, held-out purchases and simulated effects."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.models import recommender
from tallyhouse.models.baskets import frequent_baskets
from tallyhouse.models.recommender import recommend_dishes
from tallyhouse.models.segments import customer_segments
from tallyhouse.models.uplift import expansion_uplift
from tallyhouse.operators import joins
from tallyhouse.plans.loyalty import queries
from tallyhouse.sources.readers import read_tables
from tests.support import assert_rows, query_duckdb, make_df


@pytest.fixture(params=[joins.MAX_LIST_BYTES, -1], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_LIST_BYTES", request.param)
    configure({"spark.sql.autoBroadcastJoinThreshold": str(request.param)})


def test_frequent_baskets_match_brute_force_itemset_counts(spark, either_join):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample([-5, 2, 9, 10, 11, 100, 2**40], rng.randint(2, 6)))
        for _ in range(60)
    ]
    rows = [
        (f"C{i}", "2021-01-01", product_id)
        for i, basket in enumerate(baskets)
        for product_id in basket
    ]
    messy_rows = [
        rows[0],
        (None, "2021-01-01", 2),
        ("C1", None, 2),
        ("other", "2021-01-01", None),
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 8)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), n, n / 60)
        for itemset, n in counts.items()
        if n >= 12
    ]

    assert max(size for _, size, *_ in expected) >= 4 and len(expected) < len(counts)
    assert_rows(
        frequent_baskets(
            make_df(spark, "purchases", rows + messy_rows), Fraction(1, 5)
        ),
        expected,
    )


def get_dishes_by_customer(data_dir, date_operator):
    sql = f"""
        SELECT customer_id, list(product_id) FROM purchases SEMI JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date {date_operator} DATE '2022-01-01' GROUP BY customer_id
    """
    return defaultdict(
        set, {customer: set(dishes) for customer, dishes in query_duckdb(data_dir, sql)}
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_dishes = get_dishes_by_customer(sample_dir, "<")
    holdout_dishes = get_dishes_by_customer(sample_dir, ">=")
    buyer_counts = Counter(dish for dishes in train_dishes.values() for dish in dishes)
    ranked_dishes = sorted(buyer_counts, key=lambda dish: (-buyer_counts[dish], dish))
    candidates = {
        customer: [dish for dish in ranked_dishes if dish not in dishes]
        for customer, dishes in train_dishes.items()
    }
    baseline_hits = sum(
        len(holdout_dishes[customer].intersection(dishes[:5]))
        for customer, dishes in candidates.items()
    )

    result = queries.recommendations(spark, sample_dir).collect()
    expected_ranks = [
        (customer, i + 1)
        for customer, dishes in candidates.items()
        for i in range(min(5, len(dishes)))
    ]
    assert_rows([row[:2] for row in result], expected_ranks)
    assert (
        sum(row.product_id in holdout_dishes[row.customer_id] for row in result)
        >= 1.5 * baseline_hits
    )


def brute_force_recommendations(dishes_by_customer, top_k):
    buyers = {
        dish: {
            customer
            for customer in dishes_by_customer
            if dish in dishes_by_customer[customer]
        }
        for dish in set().union(*dishes_by_customer.values())
    }

    def score(dish, history):
        similarities = (
            len(buyers[dish] & buyers[purchased_dish])
            / math.sqrt(len(buyers[dish]) * len(buyers[purchased_dish]))
            for purchased_dish in history
        )
        return round(sum(similarities), 9)

    return [
        (customer, rank, dish)
        for customer, history in dishes_by_customer.items()
        for rank, (_, dish) in enumerate(
            sorted((-score(dish, history), dish) for dish in buyers.keys() - history), 1
        )
        if rank <= top_k
    ]


def test_recommendations_match_brute_force_cosine_similarity(
    spark, messy_dir, either_join, monkeypatch
):
    monkeypatch.setattr(recommender, "DISHES_PER_PIECE", 3)
    expected = brute_force_recommendations(get_dishes_by_customer(messy_dir, "<"), 3)
    tables = read_tables(spark, messy_dir, "purchases", "menu")
    assert_rows(recommend_dishes(*tables, choices=3), expected)


def test_recommendations_include_weak_similarities_with_dense_cooccurrence(
    spark, either_join
):
    rng = random.Random(4)
    dishes_by_customer = {
        f"C{i}": set(rng.sample(range(90), rng.randint(5, 25))) for i in range(120)
    }
    cooccurring_dishes = [
        set().union(
            *(history for history in dishes_by_customer.values() if dish in history)
        )
        for dish in range(90)
    ]
    assert min(map(len, cooccurring_dishes)) > 70

    purchases = [
        (customer, "2021-01-01", dish)
        for customer, history in dishes_by_customer.items()
        for dish in history
    ]
    menu = make_df(spark, "menu", [(dish, "dish", 1) for dish in range(90)])
    assert_rows(
        recommend_dishes(make_df(spark, "purchases", purchases), menu),
        brute_force_recommendations(dishes_by_customer, 5),
    )


def test_large_menu_yields_five_dishes_per_customer_without_extra_passes(
    spark, monkeypatch
):
    pass_counts = Counter()
    original_stored = recommender.stored
    for menu_size in (120, 4000):
        monkeypatch.setattr(
            recommender,
            "stored",
            lambda *args, size=menu_size: pass_counts.update([size])
            or original_stored(*args),
        )
        purchases = [(f"C{i // 2}", "2021-01-01", i % menu_size) for i in range(4000)]
        menu = make_df(spark, "menu", [(dish, "dish", 1) for dish in range(menu_size)])
        result = recommend_dishes(
            make_df(spark, "purchases", purchases), menu
        ).collect()
        assert len(result) == 5 * 2000
        assert sorted(row[1:] for row in result if row.customer_id == "C1") == [
            (1, 0),
            (2, 1),
            (3, 4),
            (4, 5),
            (5, 6),
        ]
    assert pass_counts[120] == pass_counts[4000]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_segments_have_correct_rfm_features_and_low_within_cluster_variance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rfm_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_date),
               coalesce(sum(price), 0)
        FROM purchases LEFT JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
    """
    result = queries.customer_segments(spark, data_dir).collect()
    assert_rows([row[:4] for row in result], query_duckdb(data_dir, rfm_sql))

    features = np.log1p(np.array([row[1:4] for row in result]).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in result])
    assert set(labels) == set(range(5))
    within_cluster_sse = sum(
        ((features[labels == k] - features[labels == k].mean(axis=0)) ** 2).sum()
        for k in range(5)
    )
    assert within_cluster_sse <= (features**2).sum() / 3


def test_identical_customers_share_a_segment(spark):
    purchases = make_df(
        spark, "purchases", [(customer, "2021-01-01", 1) for customer in "ABC"]
    )
    result = customer_segments(purchases, make_df(spark, "menu", [(1, "soup", 7)]))
    assert_rows(result, [(customer, 0, 1, 7, 0) for customer in "ABC"])


@pytest.mark.parametrize("extra_dishes", [0, 1])
def test_uplift_recovers_simulated_effect_despite_selection_bias(spark, extra_dishes):
    # Synthetic customers visit monthly. Members buy ``extra_dishes`` more at 10 each: 30 per dish over three months.
    rng = random.Random(5)
    purchases, members = [], []
    for i in range(900):
        customer = f"C{i}"
        base_dish_count = rng.choice([1, 6])
        join_month = rng.randint(4, 9) if rng.random() < base_dish_count / 20 else 13
        members += [(customer, date(2021, join_month, 28))] if join_month < 13 else []
        for month in range(1, 13):
            dish_count = (
                base_dish_count
                + rng.randint(0, 1)
                + extra_dishes * (month > join_month)
            )
            purchases += [
                (customer, date(2021, month, 31 if month == 12 else 28), 1)
            ] * dish_count

    tables = make_df(spark, "purchases", purchases), make_df(
        spark, "menu", [(1, "soup", 10)]
    )
    result = expansion_uplift(*tables, make_df(spark, "members", members)).collect()
    assert len(result) == 900 - len(members)
    assert np.mean([row.uplift for row in result]) == pytest.approx(
        30 * extra_dishes, abs=5
    )
    assert {row.worth_enrolling for row in result} == {extra_dishes > 0}
    assert np.mean([row.visit_chance for row in result]) > 0.95


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_uplift_scores_every_non_member_customer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    non_members_sql = "SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM members"
    result = queries.expansion_uplift(spark, data_dir).collect()
    assert_rows([row[:1] for row in result], query_duckdb(data_dir, non_members_sql))
    assert all(
        0 < row.visit_chance < 1 and math.isfinite(row.expected_uplift)
        for row in result
    )


def test_uplift_is_zero_without_members(spark, messy_dir):
    result = expansion_uplift(
        *read_tables(spark, messy_dir, "purchases", "menu"),
        make_df(spark, "members", []),
    )
    assert_rows(
        result.select("matched_joiners", "uplift", "uplift_error").distinct(),
        [(0, 0.0, None)],
    )


@pytest.mark.parametrize(
    "query",
    [queries.recommendations, queries.customer_segments, queries.expansion_uplift],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])
