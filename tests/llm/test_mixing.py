"""Tests that source mixing gets as close to each source's target as whole documents allow."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.columns import word_count
from tallyhouse.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    repeat_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan
from tests.support import assert_rows


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def aggregate_source_totals(mixed_df):
    return mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
    st.integers(0),
)
def test_fit_budget_minimizes_error(histogram, share, seed):
    sizes, counts = np.array(sorted(histogram.items())).T
    budget = int(share * (sizes @ counts))
    selected = fit_budget(sizes, counts, budget, seed)
    min_error = min(
        abs(sizes @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(sizes @ selected - budget) == min_error
        and (0 <= selected).all()
        and (selected <= counts).all()
    )


def test_fit_budget_is_exact_and_proportional_at_trillion_scale():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) * 2 // 5
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(0.4, abs=0.001)


def test_redistributes_excess_until_no_source_exceeds_epoch_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 400, None: 490, "unwanted": 200}
    rows = [(source, 5) for source, size in sizes.items() for _ in range(size // 5)]
    docs = documents(
        spark,
        [
            (doc_id, "word " * n_words, source)
            for doc_id, (source, n_words) in enumerate(rows)
        ],
    )
    # "small" starts at 200, below its cap of 300, and exceeds it only once the excess from "tiny" is redistributed.
    mixed_df = mix_sources(
        docs,
        weights(spark, {"tiny": 7, "small": 2, "large": 2, None: 1}),
        word_count("text"),
    )
    expected = [
        ("tiny", 10, 30.0, 30),
        ("small", 100, 300.0, 300),
        ("large", 400, 580.0, 580),
        (None, 490, 290.0, 290),
    ]
    assert_rows(
        aggregate_source_totals(mixed_df), [*expected, ("unwanted", 200, 0.0, 0)]
    )
    assert (
        repeat_rows(mixed_df).select("doc_id", "epoch").distinct().count() == 1200 // 5
    )


def test_oversized_budget_caps_all_sources_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    mixed_df = mix_sources(
        docs,
        weights(spark, {"x": 1, "y": 1}),
        word_count("text"),
        share=10,
        max_epochs=2,
    )
    assert_rows(aggregate_source_totals(mixed_df), [("x", 2, 4.0, 4), ("y", 1, 2.0, 2)])


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("web").alias("source")
    )

    def sample_doc_ids(df, seed):
        mixed_df = mix_sources(
            df,
            weights(spark, {"web": 1}),
            F.col("doc_id") % 7 + 100,
            share=0.5,
            seed=seed,
        )
        return {row.doc_id for row in repeat_rows(mixed_df).collect()}

    baseline_ids = sample_doc_ids(docs, 0)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sample_doc_ids(docs.repartition(5), 0)
        == baseline_ids
        != sample_doc_ids(docs, 1)
    )


def test_duplicate_rows_count_as_separate_documents(spark):
    mixed_df = mix_sources(
        documents(spark, [(1, "a b")] * 100),
        weights(spark, {"web": 1}),
        word_count("text"),
        share=0.3,
    )
    assert_rows(aggregate_source_totals(mixed_df), [("web", 200, 60.0, 60)])


def test_broadcasting_cutoffs_avoids_shuffle_and_matches_shuffle_join(spark, configure):
    docs = documents(spark, [(n, "word " * (n % 9), "ab"[n % 2]) for n in range(300)])

    def run_mix():
        return mix_sources(docs, weights(spark, {"a": 3, "b": 1}), word_count("text"))

    broadcast_join_df = run_mix()
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_join_df)
    expected = broadcast_join_df.collect()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows(run_mix(), expected)


def test_skewed_duplicate_rows_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    docs = spark.range(30_000).select(
        doc_id.alias("doc_id"), F.lit("web").alias("source")
    )
    mixed_df = mix_sources(
        docs,
        weights(spark, {"web": 1}),
        F.nvl2("doc_id", F.lit(1), F.lit(2)),
        share=0.5,
    )
    rows = mixed_df.select(
        "doc_id", "size", "copies", F.spark_partition_id().alias("task")
    ).collect()
    assert (len(rows), sum(row.size * row.copies for row in rows)) == (30_000, 20_000)
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 4000


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in (None, "b", "B", "😀", "￮", "", "b")]
    )
    expected = [("", 5.0), ("B", 2.0), ("b", 1.0), ("￮", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_query_meets_every_target(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = [
        (doc_id, len(text.encode().split())) for doc_id, text in sample_texts.items()
    ]
    assert_rows([row[:2] for row in rows], sizes)
    sampled_words = Counter()
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.002)
        for (_, target), n_words in sampled_words.items()
    )


def test_edge_case_rows(odd_docs):
    rows = mix_sources(
        odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1)), word_count("text")
    ).collect()
    expected = [
        (doc_id, source, len((text or "").encode().split()), "rank")
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert_rows(
        [(row.doc_id, row.source, row.size, row["rank"]["kept"]) for row in rows],
        expected,
    )
    # The very long text makes "books" nearly the whole corpus, so the other sources hit the epoch cap.
    assert {row.copies for row in rows if row.source != "books"} == {3}
    assert [row.doc_id for row in rows if row.source == "books" and row.copies] == [6]


def test_blank_documents_and_empty_table(spark, no_docs):
    blank_df = documents(spark, [(1, None), (2, "")])
    assert_rows(
        aggregate_source_totals(
            mix_sources(
                blank_df, assign_cyclic_weights(blank_df, [1]), word_count("text")
            )
        ),
        [("web", 0, 0.0, 0)],
    )
    assert (
        mix_sources(no_docs, assign_cyclic_weights(no_docs, [1]), word_count("text"))
        .select("copies")
        .collect()
        == []
    )
