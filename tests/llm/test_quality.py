"""Tests that the factorization machine matches its definition and the classifier is accurate on held-out labels."""

import math
import pickle
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import batches, queries
from tallyhouse.llm.factorization import FactorizationMachine, SparseRows
from tallyhouse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tallyhouse.llm.text_features import text_features
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, generate_text
from tests.support import assert_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture
def small_problem():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.6)
    rows, columns = np.nonzero(dense)
    return (
        dense,
        SparseRows(len(dense), rows, columns, dense[rows, columns]),
        rng.normal(size=(4, 5)),
    )


def test_linear_time_score_matches_pairwise_sum(small_problem):
    dense, examples, parameters = small_problem
    weights, factors = parameters[0], parameters[1:]
    pairs = list(combinations(range(5), 2))
    logits = [
        x @ weights + sum(factors[:, i] @ factors[:, j] * x[i] * x[j] for i, j in pairs)
        for x in dense
    ]
    expected = [1 / (1 + math.exp(-logit)) for logit in logits]
    assert FactorizationMachine(weights, factors).probabilities(
        examples
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(small_problem):
    _, examples, parameters = small_problem
    labels = np.array([0, 1, 1, 0, 1, 0])

    def loss(values):
        scores = FactorizationMachine(values[0], values[1:]).probabilities(examples)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = FactorizationMachine(parameters[0], parameters[1:]).gradient(
        examples, labels
    )
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_text_features_match_hand_computed_values():
    features = text_features(
        pa.array(["go", " GO go go\nnow 1! ", ""]), 2**20
    ).to_pylist()[1]
    char_ratio_features = [math.sqrt(count / 17) for count in (2, 1, 1, 0, 1)]
    length_features = [math.log1p(17 / 5), math.log1p(5 / 2), math.log(6), 6**-0.5]
    assert features["statistics"] == pytest.approx(
        [*char_ratio_features, *length_features, 3 / 5, 3 / 5, 2 / 5, 1 / 5]
    )
    assert sorted(features["weights"]) == pytest.approx(np.sqrt([1 / 5, 1 / 5, 3 / 5]))


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_features_are_independent_of_slice_size_and_adjacent_texts(
    monkeypatch, stretch_bytes
):
    texts = [
        "",
        "go",
        "go go\n\ngo",
        " \t",
        generate_text(1),
        "ä" * 300,
        "so so what " * 40,
        "",
    ]
    expected = [text_features(pa.array([text]), 64).to_pylist()[0] for text in texts]
    monkeypatch.setattr(batches, "SLICE_BYTES", stretch_bytes)
    assert text_features(pa.array(["left out", *texts])[1:], 64).to_pylist() == expected


def test_model_learns_nonlinear_word_metadata_interaction(spark):
    rows = [
        (n, ("recipe", "invoice")[n % 2], ("kitchen", "office")[n // 2 % 2])
        for n in range(200)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    docs = documents(spark, rows)
    model = pickle.loads(
        pickle.dumps(
            fit_quality_model(
                docs, make_labels_df(spark, labels[:100]), metadata=["source"]
            )
        )
    )
    assert_rows(score_quality(docs, model).select("doc_id", "predicted"), labels)


def test_query_meets_held_out_recall_thresholds_without_shuffle(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir)
    held_out = scores.filter("held_out").join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    recalls = dict(
        held_out.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert recalls[0] >= 0.85 and recalls[1] >= 0.97
    assert "Exchange" not in get_physical_plan(scores)


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    docs.withColumns({"lang": F.lit("zz"), "source": F.lit("other")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped).repartition(3).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir),
    )


def test_training_sample_is_limited_to_max_examples(spark):
    docs = documents(spark, [(n % 2, generate_text(n, 20 + 50 * n)) for n in range(8)])
    model = fit_quality_model(
        docs, make_labels_df(spark, [(0, 1), (1, 0)]), max_examples=1, steps=5
    )
    assert set(model.space.spreads) == {0.1}


def test_edge_case_rows(spark, odd_docs):
    labels = make_labels_df(
        spark, [(1, 1), (1, 1), (2, None), (None, 0), (3, 0), (4, 0), (6, 1), (99, 0)]
    )
    model = fit_quality_model(odd_docs, labels, metadata=["lang", "n_chars > 100"])
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.label["kept"] == "label" for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert len({row.score for row in rows if row.text == generate_text(1)}) == 1
    assert {row.predicted for row in rows if not row.text} == {0}
    filtered_df = filter_by_quality(odd_docs, model)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in rows if row.predicted],
    )


def test_model_without_labels_accepts_all_documents(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, make_labels_df(spark, []))
    assert score_quality(no_docs, model).collect() == []
    assert_rows(
        score_quality(odd_docs, model).select("score", "predicted"),
        [(0.5, 1)] * len(EDGE_CASE_ROWS),
    )
