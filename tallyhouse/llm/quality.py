"""Score document quality with a factorization machine over hashed words, structural statistics and metadata.

The pairwise terms capture feature interactions: low lexical diversity is normal in a long text but indicates spam in a
short one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_text_slices
from tallyhouse.llm.columns import unpack_row, pack_row, sanitize_text
from tallyhouse.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from tallyhouse.llm.text_features import FEATURE_TYPE, NUM_STATISTICS, text_features
from tallyhouse.operators.relational import filter_not_null

THRESHOLD = 0.5
METADATA_BUCKETS = 256
TRAINING_BATCH_SIZE = 128
# Word features are numerous and sparse, so they are regularized more strongly than the other features.
WORD_PENALTY, OTHER_PENALTY = 3e-3, 1e-3
# Statistics are clipped to this many standard deviations from the mean.
MAX_Z_SCORE = 6.0


class FeatureSpace(NamedTuple):
    """Feature column layout: word buckets, standardized statistics, a bias term, then each metadata field."""

    word_buckets: int
    centres: np.ndarray
    spreads: np.ndarray

    def examples(self, features: pa.StructArray, metadata: pa.ListArray) -> SparseRows:
        """Build the sparse model input from a batch of text features and metadata buckets."""
        num_docs = len(features)
        buckets = features.field("buckets")
        z_scores = (
            _to_matrix(features.field("statistics")) - self.centres
        ) / self.spreads
        metadata_indices = _to_matrix(metadata)
        metadata_indices = (
            NUM_STATISTICS
            + 1
            + metadata_indices
            + METADATA_BUCKETS * np.arange(metadata_indices.shape[1])
        )
        columns = self.word_buckets + np.hstack(
            [np.tile(np.arange(NUM_STATISTICS + 1), (num_docs, 1)), metadata_indices]
        )
        values = np.ones(columns.shape)
        values[:, :NUM_STATISTICS] = z_scores.clip(-MAX_Z_SCORE, MAX_Z_SCORE)
        word_rows = np.repeat(np.arange(num_docs), buckets.value_lengths().to_numpy())
        return SparseRows(
            num_docs,
            np.concatenate(
                [word_rows, np.repeat(np.arange(num_docs), columns.shape[1])]
            ),
            np.concatenate([buckets.flatten().to_numpy(), columns.ravel()]),
            np.concatenate(
                [features.field("weights").flatten().to_numpy(), values.ravel()]
            ),
        )


class QualityModel(NamedTuple):
    """A fitted, picklable classifier whose size depends only on the training hyperparameters."""

    space: FeatureSpace
    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    word_buckets: int = 2**13,
    rank: int = 8,
    steps: int = 400,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a classifier to ``labels`` (the id column and a 0/1 label) on a seeded sample of up to ``max_examples`` rows.

    Only the sample's features are collected to the driver, with at most ``word_buckets`` word features per text.
    ``metadata`` lists categorical columns or SQL expressions; null is treated as its own category.

    Labels with a null id or value, or with no matching document, are ignored. Multiple labels for an id are averaged.
    With no usable labels, the model scores every text 0.5.
    """
    labels = filter_not_null(
        labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")),
        "id",
        "label",
    )
    labels = labels.groupBy("id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    prepared_docs = docs.select(
        F.col(id_column).alias("id"),
        sanitize_text(text_column).alias("text"),
        _metadata_buckets(metadata).alias("metadata"),
    )
    sort_key = F.xxhash64(F.lit(seed), "id")
    sampled_labels = (
        labels.join(prepared_docs.select("id").distinct(), "id", "semi")
        .orderBy(sort_key)
        .limit(max_examples)
    )

    @F.arrow_udf(FEATURE_TYPE)
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                text_features(texts[batch], word_buckets)
                for batch in iter_text_slices(texts)
            ]
        )

    sample = prepared_docs.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", "metadata", extract_features("text").alias("features")
    )
    sample = _collect_top_rows(
        sample, max_examples, sort_key, F.xxhash64("features", "metadata")
    )
    feature_space = FeatureSpace(word_buckets, *_compute_means_and_stds(sample))
    penalties = np.full(
        word_buckets + NUM_STATISTICS + 1 + METADATA_BUCKETS * len(metadata),
        OTHER_PENALTY,
    )
    penalties[:word_buckets] = WORD_PENALTY
    fm = fit_factorization_machine(
        _training_batches(sample, feature_space), penalties, rank, steps, seed
    )
    return QualityModel(feature_space, fm, tuple(metadata))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    A score depends only on the row's full text and metadata, so duplicate rows get the same score and ids may be null.
    Null text is scored as an empty string.
    """
    scored = docs.withColumn("score", _score(docs, model, text_column))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with their columns unchanged."""
    scored = docs.select(pack_row(), _score(docs, model, text_column).alias("score"))
    return unpack_row(scored.filter(F.col("score") >= threshold))


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))
    feature_space = model.space

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        fm = FactorizationMachine(*broadcast_params.value)
        scores = [
            fm.probabilities(
                feature_space.examples(
                    text_features(texts[batch], feature_space.word_buckets),
                    metadata[batch],
                )
            )
            for batch in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return score(sanitize_text(text_column), _metadata_buckets(model.metadata))


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    buckets = (
        F.pmod(F.xxhash64(F.expr(field).cast("string")), F.lit(METADATA_BUCKETS))
        for field in metadata
    )
    return F.array(*buckets).cast("array<int>")


def _collect_top_rows(df: DataFrame, max_rows: int, *order_by: Column) -> pa.Table:
    """Collect the top rows. The final projection moves the merge to an executor, so only ``max_rows`` reach the driver."""
    return df.orderBy(*order_by).limit(max_rows).drop("id").toArrow()


def _compute_means_and_stds(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not len(sample):
        return np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
    statistics = _to_matrix(
        sample["features"].combine_chunks().field("statistics")
    ).astype(np.float64)
    # Floor the standard deviation so that a near-constant statistic in the sample cannot dominate an outlier's score.
    return statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.1)


def _training_batches(
    sample: pa.Table, feature_space: FeatureSpace
) -> list[tuple[SparseRows, np.ndarray]]:
    num_batches = -(-len(sample) // TRAINING_BATCH_SIZE)
    features, metadata, labels = (
        sample[name].combine_chunks() for name in ("features", "metadata", "label")
    )
    batches = (
        slice(len(sample) * i // num_batches, len(sample) * (i + 1) // num_batches)
        for i in range(num_batches)
    )
    return [
        (
            feature_space.examples(features[batch], metadata[batch]),
            labels[batch].to_numpy(),
        )
        for batch in batches
    ]


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))
