"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.loyalty.activity import priced_purchases
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.sources.files import checkpoint_dataframe

FEATURES = ("recency_days", "visits", "spend")

# Grid steps per feature. The grid has at most (GRID_STEPS + 1) ** 3 cells regardless of the number of customers.
GRID_STEPS = 40
RESTARTS = 10
MAX_ITERATIONS = 50


def customer_profiles(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's last visit date, visit count and total spend, ignoring purchases with a null date."""
    return (
        priced_purchases(
            filter_not_null(purchases, "customer_id", "order_date"), menu, how="left"
        )
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_visit"),
            F.count_distinct("order_date").alias("visits"),
            total("spend").alias("spend"),
        )
    )


def customer_segments(
    purchases: DataFrame, menu: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on the log-transformed, standardized :data:`FEATURES`.

    Segments are numbered from 0 in ascending order of spend. Spark aggregates customers into a weighted grid, so
    k-means can be restarted to avoid poor local optima without rescanning the data. Each customer is then assigned to
    the centroid nearest their own feature vector.
    """
    profiles = checkpoint_dataframe(customer_profiles(purchases, menu))
    latest_visit = profiles.agg(F.max("last_visit")).first()[0]
    recency = F.datediff(F.lit(latest_visit).cast("date"), "last_visit")
    customers = profiles.select(
        "customer_id", recency.alias("recency_days"), "visits", "spend"
    )
    if latest_visit is None:
        return customers.withColumn("segment", F.lit(0))

    log_features = [F.log1p(F.greatest(feature, F.lit(0))) for feature in FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x), F.max(x)) for x in log_features)
    ).first()
    scaled_features = [
        (x - mean) / (stddev or 1)
        for x, (mean, stddev, _, _) in zip(log_features, stats)
    ]
    cell = [
        F.floor((x - low) / ((high - low) or 1) * GRID_STEPS)
        for x, (_, _, low, high) in zip(log_features, stats)
    ]
    grid = customers.groupBy(*cell).agg(F.count("*"), *map(F.avg, scaled_features))
    _, weights, cell_means = np.split(
        np.array(sorted(grid.collect())), [len(cell), len(cell) + 1], axis=1
    )

    rng = np.random.default_rng(seed)
    fits = (
        _k_means(cell_means, weights.ravel(), num_segments, rng)
        for _ in range(RESTARTS)
    )
    _, centroids = min(fits, key=lambda fit: fit[0])
    sorted_centroids = sorted(
        centroids.tolist(), key=lambda centroid: centroid[FEATURES.index("spend")]
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in sorted_centroids
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids.

    Returns fewer than ``k`` centroids if there are fewer than ``k`` distinct points.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points, axis=0, weights=weights * (labels == cluster)
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
