"""Connected components, using Spark for graphs of any size and NumPy for task-local subgraphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.files import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, as ``root``.

    Edges must point from a ``node`` to a smaller ``neighbour``. Roots themselves have no output row. In each iteration
    a node takes its smallest neighbour as its parent and shortcuts to its grandparent, and every other edge is rewired
    to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows, paths shrink geometrically, and
    each iteration is materialized to shared storage.
    """
    edges = stored(
        edges.select("node", "neighbour").distinct().withColumn("moved", F.lit(True)),
        "links",
    )
    while not edges.filter("moved").isEmpty():
        edges = stored(_contract_edges(edges.drop("moved")), "links")
    return edges.select("node", F.col("neighbour").alias("root"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of ``left[i]`` and ``right[i]``, labelling each node with its component's smallest index."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
    edges_with_parents = skew_join(edges, parents, "node")
    edges_with_parents = skew_join(
        edges_with_parents,
        parents.toDF("neighbour", "above"),
        "neighbour",
        how="left",
        probe=edges,
    )
    new_src = F.when(F.col("neighbour") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    new_dst = F.coalesce("above", "neighbour")
    has_changed = (new_src != F.col("node")) | (new_dst != F.col("neighbour"))
    endpoints = F.greatest(new_src, new_dst).alias("node"), F.least(
        new_src, new_dst
    ).alias("neighbour")
    return (
        edges_with_parents.filter(new_src != new_dst)
        .groupBy(*endpoints)
        .agg(F.max(has_changed).alias("moved"))
    )
