"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is an aggregation and a join that salts the edges of high-degree nodes. Each iteration is checkpointed to
shared storage. No task has to hold an entire component.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.operators.skew import join_group_summary_salted
from txnsieve.scratch import checkpoint_dataframe


def component_roots(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each non-root ``node`` to ``root``, the smallest node in its component."""
    ordered = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = checkpoint_dataframe(
        ordered.filter(F.col("node") > F.col("other")).distinct()
    )
    while True:
        symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
        neighbours = _smallest_neighbours(symmetric_edges)
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        if neighbours.filter(
            (F.col("smallest") < F.col("node")) & (F.col("n_links") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "root")

        large_star_input = join_group_summary_salted(
            edges.toDF("other", "node"), neighbours, ["node"], "n_links"
        )
        large_star_edges = large_star_input.select(
            F.col("other").alias("node"), F.least("node", "smallest").alias("other")
        )
        edges = checkpoint_dataframe(large_star_edges.distinct())

        neighbours = _smallest_neighbours(edges)
        source_node = F.when(
            F.col("other") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("other"))
        small_star_input = join_group_summary_salted(
            edges, neighbours, ["node"], "n_links"
        )
        edges = checkpoint_dataframe(
            small_star_input.select(
                source_node.alias("node"), F.col("smallest").alias("other")
            ).distinct()
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge ``left`` with ``right`` by local union-find. ``labels`` holds each row's smallest connected row index."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        edges.groupBy("node").agg(
            F.min("other").alias("smallest"), F.count("*").alias("n_links")
        )
    )
