"""Cluster similarity edges into connected components without materializing all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.components import with_component
from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` for all ``i``, using vectorized union-find within a task.

    ``roots`` starts as ``arange(n)`` and is updated in place to map each node to the smallest member of its set.
    One edge from each node to its root gives the same connectivity as all the input pairs.
    """
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_leader(
    nodes: DataFrame, node_col: str, edges: DataFrame, candidate_col: str
) -> DataFrame:
    """Add ``leader``, the minimum ``candidate_col`` value in each connected component of ``edges`` (``a``, ``b``)."""
    labeled_nodes = pin(with_component(nodes, node_col, edges))
    leaders = pin(
        labeled_nodes.groupBy("component").agg(F.min(candidate_col).alias("leader"))
    )
    return skew_aware_join(
        labeled_nodes, (leaders, ["component"]), spread_by=node_col
    ).drop("component")
