"""Cluster near-duplicate pairs into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.analytics.components import label_weak_components
from linkrank.llm.columns import ROWS_PER_SALT, salted_group_join
from linkrank.plans.checkpoints import checkpoint


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component within one task.

    This lets a task emit one edge from each node to its root, however many pairs it found.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, least)`` with the minimum ``least`` per component of ``edges(src, dst)``."""
    components = label_weak_components(edges, ROWS_PER_SALT)
    component_key = ["last", "depth"]
    min_value = F.min("least").alias("least")
    component_stats = (
        components.join(nodes, "node")
        .groupBy(*component_key)
        .agg(min_value, F.count("*").alias("count"))
    )
    propagated = salted_group_join(
        components, checkpoint(component_stats).rows, component_key
    ).select("node", "least")
    return (
        nodes.select("node", "least").union(propagated).groupBy("node").agg(min_value)
    )
