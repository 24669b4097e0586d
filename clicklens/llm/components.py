"""Local and distributed connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.joins import join_summary
from clicklens.storage import Scratch


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = nodes[parents] != nodes
    return nodes[is_non_root], nodes[parents[is_non_root]]


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (``node``, ``root``) with ``node > root``.

    Component roots have no output row. The large-star and small-star steps of Kiveris et al. (2014) alternate until the
    edges form a star forest, which takes a logarithmic number of iterations even for a chain.
    Neighbours are only ever aggregated to their minimum, so there is no limit on node degree.
    """
    edges_df = scratch.store(edges_df.distinct())
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = scratch.store(_small_star(_large_star(edges_df)))
        scratch.free(previous_df)
    return edges_df


def _get_min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest neighbour, if it has a smaller one."""
    min_roots_df = _get_min_roots(edges_df).withColumnRenamed("node", "root")
    return join_summary(edges_df, min_roots_df, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_summary(edges_df, _get_min_roots(edges_df), ["node"])
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that each node has at most one root and that no root also appears in the ``node`` column."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return degrees_df.where("has_root = 1 AND links > 1").count() == 0
