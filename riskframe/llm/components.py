"""Connected components, computed over a distributed edge table or in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``. Edges must satisfy ``high`` > ``low``.

    The root nodes themselves are omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star. They never add edges, and a chain converges in O(log n) iterations.
    """
    edges_df = stage(edges_df.select("high", "low").distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)``, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _with_min_neighbour(
    edges_df: DataFrame, endpoint_col: str, other_endpoint_col: str
) -> DataFrame:
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", endpoint_col)
    )
    return lookup_join(edges_df, min_neighbour_df, [endpoint_col], other_endpoint_col)


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "low", "high").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_min_neighbour(edges_df, "high", "low")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return (
        degrees_df.filter((F.col("edges") > 1) & (F.col("is_high") == 1)).count() == 0
    )
