"""Connected components by alternating large-star and small-star joins (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` assignments for a two-column edge list.

    Each component is identified by its smallest node, which has no output row of its own. The number of iterations
    is logarithmic in the longest path length, and the edge count never increases.
    """
    edges = stage(
        _distinct_edges(
            input_edges, F.greatest(*input_edges.columns), F.least(*input_edges.columns)
        )
    )
    while not _is_forest_of_stars(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "component")


def _distinct_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return (
        df.select(high.alias("high"), low.alias("low"))
        .filter(F.col("high") > F.col("low"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return stage(edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return _distinct_edges(joined, F.col("high"), F.coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return _distinct_edges(
        joined, F.coalesce(F.nullif("low", "lowest"), "high"), F.col("lowest")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
