"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with component size, the edge count never increases, and no task needs a node's full
adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from dewline.operators.groups import join_summary
from dewline.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with the minimum node of its ``component``.

    The minimum node itself and nodes that have only self-loops are omitted.
    """
    src, dst = edges.columns
    graph = edges.filter(col(src) != col(dst))
    graph = materialize(
        graph.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
        )
    )
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    return graph.withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of it and its neighbours. Edges point to smaller nodes."""
    min_neighbours = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min(edges["neighbour"]).alias("least")
    )
    joined = join_summary(edges, min_neighbours, ["neighbour"])
    return joined.select("node", coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    src = when(col("neighbour") == col("least"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        join_summary(edges, min_neighbours, ["node"])
        .select(src, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf pointing to a single root or a root with no outgoing edges."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("leaving"), count("*").alias("all")
    )
    return degrees.filter((col("leaving") > 0) & (col("all") > 1)).isEmpty()
