"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpress.llm.staging import stage_lookup, stage_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its component, given edges ``(id, root)`` with ``root < id``.

    The smallest id itself has no output row. Each step uses only aggregations and joins, so adjacency lists are never
    collected, the edges of high-degree nodes are spread across tasks, and the edge count never increases.
    """
    while True:
        edges = stage_iteration(edges.distinct())
        symmetric_edges = edges.unionByName(
            edges.select(F.col("root").alias("id"), F.col("id").alias("root"))
        )
        min_neighbours = stage_lookup(
            symmetric_edges.groupBy(F.col("id").alias("node"))
            .agg(F.min("root").alias("lowest"), F.count("*").alias("degree"))
            .where((F.col("lowest") < F.col("node")) & (F.col("degree") > 1))
            .select(F.col("node").alias("root"), "lowest"),
            "root",
        )
        if min_neighbours.is_empty:
            return edges
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        large_star = min_neighbours.join_to(edges, "left").select(
            "id", F.coalesce("lowest", "root").alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = stage_lookup(
            large_star.groupBy("id")
            .agg(F.min("root").alias("lowest"), F.max("root").alias("highest"))
            .where(F.col("lowest") < F.col("highest"))
            .drop("highest"),
            "id",
        )
        edges = min_roots.join_to(large_star, "left", sized_like=edges).select(
            F.when(F.col("root") > F.col("lowest"), F.col("root"))
            .otherwise(F.col("id"))
            .alias("id"),
            F.coalesce("lowest", "root").alias("root"),
        )
