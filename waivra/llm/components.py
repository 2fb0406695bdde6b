"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``edges`` (a, b).

    Each round merges every node into its first neighbour and keeps the edges between
    merged nodes, until none is left. What comes first is the smallest node in even
    rounds, which suits stars, and is drawn by lot in odd ones, which shortens chains by
    a constant share. The rounds' tables are written below ``path``. Nodes in no edge
    between two different ones are left out.
    """
    spark = edges.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    edges, rounds, labels = edges.where("a <> b"), 0, None
    while not (edges := kept(edges.distinct(), f"edges{rounds}")).isEmpty():
        def placed(node: str, lot: int = rounds) -> Column:
            order = F.xxhash64(F.lit(lot), node) if lot % 2 else F.col(node)
            return F.struct(order.alias("order"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = kept(both.groupBy("a").agg(F.min(placed("b")).alias("first"))
                    .select(F.col("a").alias("node"), F.least("first", placed("a"))["node"].alias("into")), f"moves{rounds}")
        labels = kept(move.withColumnRenamed("into", "component") if labels is None else (
            labels.join(move, labels["component"] == move["node"], "left")
            .select(labels["node"], F.coalesce("into", "component").alias("component"))), f"labels{rounds}")
        edges = (edges.join(move.select(F.col("node").alias("a"), F.col("into").alias("from")), "a")
                 .join(move.select(F.col("node").alias("b"), F.col("into").alias("to")), "b")
                 .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).where("a <> b"))
        rounds += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
