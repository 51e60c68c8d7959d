"""Connected groups of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .frames import temporary_tables, written


def connected_groups(edges: DataFrame) -> DataFrame:
    """The groups that edges ``a``, ``b`` connect: ``node``, ``component`` (one of its nodes).

    Every node moves to its neighbour with the lowest hash, and the edges move along. Hashes
    change with each round, so a round removes a constant share of the nodes, whatever
    the graph's shape; long chains and stars take few rounds. Each round is written to the
    shared folder, which keeps plans short and work safe.
    """
    with temporary_tables(edges.sparkSession):
        edges = written(edges.filter("a != b").select("a", "b").distinct(), "edges")
        groups, turn = None, 0
        while not edges.isEmpty():
            turn += 1
            ways = edges.union(edges.select("b", "a")).toDF("node", "next")
            rank = F.xxhash64(F.lit(turn), F.col("next"))
            moves = ways.groupBy("node").agg(F.min(F.struct(rank.alias("rank"), "next")).alias("best"))
            own = F.struct(F.xxhash64(F.lit(turn), F.col("node")).alias("rank"), F.col("node").alias("next"))
            moves = written(moves.select("node", F.least("best", own)["next"].alias("to")), "moves")
            if groups is None:
                groups = moves.toDF("node", "component")
            else:
                later = moves.toDF("component", "to")
                groups = groups.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            groups = written(groups, "groups")
            left, right = moves.toDF("a", "to_a"), moves.toDF("b", "to_b")
            edges = written(edges.join(left, "a").join(right, "b").filter("to_a != to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
        return written(groups if groups is not None else edges.toDF("node", "component"), "groups", outlives=True)
