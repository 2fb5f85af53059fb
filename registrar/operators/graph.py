"""Connected components of an undirected graph held as an edge table.

Each pass lets every node choose its smallest neighbour. These choices form trees, whose
roots are found by repeatedly replacing a node's choice with its choice's choice, which
halves every path. The trees then become the nodes of a smaller graph. A pass at least
halves the nodes that still have edges, so passes and path halvings both grow with the
logarithm of the graph, whatever its shape, and run until no edge is left.

Every step is written as a table under ``spark.checkpoint.dir``. Looking up a label that
many nodes share is an ordinary join against one row per node, whose crowded side adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import new_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is named by its
    smallest node. Loops, repeated and reversed edges are allowed; an edge with a null end
    is ignored. A node whose only edge is a loop is a component of its own."""
    spark = edges.sparkSession
    work = new_folder(spark, "work", "components")
    steps = 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        df.write.parquet(f"{work}/{steps}")
        return spark.read.schema(df.schema).parquet(f"{work}/{steps}")

    def both_ways(pairs: DataFrame) -> DataFrame:
        # Read once: edges whose order isn't fixed could differ between two readings.
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        return pairs.select(F.inline(F.array(F.struct("a", "b"), turned))).distinct()

    given = keep(both_ways(edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())))
    links = given.where("a <> b")
    passes = []
    while not links.isEmpty():
        chosen = keep(links.groupBy("a").agg(F.min("b").alias("up")).withColumnRenamed("a", "node"))
        above = chosen.select(F.col("node").alias("up"), F.col("up").alias("top"))
        # Two nodes that choose each other: the smaller one is the root of their tree.
        root = (F.col("top") == F.col("node")) & (F.col("node") < F.col("up"))
        tree = keep(
            chosen.join(above, "up").select("node", F.when(root, F.col("node")).otherwise(F.col("up")).alias("up"))
        )
        while True:
            above = tree.select(F.col("node").alias("up"), F.col("up").alias("top"))
            higher = keep(tree.join(above, "up").select("node", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")))
            tree = higher.select("node", "up")
            if higher.where("moved").isEmpty():
                break
        passes.append(tree)
        a, b = (tree.select(F.col("node").alias(c), F.col("up").alias(f"up_{c}")) for c in "ab")
        met = links.where("a < b").join(a, "a").join(b, "b").where("up_a <> up_b")
        links = keep(both_ways(met.select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))))
    labels = given.select(F.col("a").alias("node"), F.col("a").alias("up")).distinct()
    for tree in passes:
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("top"))
        labels = labels.join(above, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
    labels = keep(labels)
    smallest = labels.groupBy("up").agg(F.min("node").alias("component"))
    return labels.join(smallest, "up").select("node", "component")
