"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``), where the component is its smallest
    node.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones. Paths shrink by half or more each time, so the number of rounds grows
    with the logarithm of the longest path. Each round is written to the shared folder, which cuts its
    lineage and outlives lost executors."""
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def written(edges: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/round-{number:03d}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return edges, tuple(state)

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    # Every edge points from its larger node (a) to its smaller one (b).
    edges, state = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct(), 0)
    for number in range(1, max_rounds + 1):
        both = edges.union(edges.select("b", "a"))
        smallest = towards_smallest(both).select("a", F.least("a", "m").alias("m"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        smallest = towards_smallest(large)
        small = (large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))).distinct())
        before = state
        edges, state = written(small, number)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
