"""Connected components of large graphs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtrail.sources import stage


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``), where ``root`` is
    the least node that can be reached.

    Each turn hangs all larger neighbours of a node on its least neighbour, and
    then all smaller ones. Chains shrink by more than half, and a finished
    component is a star around its least node. A turn ends in a written table,
    so that a lost executor repeats one turn at most.
    """
    spark = links.sparkSession
    edges = stage.stage_and_reload(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{work_dir}/turn-0")
    last, turn = None, 0
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != last:
        last, turn = now, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(down, "a").select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                                .otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        stage.stage_to_files(smaller.where("a <> b").distinct(), f"{work_dir}/turn-{turn}")
        edges = stage.read_stage(spark, f"{work_dir}/turn-{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
