"""Intermediate tables that outlive executors, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import ensure_checkpoint_dir, fresh_dir


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The rows survive the loss of any executor, and later steps don't repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table's size is known to Spark, which then broadcasts it in a join
    if it is below the broadcast threshold and shuffles it if not.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows (large star), then its smaller ones (small star). Components are kept
    whole and the number of rounds grows with the logarithm of the longest chain. No step
    gathers a node's neighbours: each takes a minimum and joins it back. Links with a null end,
    repeated links and links of a node with itself are harmless.
    """
    edges = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = kept(small.union(root).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
