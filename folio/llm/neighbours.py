"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A node of a tree splits its vectors at the median distance from a vantage point. By the triangle
inequality, a query's distance to the point and the node's radius bound how near anything on the other side
can be. A leaf is skipped when its bound, times a factor, exceeds the worst neighbour found so far. Factor 1
gives exact results; larger factors skip more.

Shards and blocks of queries have bounded sizes. Every block meets every shard in a row of its own,
and the best of each shard are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.links import kept

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
LEAF_VECTORS = 64
FACTOR = 1.1
NEIGHBOURS = 10


def _group_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group in the order of ids, one for each id."""
    vectors = np.array(table["embedding"].combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
    ids = table["vec_id"].to_numpy()
    order = np.lexsort([*vectors.T[::-1], ids])
    ids, first = np.unique(ids[order], return_index=True)
    return ids, vectors[order][first]


def build_tree(vectors: np.ndarray, leaf: int = LEAF_VECTORS) -> tuple[list[np.ndarray], list[tuple[int, float, list[int], list[int]]]]:
    """The leaves as row numbers, and the nodes as ``(vantage row, radius, leaves within, leaves beyond)``."""
    leaves: list[np.ndarray] = []
    nodes: list[tuple[int, float, list[int], list[int]]] = []

    def split(rows: np.ndarray) -> list[int]:
        if len(rows) > leaf:
            vantage = int(rows[len(rows) // 2])
            distance = np.sqrt(((vectors[rows] - vectors[vantage]) ** 2).sum(axis=1))
            radius = float(np.median(distance))
            inside = distance <= radius
            if not inside.all():
                within, beyond = split(rows[inside]), split(rows[~inside])
                nodes.append((vantage, radius, within, beyond))
                return within + beyond
        leaves.append(rows)
        return [len(leaves) - 1]

    split(np.arange(len(vectors)))
    return leaves, nodes


def search_tree(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors to each query, nearest first; unfilled places are infinitely far."""
    leaves, nodes = build_tree(vectors)
    bound = np.zeros((len(queries), len(leaves)))
    for vantage, radius, within, beyond in nodes:
        gap = np.sqrt(((queries - vectors[vantage]) ** 2).sum(axis=1)) - radius
        bound[:, within] = np.maximum(bound[:, within], gap[:, None])
        bound[:, beyond] = np.maximum(bound[:, beyond], -gap[:, None])
    best, best_id = np.full((len(queries), k), np.inf), np.zeros((len(queries), k), np.int64)
    nearest = bound.argmin(axis=1)

    def visit(who: np.ndarray, leaf: int) -> None:
        rows = leaves[leaf]
        distance = np.sqrt(((queries[who][:, None, :] - vectors[rows][None]) ** 2).sum(axis=2))
        distance[query_ids[who][:, None] == ids[rows]] = np.inf
        distance = np.concatenate([best[who], distance], axis=1)
        found = np.concatenate([best_id[who], np.broadcast_to(ids[rows], (len(who), len(rows)))], axis=1)
        order = np.lexsort((found, distance), axis=-1)[:, :k]
        best[who], best_id[who] = np.take_along_axis(distance, order, 1), np.take_along_axis(found, order, 1)

    for own in (True, False):
        for leaf in range(len(leaves)):
            # A hair of slack keeps rounding from skipping a tie.
            who = np.flatnonzero((nearest == leaf) if own else (nearest != leaf) & (bound[:, leaf] * factor <= best[:, -1] * (1 + 1e-12)))
            if len(who):
                visit(who, leaf)
    return best_id, best


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, factor: float = FACTOR,
                       shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest of ``vectors(vec_id, embedding)`` to each row that ``is_query`` holds for, itself left out.

    Returns ``query_id, rank, vec_id, score``, the score being the Euclidean distance; of equally near vectors,
    smaller ids come first. Vectors that are null, zero, or hold a null or a value that isn't finite take no part,
    as do rows with a null id. Rows that share an id count once, and only vectors of one length are compared. A
    query that nothing can be compared with has no rows. Other columns are ignored.
    """
    good = vectors.where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    ).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("size"), is_query.alias("asked"))
    rows, asked = good.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, -(-rows // shard_vectors)), max(1, -(-asked // block_queries))

    def pack(key, table):
        ids, found = _group_rows(table)
        return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "part": [key[1].as_py()], "ids": [ids.tobytes()], "data": [found.tobytes()]})

    def packed(df: DataFrame, parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        return df.select("size", part.alias("part"), "vec_id", "embedding").groupBy("size", "part").applyInArrow(
            pack, "size int, part long, ids binary, data binary")

    def search(batches):
        for batch in batches:
            for ids, data, query_ids, query_data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                found, distance = search_tree(ids, np.frombuffer(data).reshape(len(ids), -1), query_ids,
                                              np.frombuffer(query_data).reshape(len(query_ids), -1), k, factor)
                real = np.isfinite(distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, k)[real.ravel()]), pa.array(found[real]), pa.array(distance[real])],
                    ["query_id", "vec_id", "score"])

    asked_blocks = packed(good.where("asked"), blocks).select(
        "size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("part"),
        F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    found = (kept(packed(good, shards)).join(asked_blocks, ["size", "part"]).select("ids", "data", "query_ids", "query_data")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of the whole ``embeddings`` table to every hundredth vector of it."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
