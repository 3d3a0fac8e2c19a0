"""Exact search for the largest inner products with a KD-tree per shard.

Vectors are dealt to shards of bounded size, each with a tree of median splits and tight
bounding boxes. The largest inner product that a box allows bounds what it can hold; each query
walks down from the root, best boxes first, until none can reach its k-th score so far. A first
search in one shard gives each query a k-th score that every other shard starts from.

A shard meets the queries in blocks as large as itself, so a task's memory is bounded and the
rows sent are twice the product of points and queries, divided by the size of a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.llm.storage import stored
from surtidor.llm.vectors import matrix, usable

#: Vectors of a shard and of a leaf; queries searched together.
SHARD, LEAF, QUERIES = 20_000, 64, 20_000


def scaled(vector: Column, factor: float = 256.0) -> Column:
    """Components times ``factor`` as whole numbers, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


@dataclass
class Tree:
    """A KD-tree over rows sorted by ``order``: each node's rows, tight box and first child (0: a leaf); the second child follows the first."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray


def grown(points: np.ndarray) -> Tree:
    """Split at the median of the widest dimension until leaves are small or all points in them equal."""
    order, spans, child, low, high = np.arange(len(points)), [(0, len(points))], [], [], []
    for start, end in spans:  # grows while it is read
        own = points[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        spread = high[-1] - low[-1]
        if end - start <= LEAF or not spread.any():
            child.append(0)
            continue
        half = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own[:, spread.argmax()], half)]
        child.append(len(spans))
        spans += [(start, start + half), (start + half, end)]
    return Tree(order, *np.array(spans).T, np.array(child), np.array(low), np.array(high))


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> list[tuple]:
    """(query, id, score) of the ``k`` best points for each query, leaving out those below its floor.

    The best open nodes are opened first, twice as many each time.
    """
    tree = grown(points)
    points, ids, low, high = points[tree.order], ids[tree.order], tree.low, tree.high
    if np.abs(points).max() * np.abs(queries).max() * points.shape[1] >= 2**53:  # beyond exact doubles
        points, queries, low, high = (np.vectorize(int, otypes=[object])(x) for x in (points, queries, low, high))
    out = []
    for query, name, least in zip(queries, own, floors, strict=True):
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        best, kept, floor, step = np.zeros(0, points.dtype), np.zeros(0, np.int64), least, 2
        nodes, bounds = np.zeros(1, np.int64), high[:1] @ up + low[:1] @ down
        while len(nodes):
            first = np.argsort(-bounds, kind="stable")
            now, later = nodes[first[:step]], first[step:]
            leaves, kids = now[tree.child[now] == 0], tree.child[now[tree.child[now] > 0]]
            if len(leaves):
                rows = np.concatenate([np.arange(tree.start[x], tree.end[x]) for x in leaves])
                rows = rows[ids[rows] != name]
                best, kept = np.append(best, points[rows] @ query), np.append(kept, ids[rows])
                top = np.lexsort((kept, -best))[:k]
                best, kept = best[top], kept[top]
                if len(best) == k:
                    floor = max(floor, best[-1])
            kids = np.append(kids, kids + 1)
            nodes, bounds = np.append(nodes[later], kids), np.append(bounds[later], high[kids] @ up + low[kids] @ down)
            able = (bounds >= floor).astype(bool)
            nodes, bounds, step = nodes[able], bounds[able], step * 2
        out += [(int(name), int(i), int(x)) for i, x in zip(kept, best, strict=True) if x >= least]
    return out


def best_matches(rows: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` rows with the highest inner product for each query.

    ``rows(vec_id, embedding)`` holds whole numbers; queries are the rows where ``is_query`` holds.
    All rows but those with the query's own vec_id are candidates, ties go to the smaller vec_id,
    and a query with fewer candidates gets them all. Null or empty vectors, those with null
    or non-finite components and rows without vec_id take no part, and only vectors of equal length meet.
    """
    rows = rows.filter("vec_id is not null").filter(usable(F.col("embedding")))
    rows = stored(rows.select("vec_id", "embedding", F.size("embedding").alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n_rows // SHARD)), max(1, -(-n_queries // QUERIES))
    points = rows.select("vec_id", "embedding", "length", F.expr(f"pmod(xxhash64(vec_id), {shards})").alias("shard"))
    queries = rows.filter("is_query").dropDuplicates(["vec_id"])
    own = [F.col(name).alias(name) for name in ("vec_id", "embedding", "length")]  # apart from the columns of the points
    queries = queries.select(*own, F.expr(f"pmod(xxhash64(vec_id, 1), {blocks})").alias("block"), F.expr(f"pmod(xxhash64(vec_id, 2), {shards})").alias("home"))
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))

    def searched(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = search(*(matrix(left.column("embedding")), left.column("vec_id").to_numpy()), *(matrix(right.column("embedding")), right.column("vec_id").to_numpy()), right.column("floor").to_numpy(), k)
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def in_shards(asked: DataFrame) -> DataFrame:
        keys = ["shard", "block", "length"]
        return points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(searched, "query_id long, vec_id long, score long")

    first = stored(in_shards(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf")))))
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("least")).filter(F.col("n") == k)
    asked = queries.join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("floor", F.coalesce("least", F.lit(float("-inf"))))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long")).filter("shard <> home")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = first.unionByName(in_shards(asked)) if shards > 1 else first
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
