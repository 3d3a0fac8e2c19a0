"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to the
nearest axis, with its sign; a bucket joins several such hashes. Each vector also probes the
buckets that it just missed. Vectors that meet in a bucket are compared exactly, and a link is
counted only where the two meet first, so no list of pairs is ever made.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.components import components
from surtidor.llm.storage import stored
from surtidor.llm.vectors import matrix, usable

COSINE = 0.9
#: Hash tables, hashes joined in a bucket, and buckets looked up in each table (the own one included).
TABLES, HASHES, PROBES = 8, 3, 5
#: Vectors of a bucket that are compared at once, and rows of a task.
BLOCK, TASK_ROWS = 2000, 20_000


@lru_cache(maxsize=8)
def signs(size: int) -> np.ndarray:
    return np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, HASHES, 3, size))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x / np.sqrt(x.shape[1])


def units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Per vector and table its own bucket, then those it nearly fell into, nearest first."""
    size = max(4, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    out = np.zeros((len(vectors), TABLES, PROBES), np.int64)
    for t in range(TABLES):
        own, others, losses = np.full(len(vectors), t, np.int64), [], []
        for k in range(HASHES):
            x = padded
            for flip in signs(size)[t, k]:
                x = hadamard(x * flip)
            near = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :3]
            value = np.take_along_axis(x, near, axis=1)
            corner = (near * 2 + (value > 0)) * (2 * size) ** k * TABLES
            own += corner[:, 0]
            others += [corner[:, j] - corner[:, 0] for j in (1, 2)]
            losses += [np.abs(value[:, 0]) - np.abs(value[:, j]) for j in (1, 2)]
        order = np.argsort(np.stack(losses, axis=1), axis=1, kind="stable")[:, : PROBES - 1]
        out[:, t, 0] = own
        out[:, t, 1:] = own[:, None] + np.take_along_axis(np.stack(others, axis=1), order, axis=1)
    return out


def entries(batches):
    """A row for each bucket of each vector."""
    for batch in batches:
        for length in np.unique(batch.column("length").to_numpy()):
            part = batch.filter(pa.array(batch.column("length").to_numpy() == length))
            found = buckets(units(matrix(part.column("embedding"))))
            own = np.zeros(found.shape, bool)
            own[:, :, 0] = True
            ids = np.repeat(part.column("id").to_numpy(), TABLES * PROBES)
            columns = [pa.array(ids), pa.array(np.full(len(ids), length, np.int32)), pa.array(found.ravel()), pa.array(own.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "bucket", "own"])


def linked(table: pa.Table, cosine: float) -> pa.Table:
    """Links found in the blocks of a task: edges of their components and counts by vector."""
    edges, ends, counts = [], [], []
    for length in np.unique(table.column("length").to_numpy()):
        part = table.filter(pa.array(table.column("length").to_numpy() == length))
        part = part.sort_by([("bucket", "ascending"), ("left", "ascending"), ("right", "ascending")])
        ids, copies, bucket, own, side, left, right = (part.column(c).to_numpy() for c in ("id", "copies", "bucket", "own", "side", "left", "right"))
        vectors = units(matrix(part.column("embedding")))
        _, first, place = np.unique(ids, return_index=True, return_inverse=True)
        met = buckets(vectors[first])
        cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1) | np.diff(left, prepend=-1) | np.diff(right, prepend=-1))
        for begin, end in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
            rows = np.arange(begin, end)
            same = left[begin] == right[begin]
            a, b = (rows, rows) if same else (rows[side[rows] == left[begin]], rows[side[rows] == right[begin]])
            x, y = np.nonzero(vectors[a] @ vectors[b].T >= cosine)
            x, y = a[x], b[y]
            wanted = (own[x] | own[y]) & ((x < y) if same else True)
            x, y = x[wanted], y[wanted]
            if not len(x):
                continue
            p, q, t = met[place[x]], met[place[y]], int(bucket[begin] % TABLES)
            to_own, from_own = (p == q[:, :, :1]).any(axis=2), (q == p[:, :, :1]).any(axis=2)
            before = (to_own | from_own)[:, :t].any(axis=1)
            shared = np.minimum(np.where(to_own[:, t], q[:, t, 0], np.iinfo(np.int64).max), np.where(from_own[:, t], p[:, t, 0], np.iinfo(np.int64).max))
            x, y = x[~before & (shared == bucket[begin])], y[~before & (shared == bucket[begin])]
            ends += [ids[x], ids[y]]
            counts += [copies[y], copies[x]]
            edges.append(forest(ids[x], ids[y]))
    pairs = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True) if ends else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    sums = np.bincount(at, np.concatenate(counts), len(nodes)).astype(np.int64) if ends else nodes
    return pa.table({
        "a": np.append(pairs[0], nodes),
        "b": pa.concat_arrays([pa.array(pairs[1]), pa.nulls(len(nodes), pa.int64())]),
        "links": pa.concat_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(sums)]),
    })


def forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each node of the pairs with the smallest node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return np.stack([nodes, nodes[root]])
        root = new


def similar_vectors(rows: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows(vec_id, embedding)``.

    Vectors link when their cosine is at least ``cosine``; no link below it is reported, and one
    above it is missed only if the two never meet in a bucket. Rows with equal vectors are
    compared once and link with each other. Null, empty and zero vectors, those with null or
    non-finite components, and vectors of different lengths link with nothing. The component is
    the smallest vec_id reachable; ``kept`` is true for that one.
    """
    rows = rows.select("vec_id", F.when(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0), F.col("embedding")).alias("embedding"))
    classes = rows.filter("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("id", F.xxhash64("embedding")).withColumn("length", F.size("embedding")))
    slim = stored(classes.select("id", "length", "embedding").mapInArrow(entries, "id long, length int, bucket long, own boolean"))
    sizes = slim.groupBy("length", "bucket").agg(F.count("*").alias("n"), F.max("own").alias("any_own")).filter("n > 1 and any_own")
    slots = max(1, -(-slim.count() // TASK_ROWS))
    placed = (
        slim.join(sizes.select("length", "bucket", F.ceil(F.col("n") / BLOCK).alias("parts")), ["length", "bucket"])
        .withColumn("side", F.expr("pmod(id, parts)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("left", F.least("side", "other"))
        .withColumn("right", F.greatest("side", "other"))
        .withColumn("slot", F.expr(f"pmod(xxhash64(bucket, left, right), {slots})"))
        .join(classes.select("id", "copies", "embedding"), "id")
    )

    def links(table: pa.Table) -> pa.Table:
        return linked(table, cosine)

    found = stored(placed.groupBy("slot").applyInArrow(links, "a long, b long, links long"))
    roots = components(found.filter("b is not null").select("a", "b")).join(classes.select(F.col("id").alias("node"), "first_id"), "node")
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counts = found.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = (
        classes.select("id", "first_id", "copies")
        .join(roots.join(least, "root").select(F.col("node").alias("id"), "component_id"), "id", "left")
        .join(counts, "id", "left")
        .select("id", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    keyed = rows.select("vec_id", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")).alias("id"))
    out = keyed.join(named, "id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
