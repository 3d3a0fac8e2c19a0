"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target in words. Its documents all get the same expected number of copies,
whose fractional part is settled in pairs: words move at random from one document to the
other until one of them is taken whole or left out, which keeps the source's sum exact. What
stays open in each bounded group of documents meets in the next level of a tree, up to one
document per source, which is rounded to the nearer side and made up for by smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surtidor.llm.storage import stored

#: Weights of the sources in code-point order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix relative to its sources, and how often a source may be repeated at most.
SHARE, MOST = 1.5, 2.0
#: Documents settled in one group, about; open ones that meet in the next level.
GROUP_SIZE, FAN_IN = 20_000, 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``: one row per source.

    Sources share ``share`` times the total size by weight. A target above ``most`` times the
    source's size stops there and the others share the excess by weight. The windows below see
    one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int")))
    everything, full = Window.partitionBy(), F.col("source_size") * most
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sources.withColumn("level", full / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        .withColumn("even", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("even", F.min(F.when(F.col("even") <= F.col("level"), F.struct("level", "even"))).over(everything)["even"])
    )
    return sources.select("source", "source_size", F.least(full, F.coalesce(F.col("even") * F.col("weight"), full)).alias("target"))


def whole(words: float, size: float) -> float:
    """``words``, or the limit that it has reached but for rounding."""
    return 0.0 if words <= 1e-9 * size else size if words >= (1 - 1e-9) * size else words


def settle(table: pa.Table) -> pa.Table:
    """Move words between pairs of open documents, largest first, until one at most is open."""
    table = table.sort_by([("size", "descending"), ("luck", "ascending")])
    size, words = table.column("size").to_pylist(), table.column("words").to_pylist()
    rng = np.random.default_rng(abs(table.column("luck")[0].as_py()))
    draws, last = rng.random(len(size)).tolist(), None
    for i in range(len(size)):
        if not 0 < words[i] < size[i]:
            continue
        if last is None:
            last = i
            continue
        up, down = min(size[last] - words[last], words[i]), min(words[last], size[i] - words[i])
        move = up if draws[i] * (up + down) < down else -down
        words[last], words[i] = whole(words[last] + move, size[last]), whole(words[i] - move, size[i])
        last = next((k for k in (last, i) if 0 < words[k] < size[k]), None)
    return table.set_column(table.schema.get_field_index("words"), "words", pa.array(words, pa.float64()))


def finish(table: pa.Table) -> pa.Table:
    """Settle the last open document of a source, and even out what its rounding adds or leaves out.

    The difference is taken from decided documents of the same group, largest first, as long as
    that brings the source nearer to its target.
    """
    table = settle(table)
    size, words = table.column("size").to_pylist(), table.column("words").to_pylist()
    over = 0.0
    for i, (most, taken) in enumerate(zip(size, words, strict=True)):
        if 0 < taken < most:
            words[i] = most if 2 * taken >= most else 0.0
            over += words[i] - taken
    for i, most in enumerate(size):
        if most and abs(over) > most / 2 and (words[i] > 0) == (over > 0):
            over += -most if words[i] else most
            words[i] = most - words[i]
    return table.set_column(table.schema.get_field_index("words"), "words", pa.array(words, pa.float64()))


def copies_for_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, source, size)``.

    Returns ``doc_id, source, size, n_rows, source_size, target, copies``, one row for each
    distinct document; rows that agree in all three columns are decided together and counted in
    ``n_rows``. Null sources are one source, the last. Documents of size 0 are taken as often as
    their source on average. The same rows give the same mix.
    """
    docs = docs.select("doc_id", "source", "size")
    units = docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
    targets = source_targets(docs, weights, share, most)
    counts = units.groupBy("source").agg(F.count("*").alias("n_units"))
    targets = stored(targets.join(counts.withColumnRenamed("source", "other"), F.col("source").eqNullSafe(F.col("other"))).drop("other"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    planned = (
        units.join(targets.withColumnRenamed("source", "other"), F.col("source").eqNullSafe(F.col("other")))
        .withColumn("luck", F.xxhash64("doc_id", "size", "source"))
        .withColumn("whole", F.floor(rate))
        .withColumn("rate", rate)
    )
    planned = planned.select(
        "doc_id", "source", (F.col("size") * F.col("n_rows")).cast("double").alias("size"), "n_rows", "source_size", "target", "whole", "luck",
        F.expr("pmod(luck, cast(ceil(n_units / %d) as bigint))" % GROUP_SIZE).alias("part"),
        ((F.col("rate") - F.col("whole")) * F.col("size") * F.col("n_rows")).alias("words"),
        (F.col("rate") - F.col("whole")).alias("fraction"),
    )
    most_parts = targets.agg(F.ceil(F.max("n_units") / GROUP_SIZE)).first()[0] or 1
    open_rows, closed = planned, []
    is_open = (F.col("words") > 0) & (F.col("words") < F.col("size"))
    while True:
        settled = stored(open_rows.groupBy("source", "part").applyInArrow(finish if most_parts <= 1 else settle, open_rows.schema))
        if most_parts <= 1:
            closed.append(settled)
            break
        closed.append(settled.filter(~is_open))
        open_rows = settled.filter(is_open).withColumn("part", F.floor(F.col("part") / FAN_IN))
        most_parts = -(-most_parts // FAN_IN)
    taken = closed[0]
    for more in closed[1:]:
        taken = taken.unionByName(more)
    extra = F.when(F.col("size") > 0, F.col("words") > 0).otherwise(F.col("fraction") >= 0.5)
    return taken.select(
        "doc_id", "source", (F.col("size") / F.col("n_rows")).cast("long").alias("size"), "n_rows", "source_size", "target",
        (F.col("whole") + extra.cast("long")).alias("copies"),
    )

