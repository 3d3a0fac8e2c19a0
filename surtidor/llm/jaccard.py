"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join works on distinct shingle sets, so copies cost nothing:

1. A set that is similar enough to another shares several of its first shingles with it, in
   any fixed order of all shingles. The order here puts frequent shingles last, so boilerplate
   seldom brings two documents together. Which shingles count as frequent changes only the
   cost, never the result.
2. Documents that share such shingles form groups of bounded size. A document visits another
   group only if it has enough of them in common with it; each such meeting is a task of its own.
3. There a group is a token matrix with the union of its documents' shingles. The overlap of
   a document with that union bounds its overlap with every member; only groups that pass
   are opened, and their members are counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.components import components
from surtidor.llm.storage import stored
from surtidor.llm.words import shingle_codes, slices, text_buffer, word_codes

#: Words in a shingle, and the least similarity in percent.
WIDTH, PERCENT = 5, 80
#: Leading shingles that two similar sets share at least, unless they are smaller. More of them keep more chance encounters apart,
#: and each adds one to the leading shingles of every set.
LEAST_SHARED = 8
#: Shingles that are put last for being frequent, at most; the table of them is broadcast (16 MB at any corpus size).
FREQUENT, SLOT_BITS = 1 << 20, 24
#: Shingles in a group, at most on average; two groups are in memory at once.
GROUP_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    codes, rows = shingle_codes(*word_codes(*text_buffer(texts)), width)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield np.unique(codes[begin:end])


def set_key(codes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(codes.tobytes(), digest_size=8).digest(), "little", signed=True)


def repeated_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that occur more than once in a slice, with their counts."""
    for part in slices(batches, "text"):
        codes, counts = np.unique(shingle_codes(*word_codes(*text_buffer(part.column("text"))), width)[0], return_counts=True)
        often = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(codes[often].view(np.int64)), pa.array(counts[often])], ["code", "n"])


def frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Logarithmic frequency of the most frequent shingles by slot of their code; 0 for all others."""
    counted = docs.select("text").mapInArrow(partial(repeated_shingles, width=width), "code long, n long")
    counted = stored(counted.groupBy("code").agg(F.floor(F.log2(F.sum("n") + 1)).alias("level")))
    least, room = 256, FREQUENT
    for level, n in sorted(map(tuple, counted.groupBy("level").count().collect()), reverse=True):
        if n > room:
            break
        least, room = level, room - n
    top = counted.filter(F.col("level") >= least).toArrow()
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    slots = top.column("code").to_numpy().view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    np.maximum.at(levels, slots, top.column("level").to_numpy().astype(np.uint8))
    return levels


def describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, levels) -> Iterator[pa.RecordBatch]:
    """Per text: set size, key of the set and, at the set's first occurrence in a slice, its leading shingles."""
    for part in slices(batches, "text"):
        sizes, keys, leading, seen = [], [], [], set()
        for codes in shingle_sets(part.column("text"), width):
            n = len(codes)
            key = set_key(codes) if n else None
            sizes.append(n)
            keys.append(key)
            if key is None or key in seen:
                leading.append(None)
                continue
            seen.add(key)
            first = n - (percent * n + 99) // 100 + LEAST_SHARED
            order = np.argsort(levels.value[codes >> np.uint64(64 - SLOT_BITS)], kind="stable")[:first]
            leading.append(codes[order].view(np.int64))
        columns = [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(leading, pa.list_(pa.int64()))], ["doc_id", "text_key", "n", "key", "leading"])


def meeting_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text, compressed, once for every meeting of groups that it takes part in."""
    for part in slices(batches, "text"):
        meetings = part.column("meetings")
        rows = np.repeat(np.arange(len(meetings)), np.diff(meetings.offsets.to_numpy()))
        raw = part.column("text").cast(pa.large_binary())
        texts = pa.array([len(t.as_buffer()).to_bytes(8, "little") + pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in raw], pa.binary())
        columns = [*meetings.flatten().flatten(), *(c.take(pa.array(rows)) for c in (part.column("key"), part.column("copies"), texts))]
        yield pa.RecordBatch.from_arrays(columns, ["left", "right", "side", "key", "copies", "text"])


def open_groups(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the documents of two groups (or within one), as edges and as counts per document."""
    same = table.column("left")[0].as_py() == table.column("right")[0].as_py()
    table = table.take(np.unique(table.column("key").to_numpy(), return_index=True)[1])  # repeated rows come repeatedly
    keys, copies = table.column("key").to_numpy(), table.column("copies").to_numpy()
    texts = (t.as_py() for t in table.column("text"))
    texts = pa.array([pa.decompress(t[8:], int.from_bytes(t[:8], "little"), "zstd", asbytes=True) for t in texts], pa.large_binary())
    sets = list(shingle_sets(texts, width))
    sizes = np.array([len(s) for s in sets])
    first = np.flatnonzero(table.column("side").to_numpy() == 0)
    members = first if same else np.flatnonzero(table.column("side").to_numpy() == 1)
    codes = np.concatenate([np.zeros(0, np.uint64), *(sets[i] for i in members)])
    owner = np.repeat(np.arange(len(members)), sizes[members])
    order = np.argsort(codes, kind="stable")
    owner = owner[order]
    union, starts = np.unique(codes[order], return_index=True)
    ends = np.append(starts[1:], len(codes))
    links, a, b = np.zeros(len(keys), np.int64), [], []
    for q in first if len(members) else ():
        at = np.minimum(np.searchsorted(union, sets[q]), len(union) - 1)
        at = at[union[at] == sets[q]]
        if 100 * len(at) < percent * sizes[q]:  # no member can share enough
            continue
        spans = ends[at] - starts[at]
        hits = np.repeat(starts[at] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        shared = np.bincount(owner[hits], minlength=len(members))
        found = members[100 * shared >= percent * (sizes[q] + sizes[members] - shared)]
        found = found[found != q]
        links[q] += copies[found].sum()
        if not same:
            links[found] += copies[q]
        if len(found):  # a star around the smallest key keeps the component together
            star = np.append(keys[found], keys[q])
            a.append(star[star != star.min()])
            b.append(np.full(len(a[-1]), star.min()))
    edges = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1) if a else np.zeros((2, 0), np.int64)
    found = np.flatnonzero(links)
    nothing = pa.nulls(len(found), pa.int64())
    return pa.table({
        "a": pa.concat_arrays([pa.array(edges[0]), pa.array(keys[found])]),
        "b": pa.concat_arrays([pa.array(edges[1]), nothing]),
        "links": pa.concat_arrays([pa.nulls(edges.shape[1], pa.int64()), pa.array(links[found])]),
    })


def described_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n, key, leading`` of every row of ``docs(doc_id, text)``; see :func:`describe`."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, width))
    return stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
            partial(describe, width=width, percent=percent, levels=levels),
            "doc_id long, text_key long, n long, key long, leading array<long>",
        )
    )


def group_meetings(described: DataFrame, percent: int) -> DataFrame:
    """``key, meetings``: for every set that can be similar to another, the pairs of groups in whose meetings it takes part."""
    # Leading shingles of several sets, and among them those of sets of fitting sizes: such two share one
    # of the size classes that each set is put in. The set with the smallest key leads.
    postings = described.select("key", "n", F.explode("leading").alias("code"))
    repeated = "min(key) over (partition by code) <> max(key) over (partition by code) as repeated"
    postings = stored(postings.selectExpr("code", "key", "n", repeated).filter("repeated").select("code", "key", "n").distinct())
    step = F.floor(F.log("n") / F.log(F.lit(100.0 / percent)) + 1e-9)
    shared = postings.select("key", "n", "code", F.explode(F.array(step, step + 1)).alias("step")).select("key", "n", "step", F.xxhash64("code", "step").alias("code"))
    leaders = shared.groupBy("code").agg(F.min("key").alias("leader"), F.max("key").alias("last")).filter("leader <> last")
    shared = stored(shared.join(leaders.select("code", "leader"), "code"))
    enough = F.count("*") >= F.least(F.lit(LEAST_SHARED), F.ceil(F.first("n") * percent / 100))
    groups = shared.groupBy("key", "step").agg(F.min("leader").alias("leader"), F.first("n").alias("n"), enough.alias("enough")).filter("enough")
    groups = groups.groupBy("key").agg(F.min("leader").alias("leader"), F.first("n").alias("n"))
    sizes = groups.groupBy("leader").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("parts"))
    members = stored(
        groups.join(sizes, "leader").select("key", "n", F.xxhash64("leader", F.expr("pmod(xxhash64(key), parts)")).alias("group"))
    )
    # a document meets another group only if it shares enough leading shingles with members of fitting sizes
    coded = stored(shared.select("code", "step", "key").join(members, "key"))
    met = coded.groupBy("code", F.col("group").alias("other")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    asked = coded.join(met, "code").filter(f"group <> other and 100 * n >= {percent} * low and 100 * high >= {percent} * n")
    sides = (
        asked.groupBy("key", "step", "group", "other")
        .agg(enough.alias("enough"))
        .filter("enough")
        .select("key", "group", "other")
        .distinct()
        .selectExpr("key", "least(group, other) as left", "greatest(group, other) as right", "int(group > other) as side")
        .unionByName(members.selectExpr("key", "group as left", "group as right", "0 as side"))
    )
    return sides.groupBy("key").agg(F.collect_list(F.struct("left", "right", "side")).alias("meetings"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every row of ``docs(doc_id, text)``.

    Words are parted by ASCII white space and A-Z count as a-z. Two documents link when at
    least ``percent`` of all shingles of both are shared. The component is the smallest
    doc_id reachable by links, n_links the number of other rows linked directly.
    A text with fewer than ``width`` words is one shingle; null, empty and blank texts link
    with nothing and are their own component. Repeated rows are copies of each other. A null
    doc_id takes part, but never names a component that has another. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    described = described_texts(docs, width, percent)
    classes = described.filter("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("one")
    )

    # one text of each set travels to where its group meets others: texts compress, shingle codes don't
    wanted = group_meetings(described, percent).join(classes, "key")
    wanted = stored(wanted.select("key", "copies", "meetings", F.col("one.doc_id").alias("one_id"), F.col("one.text_key").alias("text_key")))
    texts = docs.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("one_id")))
    sent = texts.select("text", "key", "copies", "meetings").mapInArrow(meeting_texts, "left long, right long, side int, key long, copies long, text binary")

    def opened(table: pa.Table) -> pa.Table:
        return open_groups(table, width, percent)

    found = stored(sent.groupBy("left", "right").applyInArrow(opened, "a long, b long, links long"))

    roots = components(found.filter("b is not null").select("a", "b"))
    links = found.filter("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    linked = roots.join(classes, F.col("node") == F.col("key")).select("key", "root", "first_id")
    linked = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("least_id")), "root").select("key", "least_id")
    named = (
        classes.join(linked, "key", "left")
        .join(links, "key", "left")
        .select("key", F.coalesce("least_id", "first_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return described.select("doc_id", "n", "key").join(named, "key", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
