"""Removing every passage of a given length that stands more than once in a corpus.

This sorts the corpus's windows (all strings of the given length) into buckets by hashes of ever
longer q-grams, without ever holding a suffix array. The first buckets are those of
one q-gram per window, the one with the smallest hash; neighbouring windows mostly share it and
travel as one run. Each later step splits the buckets that are still open by longer q-grams of the
same windows. A run whose whole text stands elsewhere is settled at once, a bucket with a single
run has no repeated window, and only the rest goes on; in the last step the q-gram is the window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.storage import stored
from surtidor.llm.words import BASE, INVERSE, byte_values, mixed, powers, slices, text_buffer

#: Bytes of a passage, and the share of it that the q-gram of each step has.
LENGTH, STEPS = 400, (0.25, 0.7, 0.9, 0.975, 1.0)
#: Windows that are hashed at once.
CHUNK = 1 << 20


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, q: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one smallest q-gram: (bucket, text code, first window, number of windows)."""
    fits = np.flatnonzero(np.diff(offsets) >= length)
    change = np.zeros(len(data) + 2, np.int8)
    np.add.at(change, offsets[fits], 1)
    np.add.at(change, offsets[fits + 1] - length + 1, -1)
    allowed = np.cumsum(change, dtype=np.int8) > 0
    for begin in range(0, max(0, len(data) - length + 1), CHUNK):
        piece = data[begin : begin + CHUNK + length - 1]
        here = allowed[begin : begin + len(piece) - length + 1]
        if not here.any():
            continue
        up, down = (powers(base, CHUNK + length) for base in (BASE, INVERSE))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(byte_values(False)[piece] * up[: len(piece)], out=sums[1:])
        grams = mixed((sums[q:] - sums[:-q]) * down[: len(piece) - q + 1])
        least, reach, span = grams, 1, length - q + 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: len(here)], least[span - reach : span - reach + len(here)])
        first = here.copy()
        # a run goes on while the smallest q-gram is the same one, not an equal one further on
        first[1:] &= (least[1:] != least[:-1]) | (grams[: len(here) - 1] == least[:-1]) | ~here[:-1]
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, begin + len(here))] - begin
        first[rows] = here[rows]
        starts = np.flatnonzero(first)
        stops = np.append(np.flatnonzero(first | ~here), len(here))
        stops = stops[np.searchsorted(stops, starts, side="right")]
        whole = mixed((sums[stops + length - 1] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
        yield least[starts], whole, starts + begin, stops - starts


def runs_of(batches: Iterator[pa.RecordBatch], length: int, q: int) -> Iterator[pa.RecordBatch]:
    """The runs of each piece of text, placed by its ``key``, where the piece begins there (``origin``) and where the run does."""
    for part in slices(batches, "piece"):
        data, offsets = text_buffer(part.column("piece"))
        keys, base = part.column("key").to_numpy(), part.column("at").to_numpy()
        for bucket, whole, starts, sizes in window_runs(data, offsets, length, q):
            rows = np.searchsorted(offsets, starts, side="right") - 1
            columns = [bucket.view(np.int64), whole.view(np.int64), keys[rows], base[rows], base[rows] + starts - offsets[rows], sizes]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["bucket", "whole", "key", "origin", "at", "size"])


def cut_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text under each run of a piece."""
    for part in slices(batches, "piece"):
        keys, at, pieces = [], [], []
        for key, base, text, runs in zip(*(part.column(c) for c in ("key", "at", "piece", "runs")), strict=True):
            view = memoryview(text.as_buffer())
            for run in runs.as_py():
                begin = run["at"] - base.as_py()
                keys.append(key.as_py())
                at.append(run["at"])
                pieces.append(bytes(view[begin : begin + run["size"] + length - 1]))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(at, pa.int64()), pa.array(pieces, pa.binary())], ["key", "at", "piece"])


def without_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes under its runs, and what was removed."""
    for part in slices(batches, "text"):
        kept, sizes, removed, spans, digests = [], [], [], [], []
        for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist(), strict=True):
            raw = (text or "").encode()
            parts, last, gone, stretches = [], 0, 0, 0
            for start, end in merged((r["at"], r["at"] + r["size"] + length - 1) for r in runs or ()):
                parts.append(raw[last:start])
                last, gone, stretches = end, gone + end - start, stretches + 1
            rest = b"".join([*parts, raw[last:]])
            kept.append(rest if gone else None)
            sizes.append(len(raw))
            removed.append(gone)
            spans.append(stretches)
            digests.append(hashlib.sha256(rest).hexdigest())
        names = [name for name in part.schema.names if name not in ("key", "runs")]
        found = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *found], [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def merged(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, runs`` for every text with a repeated window; a run is its first window and their number.

    ``texts(key, text)`` may hold a text many times; equal texts have equal keys and runs.
    """
    pieces = texts.select("key", F.lit(0).cast("long").alias("at"), F.col("text").cast("binary").alias("piece"))
    schema, settled = "bucket long, whole long, key long, origin long, at long, size long", []
    for share in STEPS:
        runs = stored(pieces.mapInArrow(partial(runs_of, length=length, q=round(share * length)), schema))
        shared = runs.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
        runs = stored(runs.join(shared, "bucket"))
        one = F.min(F.struct("key", "origin", "at", "size")).alias("one")
        classes = stored(runs.groupBy("bucket", "whole").agg(F.count("*").alias("n"), one))
        settled.append(runs.join(classes.filter("n > 1"), ["bucket", "whole"]).select("key", "at", "size").distinct())
        if share == STEPS[-1]:
            break
        # one run stands for those with the same text; buckets where all runs are settled are done
        left = classes.join(classes.filter("n = 1").select("bucket").distinct(), "bucket", "left_semi").select("one.*")
        left = left.groupBy("key", F.col("origin").alias("at")).agg(F.collect_list(F.struct("at", "size")).alias("runs"))
        cut = pieces.join(left, ["key", "at"]).mapInArrow(partial(cut_pieces, length=length), "key long, at long, piece binary")
        pieces = stored(cut.dropDuplicates(["key", "at"]) if share == STEPS[0] else cut)
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.groupBy("key").agg(F.collect_list(F.struct("at", "size")).alias("runs"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the bytes of its texts that any string of ``length`` bytes covers which also starts elsewhere.

    Repeats count across documents and within one, also where they overlap; all copies go. Adds
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (digest of the
    rest) and ``kept`` (the rest as bytes where something was removed, else null). A null text
    counts as empty and stays null. Columns of ``docs`` with these names are replaced.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "key", "runs")
    docs = docs.select(*(f"`{name}`" for name in docs.columns if name not in new))
    keyed = docs.withColumn("key", F.xxhash64(F.coalesce("text", F.lit("")), F.length("text")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return keyed.join(repeated_runs(keyed.select("key", "text"), length), "key", "left").mapInArrow(
        partial(without_runs, length=length),
        f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
