"""How the tokens of two tokenizers line up on the same texts.

Both cut a text into tokens without gaps, so tokens are intervals of bytes. Sorted by start, with the
furthest end so far beside them, they fall into groups: a group breaks where a start reaches that end. Tokens of both sides
that overlap within a group are linked.

Neither tokenizer has tokens that run on over a space after a character that isn't white space. Texts are parted there into
units, and each distinct unit of a slice is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.packing import packed, unpacked, uses
from surtidor.llm.storage import stored
from surtidor.llm.words import slices

SLICE = 16 << 20
#: Units encoded at once.
BLOCK = 1 << 15
UNIT_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
SPACE = "▁"

NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
SLICE_SCHEMA = (
    f"slice long, docs array<struct<doc_id: long, {', '.join(f'{n}: long' for n in NUMBERS)}, groups_sha256: string>>, "
    "uses binary, links binary, a array<long>, b array<long>, n array<long>"
)


@dataclass
class Tokenizers:
    """Files of a byte-level tokenizer (A) and a piece model with byte fallback (B)."""

    a: str
    b: bytes


def read_tokenizers(a: str, b: str) -> Tokenizers:
    """Read a byte-level ``tokenizers`` file and a ``sentencepiece`` model."""
    with open(a, encoding="utf-8") as one, open(b, "rb") as other:
        return Tokenizers(one.read(), other.read())


def byte_of_symbol() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else counted on from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoders:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(files.a)
        self.a.encode_special_tokens = True
        symbols = byte_of_symbol()
        vocabulary = json.loads(files.a)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the piece model has pieces that run on over a space")
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        #: Every id as text after each mark that can stand before it in a written group.
        self.labels = [f"{mark}{i}" for mark in "\n;|," for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Tokens of each unit on both sides, and whether both spell it out exactly; without tokens if not."""
        a = [e.ids for e in self.a.encode_batch_fast(units, add_special_tokens=False)]
        b = self.b.encode([u[1:] for u in units], num_threads=1)
        exact = np.ones(len(units), bool)
        raw = raw_bytes("".join(units))
        if any(spelt(chain.from_iterable(ids), table) != raw for ids, table in ((a, self.a_bytes), (b, self.b_bytes))):
            for i, unit in enumerate(units):
                if spelt(a[i], self.a_bytes) != raw_bytes(unit) or spelt(b[i], self.b_bytes) != raw_bytes(unit):
                    a[i], b[i], exact[i] = [], [], False
        return a, b, exact


def raw_bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def spelt(ids: Iterable[int], table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids))


@dataclass
class Alignment:
    """Tokens of many units in order of groups, those of A first in each, and the links between both sides."""

    token: np.ndarray
    side: np.ndarray
    group: np.ndarray
    unit: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    link_unit: np.ndarray


def align(a: list[list[int]], b: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Coalesce the byte intervals of both sides' tokens into groups and link those that overlap."""
    ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b)]
    sizes = [a_sizes[ids[0]], b_sizes[ids[1]]]
    unit = np.concatenate([np.repeat(np.arange(len(side)), [len(u) for u in side]) for side in (a, b)]).astype(np.int64)
    ends = np.concatenate([np.cumsum(s) for s in sizes])
    token, starts = np.concatenate(ids), ends - np.concatenate(sizes)
    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    order = np.lexsort((side, starts))
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(order) else ends
    group = np.cumsum(np.append(True, starts[1:] >= ends[:-1])[: len(starts)]) - 1
    # the tokens open at each start: the last ones of both sides; equal starts open one pair
    last = [np.maximum.accumulate(np.where(side[order] == k, np.arange(len(order)), 0)) if len(order) else order for k in (0, 1)]
    pair = np.append(starts[1:] != starts[:-1], True)[: len(starts)]
    token, unit, side = token[order], unit[order], side[order]
    link_a, link_b = token[last[0][pair]], token[last[1][pair]]
    inside = np.lexsort((side, group))
    return Alignment(token[inside], side[inside], group[inside], unit[inside], link_a, link_b, unit[pair])


def spelt_groups(found: Alignment, count: int, labels: list[str]) -> list[str]:
    """The groups of each unit as text: ids joined by commas, A and B parted by a bar, groups by semicolons."""
    first = np.append(True, found.group[1:] != found.group[:-1])[: len(found.group)]
    fresh = np.append(True, found.unit[1:] != found.unit[:-1])[: len(found.unit)]
    turn = np.append(False, found.side[1:] > found.side[:-1])[: len(found.side)]
    marks = np.select([fresh, first, turn], [0, 1, 2], 3)
    text = "".join(map(labels.__getitem__, (marks * (len(labels) // 4) + found.token).tolist())).split("\n")[1:]
    out = [""] * count
    for unit, groups in zip(found.unit[fresh].tolist(), text, strict=True):
        out[unit] = groups
    return out


def unit_lists(texts: list[str | None]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct units of some texts, and their numbers in each text."""
    parts = [UNIT_START.split(" " + text) if text else [] for text in texts]
    known = {unit: i for i, unit in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
    return list(known), [np.fromiter(map(known.__getitem__, row), np.int64, len(row)) for row in parts]


@dataclass
class Units:
    """What is known about each distinct unit of a slice."""

    exact: np.ndarray
    numbers: np.ndarray
    groups: list[str]
    link_a: np.ndarray
    link_b: np.ndarray


def aligned_units(units: list[str], encoders: Encoders) -> Units:
    """Align units block by block: numbers of tokens, groups and links, groups as text, and the links in order of units."""
    exact, numbers, groups, links = [np.ones(0, bool)], [np.zeros((4, 0), np.int64)], [], [np.zeros((2, 0), np.int64)]
    for begin in range(0, len(units), BLOCK):
        a, b, same = encoders.encode(units[begin : begin + BLOCK])
        found, n = align(a, b, encoders.a_sizes, encoders.b_sizes), len(a)
        first = np.append(True, found.group[1:] != found.group[:-1])[: len(found.group)]
        owners = (found.unit[found.side == 0], found.unit[found.side == 1], found.unit[first], found.link_unit)
        exact.append(same)
        numbers.append(np.stack([np.bincount(owner, minlength=n) for owner in owners]))
        groups += spelt_groups(found, n, encoders.labels)
        links.append(np.stack([found.link_a, found.link_b]))
    return Units(np.concatenate(exact), np.concatenate(numbers, axis=1), groups, *np.concatenate(links, axis=1))


def aligned_slices(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    """One row for each slice: numbers of its texts, the units that they use, and the linked pairs of tokens with their texts."""
    encoders, number, partition = Encoders(files.value), 0, TaskContext.get().partitionId()
    for part in slices(batches, "text", SLICE):
        units, rows = unit_lists(part.column("text").to_pylist())
        found = aligned_units(units, encoders)
        per_unit = found.numbers
        rows = [row if found.exact[row].all() else row[:0] for row in rows]
        numbers = np.array([per_unit[:, row].sum(axis=1) for row in rows], np.int64).reshape(-1, 4)
        digests = [hashlib.sha256(";".join(map(found.groups.__getitem__, row.tolist())).encode()).hexdigest() if len(row) else "" for row in rows]
        pairs, link = np.unique((found.link_a << 32) | found.link_b, return_inverse=True)
        per_row, used, times = uses(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([np.zeros(0, np.int64), *rows]), len(rows))
        begins, size = np.append(0, np.cumsum(per_unit[3]))[used], per_unit[3][used]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - begins, size)
        held = np.sort((np.repeat(np.repeat(np.arange(len(rows)), per_row), size) << 32) | link[at])
        held = held[np.append(True, held[1:] != held[:-1])[: len(held)]] & 0xFFFFFFFF  # each text counts once for a pair
        docs = pa.StructArray.from_arrays([part.column("doc_id"), *(pa.array(numbers[:, k]) for k in range(4)), pa.array(digests, pa.string())], ["doc_id", *NUMBERS, "groups_sha256"])
        columns = [
            pa.array([(partition << 32) | number], pa.int64()),
            pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
            pa.array([packed(per_row, np.diff(used, prepend=0) & 0xFFFFFFFF, times)], pa.binary()),
            pa.array([packed(per_unit[3], link)], pa.binary()),
            *(pa.array([x], pa.list_(pa.int64())) for x in (pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(held, minlength=len(pairs)))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["slice", "docs", "uses", "links", "a", "b", "n"])
        number += 1


def summed(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Exact sums of runs of ``values`` of the given lengths."""
    ends = np.cumsum(counts)
    sums = np.append(0, np.cumsum(values))
    return sums[ends] - sums[ends - counts]


def weighed(part: pa.Table, pairs: pa.Table) -> pa.Table:
    """The texts of a slice with the sums over their links, from what the whole corpus says about each pair."""
    docs = part.column("docs").combine_chunks().flatten()
    per_row, steps, times = unpacked(part.column("uses")[0].as_py())
    per_unit, link = unpacked(part.column("links")[0].as_py())
    order = np.lexsort((pairs.column("b").to_numpy(), pairs.column("a").to_numpy()))
    used = np.cumsum(steps) & 0xFFFFFFFF
    sums = []
    for name in ("best", "total"):
        values = pairs.column(name).to_numpy()[order].astype(np.int64)[link] if len(link) else link
        sums.append(pa.array(summed(summed(values, per_unit)[used] * times, per_row)))
    return pa.table([*docs.flatten(), *sums], [*(f.name for f in docs.type), "n_best", "count_sum"])


def alignment_numbers(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """How each text of ``docs(doc_id, text)`` aligns: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum``.

    Both sides encode a space and the text. ``n_links`` counts pairs of tokens that overlap. A pair of ids counts the documents
    that link it; ``count_sum`` adds these counts up over all links, and ``n_best`` counts the links whose pair has the highest count of
    its A id. ``groups_sha256`` is the checksum of the groups, written as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that a
    tokenizer doesn't give back exactly, have no tokens: zeros and an empty checksum. Repeated rows are documents of their own; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(files)
    parts = stored(docs.mapInArrow(partial(aligned_slices, files=model), SLICE_SCHEMA))
    sent = parts.select("slice", F.inline(F.arrays_zip("a", "b", "n")))
    totals = stored(sent.groupBy("a", "b").agg(F.sum("n").alias("total")))
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    known = totals.join(highest, "a").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = sent.select(F.col("slice").alias("asker"), "a", "b").join(known, ["a", "b"])
    fields = SLICE_SCHEMA.split("struct<")[1].split(">>")[0].replace(":", "")
    rows = parts.select("slice", "docs", "uses", "links")
    return rows.groupBy("slice").cogroup(answers.groupBy("asker")).applyInArrow(weighed, f"{fields}, n_best long, count_sum long")


def grouped_batches(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    encoders = Encoders(files.value)
    for part in slices(batches, "text", SLICE):
        units, rows = unit_lists(part.column("text").to_pylist())
        known = aligned_units(units, encoders)
        groups = [[tuple([int(i) for i in side.split(",")] for side in g.split("|")) for g in unit.split(";") if g] for unit in known.groups]
        found = [[{"a": g[0], "b": g[1]} for u in row.tolist() for g in groups[u]] if known.exact[row].all() else [] for row in rows]
        names = [n for n in part.schema.names if n != "groups"]
        yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(found, pa.list_(pa.struct({"a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())})))], [*names, "groups"])


def with_groups(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """``docs`` with the aligned ids of both tokenizers as ``groups``, an array of ``a`` and ``b``; empty without tokens."""
    model = docs.sparkSession.sparkContext.broadcast(files)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "groups")
    return docs.mapInArrow(partial(grouped_batches, files=model), schema + "groups array<struct<a: array<int>, b: array<int>>>")
