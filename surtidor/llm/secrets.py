"""Secrets in whole texts: key assignments, access ids, long hex strings and random-looking strings.

Fixed patterns find the first three kinds. For the fourth, two character Markov models, one of
random strings and one of ordinary words and identifiers, are compared by their mean
log-likelihood ratio over each long run of token characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surtidor.llm.words import slices, text_buffer

#: Kinds of finding, in the order in which those at one place are listed; the last comes from the models.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 12, 18, 16, 16
HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
TOKEN = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
MARKS = np.isin(np.arange(256), list(b"+/_=-"))
#: Letters count the same in either case, so that names in camel case stay ordinary.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] = FOLDED[97:123]
#: Generated strings that the model of random strings starts from, and steps per unit in which mean ratios are counted.
RANDOM_STRINGS, STEPS = 20000, 50
ALPHABETS = (b"0123456789abcdef", b"0123456789ABCDEF", b"abcdefghijklmnopqrstuvwxyz0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass
class RandomStrings:
    """Log-likelihood ratio of each pair of neighbouring bytes, and the mean from which a run is random."""

    ratio: np.ndarray
    threshold: float


def runs(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest runs of ``wanted`` bytes within a row, of ``least`` bytes or more."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = wanted[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] & inside[cuts + 1]) == 1]
    starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    long = ends - starts >= least
    return starts[long], ends[long]


def pairs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often each byte follows each other one within the given runs."""
    at = np.repeat(starts - np.cumsum(ends - starts - 1) + ends - starts - 1, ends - starts - 1)
    at = at + np.arange(len(at))
    folded = FOLDED[data]
    return np.bincount(folded[at].astype(np.int64) * 256 + folded[at + 1], minlength=65536)


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probabilities of the next byte given the one before."""
    counts = counts.reshape(256, 256) + 0.5 * TOKEN
    return np.log(counts + 1e-9) - np.log(counts.sum(axis=1, keepdims=True) + 1e-9)


def mean_ratios(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    sums, folded = np.zeros(len(data) + 1), FOLDED[data]
    np.cumsum(ratio[folded[:-1], folded[1:]], out=sums[1 : len(data)])
    return (sums[ends - 1] - sums[starts]) / np.maximum(ends - starts - 1, 1)


def labelled_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes, and begin, end and label of its runs: 1 for access ids and hex strings, 0 for ordinary words.

    Runs with many digits that are neither are left out: they may be numbers, ids or secrets.
    """
    data, offsets = text_buffer(texts)
    starts, ends = runs(data, offsets, TOKEN, 4)
    digits, hexes = (np.append(0, np.cumsum(marks)) for marks in ((data >= 48) & (data <= 57), HEX[data]))
    size, plain = ends - starts, (digits[ends] - digits[starts]) * 4 <= ends - starts
    secret = ((hexes[ends] - hexes[starts] == size) & (size >= LEAST_HEX) & ~plain) | np.array([data[a : a + 4].tobytes() == b"AKIA" for a in starts], bool) & (size >= LEAST_ACCESS)
    return data, starts[plain | secret], ends[plain | secret], secret[plain | secret]


def counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        data, starts, ends, secret = labelled_runs(part.column("text"))
        for label in (0, 1):
            counts = pairs(data, starts[secret == label], ends[secret == label])
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), label)), pa.array(seen), pa.array(counts[seen])], ["label", "thing", "n"])


def counted_ratios(batches: Iterator[pa.RecordBatch], ratio) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        data, starts, ends, secret = labelled_runs(part.column("text"))
        long = ~secret & (ends - starts >= LEAST_RANDOM)
        means = mean_ratios(data, starts[long], ends[long], ratio.value) if long.any() else np.zeros(0)
        steps, counts = np.unique(np.ceil(means * STEPS).astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(steps), np.int64)), pa.array(steps), pa.array(counts)], ["label", "thing", "n"])


def fit_random_strings(docs: DataFrame, seed: int = 11) -> RandomStrings:
    """Train both models on labelled strings of all documents: words are ordinary, known kinds of keys are random.

    Generated strings join the random ones, so that a corpus without keys has a model too. Spark adds up counts of pairs of
    neighbouring bytes, a table of fixed size. The threshold lies midway between nearly all ordinary and nearly all generated strings.
    """
    rng = np.random.default_rng(seed)
    made = [rng.choice(np.frombuffer(a, np.uint8), (RANDOM_STRINGS // len(ALPHABETS), 32)) for a in ALPHABETS]
    random = np.concatenate(made).ravel()
    begins = np.arange(0, len(random), 32)

    def added_up(counts: DataFrame) -> tuple[np.ndarray, ...]:
        table = counts.groupBy("label", "thing").agg(F.sum("n").alias("n")).toArrow()
        return tuple(table.column(name).to_numpy() for name in ("label", "thing", "n"))

    schema, texts = "label long, thing long, n long", docs.select("text")
    label, pair, n = added_up(texts.mapInArrow(counted_pairs, schema))
    seen = np.zeros((2, 65536))
    seen[label, pair] = n
    generated = pairs(random, begins, begins + 32)
    if seen[1].any():  # generated and known keys weigh the same
        generated = generated / generated.sum() + seen[1] / seen[1].sum()
        generated *= seen[1].sum() + len(random)
    ratio = (log_chances(generated) - log_chances(seen[0])).astype(np.float32)
    ratio[MARKS], ratio[:, MARKS] = 0, 0  # paths and names with hyphens are as ordinary as their words
    _, step, n = added_up(texts.mapInArrow(partial(counted_ratios, ratio=docs.sparkSession.sparkContext.broadcast(ratio)), schema))
    order = np.argsort(step)
    low = step[order][np.searchsorted(np.cumsum(n[order]), 0.999 * n.sum())] / STEPS if len(n) else 0.0
    return RandomStrings(ratio, float(np.quantile(mean_ratios(random, begins, begins + 32, ratio), 0.01) + low) / 2)


def found(texts: pa.Array, model: RandomStrings) -> list[list[dict]]:
    """The findings of each text by place, then kind; places count code points."""
    data, offsets = text_buffer(texts)
    if not len(data):
        return [[] for _ in texts]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    spans: dict[int, list[tuple[int, int, int]]] = {}

    def note(kind: int, starts: np.ndarray, ends: np.ndarray) -> None:
        rows = np.searchsorted(offsets, starts, side="right") - 1
        for row, start, end in zip(rows.tolist(), points[starts] - points[offsets[rows]], points[ends] - points[offsets[rows]], strict=True):
            spans.setdefault(row, []).append((int(start), kind, int(end)))

    for row, text in enumerate(texts.to_pylist()):
        if text and any(word in text.lower() for word in KEYWORDS):
            for m in ASSIGN.finditer(text):
                if len(m[2]) >= LEAST_VALUE:
                    spans.setdefault(row, []).append((m.start(), 0, m.end()))
        if text and "AKIA" in text:
            for m in ACCESS.finditer(text):
                if len(m[0]) >= LEAST_ACCESS:
                    spans.setdefault(row, []).append((m.start(), 1, m.end()))
    note(2, *runs(data, offsets, HEX, LEAST_HEX))
    starts, ends = runs(data, offsets, TOKEN, LEAST_RANDOM)
    odd = mean_ratios(data, starts, ends, model.ratio) > model.threshold
    known = {row: [(start, end) for start, _, end in own] for row, own in spans.items()}
    note(3, starts[odd], ends[odd])
    out = []
    for row in range(len(texts)):
        own = sorted(spans.get(row, ()))
        out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own if k < 3 or not any(a < y and x < b for x, y in known.get(row, ()))])
    return out


def searched(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for part in slices(batches, "text"):
        names = [name for name in part.schema.names if name != "secrets"]
        yield pa.RecordBatch.from_arrays([*(part.column(name) for name in names), pa.array(found(part.column("text"), model.value), kind)], [*names, "secrets"])


def with_secrets(docs: DataFrame, model: RandomStrings) -> DataFrame:
    """``docs`` with an array ``secrets`` of findings (kind, start, end in code points, end exclusive).

    Findings of one kind don't overlap; random-looking strings are listed only where no other kind is.
    Null and empty texts have none. All other columns stay; one named ``secrets`` is replaced.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "secrets")
    return docs.mapInArrow(partial(searched, model=docs.sparkSession.sparkContext.broadcast(model)), f"{schema}, secrets {SPANS}")


def listed(spans: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch covered by findings replaced by ``mark``; findings are ordered by start."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate(
        spans,
        start,
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(
            F.struct(
                F.when(s["start"] < done["at"], done["kept"])
                .otherwise(F.concat(done["kept"], text.substr(done["at"] + 1, s["start"] - done["at"]), F.lit(mark)))
                .alias("kept"),
                s["end"].alias("at"),
            )
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(cut["kept"], text.substr(cut["at"] + 1, F.length(text)))).otherwise(text)
