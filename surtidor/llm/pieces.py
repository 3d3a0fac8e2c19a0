"""Sampled SentencePiece segmentations of whole texts, and decoding them.

A text is a lattice of vocabulary pieces. No piece runs on after a space that follows
other characters, so the lattice is a chain of small ones, one per word, and a segmentation's
probability is the product over its words. The k segmentations of a text are drawn without
replacement by Gumbel top-k: the search holds sets of segmentations (a common beginning and one
open word), each with the exact perturbed maximum inside, and always opens the best one.
Random numbers are hashes of the row's key and the place, so a row's samples depend on nothing else.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.llm.words import BASE, INVERSE, mixed, powers, slices

#: Longest piece in characters.
PIECE_LENGTH = 16
SPACE = 0x2581
#: Characters of text whose words are sampled at once.
SLICE = 1 << 20
SLOT_BITS = 20
#: Segmentations that are decoded at once.
DECODED_ROWS = 500


@dataclass
class Vocabulary:
    """Pieces with their weights, in two hash tables (the second for those whose slot was taken)."""

    pieces: list[str | None]
    codes: np.ndarray
    weights: np.ndarray
    tables: tuple[np.ndarray, np.ndarray]
    first_byte: int

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of hashed strings; 0 for strings that are no piece."""
        found = self.tables[0][(codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        other = self.tables[1][(codes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)]
        return np.where(self.codes[found] == codes, found, np.where(self.codes[other] == codes, other, 0))


def read_vocabulary(path: str, sharpness: float = 1.5) -> Vocabulary:
    """Read a model file with byte fallback.

    Such a model ranks pieces by merge order instead of giving probabilities. Frequencies follow
    rank by Zipf's law, so a piece weighs 1 / rank, to the power ``sharpness``; the higher, the
    fewer and commoner the pieces of a sample.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces: list[str | None] = [None] * len(ids)
    codes, weights = np.zeros(len(ids), np.uint64), np.zeros(len(ids))
    order = sorted(plain, key=lambda i: (len(model.id_to_piece(i)) > 1, -model.get_score(i)))
    tables = tuple(np.zeros(1 << SLOT_BITS, np.int32) for _ in range(2))
    for rank, i in enumerate(order):
        pieces[i] = model.id_to_piece(i)
        points = np.array([ord(c) for c in pieces[i]], np.uint64)
        codes[i] = mixed((points * powers(BASE, PIECE_LENGTH + 1)[: len(points)]).sum(keepdims=True))[0]
        weights[i] = (rank + 10.0) ** -sharpness
        slots = int(codes[i]) >> (64 - SLOT_BITS), int(codes[i]) & ((1 << SLOT_BITS) - 1)
        table, slot = next((t, s) for t, s in zip(tables, slots, strict=True) if not t[s])
        table[slot] = i
    return Vocabulary(pieces, codes, weights, tables, next(i for i in ids if model.is_byte(i)))


class Lattices:
    """The lattices of a slice's distinct words, ready for drawing segmentations."""

    def __init__(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary):
        sums = np.zeros(len(points) + 1, np.uint64)
        size = 1 << (len(points) + 1).bit_length()
        np.cumsum(points * powers(BASE, size)[: len(points)], out=sums[1:])
        codes = (sums[ends] - sums[starts]) * powers(INVERSE, size)[starts] + (ends - starts).astype(np.uint64)
        _, first, self.kind = np.unique(codes, return_index=True, return_inverse=True)
        order = np.argsort(starts[first] - ends[first], kind="stable")  # longest first
        self.kind = np.argsort(order)[self.kind]
        first = first[order]
        start, self.length = starts[first], (ends - starts)[first]
        longest = int(self.length.max(initial=0))
        counts = np.searchsorted(-self.length, -np.arange(1, longest + 1), side="right")
        self.base = np.append(0, np.cumsum(counts))  # rows of all words that reach a place lie together
        place = np.repeat(np.arange(1, longest + 1), counts)
        end = start[np.arange(len(place)) - self.base[place - 1]] + place
        self.shares = np.zeros((len(place), PIECE_LENGTH))  # of the pieces that can end there, by length
        self.ids = np.zeros((len(place), PIECE_LENGTH), np.int32)
        back = powers(INVERSE, size)
        for k in range(1, min(longest, PIECE_LENGTH) + 1):
            rows = slice(int(self.base[k - 1]), None)
            begin = end[rows] - k
            ids = vocabulary.find(mixed((sums[end[rows]] - sums[begin]) * back[begin]))
            weight = vocabulary.weights[ids]
            self.ids[rows, k - 1] = ids
            self.shares[rows, k - 1] = np.where(ids > 0, weight, 1e-8) if k == 1 else weight  # any character can be spelt in bytes
        # the mass of all ways to reach each of the last places, relative to the last one, so that long words don't underflow
        reach = np.zeros((len(first), PIECE_LENGTH))
        reach[:, 0] = 1
        for t, n in enumerate(counts.tolist()):
            shares = self.shares[self.base[t] : self.base[t + 1]]
            shares *= reach[:n]
            total = shares.sum(axis=1, keepdims=True)
            shares /= total
            reach[:n, 1:] = reach[:n, :-1] / total
            reach[:n, 0] = 1
        # most draws take the likeliest piece, so it is looked at first; what the others weigh is summed up, as 1 less its share would lose rare ones
        row, self.likeliest = np.arange(len(place)), self.shares.argmax(axis=1)
        share = self.shares[row, self.likeliest]
        self.shares[row, self.likeliest] = 0
        self.others = self.shares.sum(axis=1)
        self.shares[row, self.likeliest] = share

    def draw(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A segmentation for each word: the characters that end a piece, its log-probability, and the probability of all others."""
        kind = self.kind[words]
        t, active = self.length[kind], np.arange(len(words))
        offset = np.cumsum(t) - t
        ends, chance, others, so_far = np.zeros(int(t.sum()), bool), np.zeros(len(words)), np.zeros(len(words)), np.ones(len(words))
        while len(active):
            seeds = mixed(seeds + np.uint64(1))
            at = self.base[t - 1] + kind
            size, rest = self.likeliest[at], self.others[at]
            own = 1 - rest
            rare = np.flatnonzero((seeds >> np.uint64(11)).astype(np.float64) / (1 << 53) < rest)
            if len(rare):
                row, shares = np.arange(len(rare)), np.take(self.shares, at[rare], axis=0)
                shares[row, size[rare]] = 0
                size[rare] = picked(shares, mixed(seeds[rare] + np.uint64(2)))
                own[rare] = shares[row, size[rare]]
                rest[rare] = 1 - own[rare]
            others[active] += so_far * rest
            chance[active] += np.log(own)
            ends[offset[active] + t - 1] = True
            t = t - size - 1
            on = t > 0
            active, kind, t, seeds, so_far = active[on], kind[on], t[on], seeds[on], (so_far * own)[on]
        return ends, chance, others

    def without(self, word: int, used: frozenset[bytes]) -> tuple[list[dict[int, int]], list[np.ndarray], float]:
        """The lattice of a word without its ``used`` segmentations, and the probability of what is left.

        Used segmentations are a tree from the word's end. Each node has its branches by piece length, and
        the shares of all pieces there, those of branches reduced to what is left of them.
        """
        kind = self.kind[word]
        places, branches = [int(self.length[kind])], [{}]
        for ends in used:
            node, stops = 0, np.flatnonzero(np.frombuffer(ends, bool))[::-1] + 1
            for t, size in zip(stops.tolist(), (stops - np.append(stops[1:], 0)).tolist(), strict=True):
                if size not in branches[node]:
                    branches[node][size] = len(places)
                    places.append(t - size)
                    branches.append({})
                node = branches[node][size]
        shares, left = [np.zeros(0)] * len(places), [0.0] * len(places)
        for node in reversed(range(len(places))):
            if places[node]:
                shares[node] = self.shares[self.base[places[node] - 1] + kind].copy()
                for size, branch in branches[node].items():
                    shares[node][size - 1] *= left[branch]
                left[node] = float(shares[node].sum())
        return branches, shares, left[0]

    def draw_unused(self, word: int, used: frozenset[bytes], seed: np.uint64) -> tuple[np.ndarray, float]:
        """A segmentation of a word that is not in ``used``, as the characters that end a piece, and its log-probability."""
        branches, shares, _ = self.without(word, used)
        kind, node, chance = self.kind[word], 0, 0.0
        t = int(self.length[kind])
        ends, seeds = np.zeros(t, bool), mixed(seed + np.arange(t, dtype=np.uint64))
        while t:
            plain = self.shares[self.base[t - 1] + kind]
            size = int(picked((plain if node is None else shares[node])[None], seeds[t - 1 : t])[0]) + 1
            ends[t - 1] = True
            chance += float(np.log(plain[size - 1]))
            node = None if node is None else branches[node].get(size)
            t -= size
        return ends, chance

    def pieces(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in order (0: spelt in bytes), the word of each, and where it ends there."""
        kind, last = self.kind[words], np.flatnonzero(ends)
        length = self.length[kind]
        word, size = np.repeat(np.arange(len(words)), length)[last], np.diff(last, prepend=-1)
        last = last - (np.cumsum(length) - length)[word]
        return self.ids[self.base[last] + kind[word], size - 1], word, last + 1


def picked(shares: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A column for each row, drawn in proportion to its shares."""
    sums = np.cumsum(shares, axis=1)
    # 52 bits, so that the product stays below the sum
    pick = (seeds >> np.uint64(12)).astype(np.float64) / (1 << 52) * sums[:, -1]
    return (sums <= pick[:, None]).sum(axis=1)


def perturbed(mass: np.ndarray, seeds: np.ndarray, most: float) -> np.ndarray:
    """Gumbel values around log-masses, given that none exceeds ``most``."""
    draws = -np.log((mixed(seeds) >> np.uint64(11)).astype(np.float64) / (1 << 53) + 1e-17)
    with np.errstate(over="ignore", divide="ignore"):
        return -np.logaddexp(-most, np.log(draws) - mass)


def sampled(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, k: int) -> list[list[tuple[list[int], float, float]]]:
    """For each text up to ``k`` distinct segmentations: piece ids, log-probability and inclusion probability."""
    raw = np.frombuffer("".join(" " + text for text in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points = np.where(raw == 32, SPACE, np.where(raw == SPACE, 1 << 21, raw)).astype(np.uint64)
    rows = np.append(0, np.cumsum([len(text) + 1 for text in texts]))
    begins = (points == SPACE) & np.append(True, points[:-1] != SPACE)
    begins[rows[:-1]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(points))
    lattices = Lattices(points, starts, ends, vocabulary)
    bounds = np.searchsorted(starts, rows)
    words, row = np.arange(len(starts)), np.repeat(np.arange(len(texts)), np.diff(bounds))
    places = mixed(keys.view(np.uint64)[row] + mixed((words - bounds[row]).astype(np.uint64)))
    chosen, chance, others = lattices.draw(words, places)
    top = perturbed(np.zeros(len(texts)), keys.view(np.uint64), np.inf)
    state = [[] for _ in texts]  # sets still closed: (-maximum, number, open word, its used segmentations, beginning of which sample)
    results, live = [[] for _ in texts], list(range(len(texts)))
    # the samples just drawn: maximum, open word, its used segmentations, piece ends, log-probabilities, and those of other segmentations from the open word on
    current = [(top[i], 0, frozenset(), chosen[rows[i] : rows[i + 1]], chance[a:b], others[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
    for j in range(k):
        opened = []
        for i in live:
            most, place, used, own, odds, rest = current[i]
            before = np.append(0.0, np.cumsum(odds))
            results[i].append([own, before[-1], most])
            borders = np.append(starts[bounds[i] : bounds[i + 1]], rows[i + 1]) - rows[i]
            if used:
                rest[0] = lattices.without(bounds[i] + place, used | {own[borders[place] : borders[place + 1]].tobytes()})[2]
            near = before[place:-1]
            near = near[near > near[0] - 700]  # beyond that a set's mass is 0 in double precision
            with np.errstate(divide="ignore"):
                mass = near + np.log(rest[: len(near)])
            value = perturbed(mass, places[bounds[i] + place : bounds[i] + place + len(near)] + np.uint64(7919 * (j + 1)), most)
            best = np.argsort(-value, kind="stable")[: k + 1]
            for x in best[np.isfinite(value[best])].tolist():
                now = frozenset([own[borders[place + x] : borders[place + x + 1]].tobytes()]) | (used if x == 0 else frozenset())
                heapq.heappush(state[i], (-value[x], len(results[i]), place + x, now, own, odds))
            if state[i]:
                opened.append(i)
        live = opened
        if j == k - 1 or not live:
            break
        taken = {i: heapq.heappop(state[i]) for i in live}
        again = np.concatenate([np.arange(bounds[i] + taken[i][2], bounds[i + 1]) for i in live])
        fresh, chance, others = lattices.draw(again, places[again] + np.uint64(104729 * (j + 1)))
        at = begin = 0
        for i in live:
            value, _, place, used, own, old = taken[i]
            word = bounds[i] + place
            stop, end = at + bounds[i + 1] - word, begin + rows[i + 1] - starts[word]
            new, likely, size = fresh[begin:end], chance[at:stop], ends[word] - starts[word]
            if new[:size].tobytes() in used:  # the open word takes a segmentation that it hasn't had
                new[:size], likely[0] = lattices.draw_unused(word, used, places[word] + np.uint64(15485863 * (j + 1)))
            current[i] = (-value, place, used, np.append(own[: starts[word] - rows[i]], new), np.append(old[:place], likely), others[at:stop])
            at, begin = stop, end
    out = [[] for _ in texts]
    for j in range(max(map(len, results), default=0)):
        has = [i for i in range(len(texts)) if len(results[i]) > j]
        own = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in has])
        ids, word, last = lattices.pieces(own, np.concatenate([results[i][j][0] for i in has]))
        ids, counts = spelt(ids, raw[starts[own[word]] + last - 1], vocabulary.first_byte)
        stops = np.append(0, np.cumsum(np.bincount(np.searchsorted(has, row[own[word]]), counts, len(has)))).astype(np.int64)
        for n, i in enumerate(has):
            limit = -state[i][0][0] if state[i] else -np.inf
            out[i].append((ids[stops[n] : stops[n + 1]], float(results[i][j][1]), float(-np.expm1(-np.exp(min(results[i][j][1] - limit, 700.0))))))
    return out


def spelt(ids: np.ndarray, points: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with the characters that are no pieces spelt in UTF-8 bytes, and the ids that each became."""
    counts = np.ones(len(ids), np.int64)
    unknown = np.flatnonzero(ids == 0)
    if not len(unknown):
        return ids, counts
    spelling = [chr(int(c)).encode("utf-8", "surrogatepass") for c in points[unknown]]
    counts[unknown] = [len(s) for s in spelling]
    out = np.repeat(ids, counts)
    out[np.repeat(ids == 0, counts)] = np.frombuffer(b"".join(spelling), np.uint8).astype(np.int32) + first_byte
    return out, counts


def spellings(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces in a row, and where each begins (one more place than pieces)."""
    own = [p.replace(chr(SPACE), " ").encode() if p else bytes([(i - vocabulary.first_byte) & 255]) for i, p in enumerate(vocabulary.pieces)]
    return np.frombuffer(b"".join(own), np.uint8), np.append(0, np.cumsum([len(b) for b in own]))


def decoded_texts(segmentations: pa.ListArray, letters: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The texts of segmentations; null for null."""
    counts = segmentations.value_lengths().fill_null(0).to_numpy()
    ids = segmentations.flatten().to_numpy()
    sizes = begins[ids + 1] - begins[ids]
    ends = np.cumsum(sizes)
    data = letters[np.arange(sizes.sum()) + np.repeat(begins[ids] - ends + sizes, sizes)]
    offsets = np.append(0, ends)[np.append(0, np.cumsum(counts))]
    full = np.diff(offsets) > 0
    data = np.delete(data, offsets[:-1][full])  # the space that starts every text
    offsets = offsets - np.append(0, np.cumsum(full))
    texts = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pc.if_else(segmentations.is_valid(), texts.cast(pa.string()), None)


def decoded(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a segmentation."""
    return decoded_texts(pa.array([ids], pa.list_(pa.int32())), *spellings(vocabulary))[0].as_py()


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary, k: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE):
        names = [n for n in part.schema.names if n != "row_key"]
        found = sampled([t or "" for t in part.column("text").to_pylist()], part.column("row_key").to_numpy(), vocabulary.value, k)
        rows = pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in found]))
        flat = [s for samples in found for s in samples]
        offsets = pa.array(np.append(0, np.cumsum([len(s[0]) for s in flat])), pa.int32())
        pieces = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([s[0] for s in flat]) if flat else [], pa.int32()))
        sample = pa.array([j + 1 for samples in found for j in range(len(samples))], pa.int32())
        new = [sample, pieces, pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64())]
        yield pa.RecordBatch.from_arrays([*(part.column(n).take(rows) for n in names), *new], [*names, "sample", "pieces", "log_prob", "inclusion"])


def decode_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    letters, begins = spellings(vocabulary.value)
    for batch in batches:
        names = [n for n in batch.schema.names if n != "decoded"]
        for begin in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(begin, DECODED_ROWS)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), decoded_texts(part.column("pieces"), letters, begins)], [*names, "decoded"])


def schema_of(docs: DataFrame, without: tuple[str, ...]) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name not in without)


def with_samples(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, key: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` up to ``k`` times, each time with another sampled segmentation of its text.

    Adds ``sample`` (from 1, in order of perturbed probability), ``pieces`` (ids), ``log_prob`` and
    ``inclusion``, the probability that the segmentation is drawn given the threshold left by the others. Samples of a
    row differ; a text with fewer segmentations has them all. Null and empty texts are one space,
    the piece that starts every text. Columns with these names are replaced. Rows with equal ``key`` and text have equal samples.
    """
    new = ("sample", "pieces", "log_prob", "inclusion", "row_key")
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in new))
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = schema_of(docs, new) + "sample int, pieces array<int>, log_prob double, inclusion double"
    return docs.withColumn("row_key", F.xxhash64(key)).mapInArrow(partial(encode_batches, vocabulary=model, k=k), schema)


def with_decoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` with the text of each segmentation in ``pieces`` as ``decoded``; null for null."""
    model = rows.sparkSession.sparkContext.broadcast(vocabulary)
    return rows.mapInArrow(partial(decode_batches, vocabulary=model), schema_of(rows, ("decoded",)) + "decoded string")
