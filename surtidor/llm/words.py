"""Words of whole texts as 64-bit codes, computed over Arrow buffers with numpy.

A batch of texts is one long byte buffer plus row offsets. Word borders, codes and row
membership come from array operations over that buffer, piece by piece, so the memory
needed depends on the piece size (and on the longest single word), not on text length.
Codes are polynomial sums over random 64-bit byte values, mixed afterwards; two different
words share a code with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 21
#: Bytes of text that a task works on at once.
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 1 << 64)
#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case``, A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count - 1, modulo 2**64."""
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and its row offsets (nulls count as empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks, and the next stage may need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``size`` bytes of text or a single row."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_buffer(batch.column(column))[1]))
        begin = 0
        while begin < batch.num_rows:
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end
    return_memory()


def word_codes(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in buffer order, and where each row's words begin (rows + 1 positions)."""
    parting = np.zeros(256, bool)
    parting[list(separators)] = True
    values, codes, firsts = byte_values(fold_case), [], []
    borders = np.unique(offsets)
    begin = 0
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        reach = PIECE
        while end < len(data):  # cut at the last separator or row border, reaching further for a giant word
            cuts = np.flatnonzero(parting[data[begin:end]])
            row = borders[np.searchsorted(borders, end, side="right") - 1]
            cut = max(begin + int(cuts[-1]) + 1 if len(cuts) else begin, int(row))
            if cut > begin:
                end = cut
                break
            reach *= 2
            end = min(begin + reach, len(data))
        piece = data[begin:end]
        inside = np.zeros(len(piece) + 2, bool)
        inside[1:-1] = ~parting[piece]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        rows = borders[np.searchsorted(borders, begin) : np.searchsorted(borders, end)] - begin
        starts[rows] = inside[rows + 1]
        rows = rows[rows > 0]
        ends[rows - 1] = inside[rows]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        size = max(PIECE, 1 << (len(piece) - 1).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * powers(BASE, size)[: len(piece)], out=sums[1:])
        codes.append(mixed((sums[last] - sums[first]) * powers(INVERSE, size)[first]))
        firsts.append(first + begin)
        begin = end
    if not codes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(codes), np.searchsorted(np.concatenate(firsts), offsets)


def marked(characters: bytes) -> np.ndarray:
    """For each byte whether it is one of ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def spans(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all rows start and end."""
    inside = ~marked(separators)[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    rows = offsets[1:-1]
    rows = rows[(rows > 0) & (rows < len(data))]
    starts[rows] = inside[rows]
    ends[rows - 1] = inside[rows - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def shingle_codes(codes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words within a row, and the row of each.

    A row with fewer words has one run of all its words; a row without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, counts > 0)
    rows = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][rows]
    length = np.minimum(counts, width)[rows]
    total = np.zeros(len(rows), np.uint64)
    for k in range(width):
        here = k < length
        total[here] = mixed(total[here] + codes[at[here] + k] + np.uint64(k + 1))
    return total, rows
