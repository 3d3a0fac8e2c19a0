"""Whole-number arrays as compressed bytes, for columns that travel between tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


#: Slower than the default, and a tenth smaller.
LEVEL = 6


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of whole numbers below 2**32, the bytes of equal weight side by side, which compress best."""
    planes = [np.ascontiguousarray(a.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for a in arrays]
    head = np.array([len(arrays), *map(len, arrays)], "<u8").tobytes()
    return head + pa.Codec("zstd", compression_level=LEVEL).compress(b"".join([b"\0", *planes]), asbytes=True)


def unpacked(data: bytes) -> list[np.ndarray]:
    """The arrays of :func:`packed`, as 64-bit numbers."""
    count = int.from_bytes(data[:8], "little")
    sizes = np.frombuffer(data[8 : 8 + 8 * count], "<u8").tolist()
    planes = np.frombuffer(pa.decompress(data[8 + 8 * count :], 1 + 4 * sum(sizes), "zstd", asbytes=True), np.uint8)[1:]
    ends = np.cumsum([0, *sizes]) * 4
    return [np.ascontiguousarray(planes[a:b].reshape(4, -1).T).view("<u4").ravel().astype(np.int64) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def uses(rows: np.ndarray, things: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each of ``count`` rows uses each thing: distinct things per row, their numbers and the times."""
    found, times = np.unique((rows << 32) | things, return_counts=True)
    return np.bincount(found >> 32, minlength=count), found & 0xFFFFFFFF, times
