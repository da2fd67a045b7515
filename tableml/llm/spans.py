"""Words and lines of Arrow text columns as numpy arrays.

A batch of texts is one run of UTF-8 bytes with row offsets, so words and
lines are found and hashed for a whole slice of rows at once, without a
Python object for each of them.  Separators are ASCII classes, which never
occur inside a multi-byte character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time: temporary arrays stay near the processor
# caches.  A longer text is a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Characters that make up a word when punctuation separates words too:
# ASCII letters and digits, and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

LONG_SPAN = 2048
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a text column in order, as (first row, bytes, row offsets);
    a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of bytes of the class ``inside``."""
    marked = np.zeros(len(data) + 2, bool)
    marked[1:-1] = inside[data]
    row_edge = np.zeros(len(data) + 1, bool)
    row_edge[offsets] = True
    starts = np.flatnonzero(marked[1:] & (~marked[:-1] | row_edge))
    ends = np.flatnonzero(marked[:-1] & (~marked[1:] | row_edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint of the bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, padded.data, strides=(1,))
    size = ends - starts
    out = mix(size.astype(np.uint64) + np.uint64(seed))
    live, at, left = np.arange(len(starts)), starts, size
    for k in range(LONG_SPAN // 8):
        keep = left > 0
        if not keep.all():
            live, at, left = live[keep], at[keep], left[keep]
        if not len(live):
            return out
        word = eights[at] & _TAIL[np.minimum(left, 8)]
        out[live] = mix(out[live] + np.uint64(k + 1) ^ word)
        at, left = at + 8, left - 8
    for i in live[left > 0]:  # a few very long spans
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8,
                                 salt=str(seed).encode()).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return out


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every ``n`` consecutive hashes, by doubling."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, have, power, width = None, 0, hashes, 1
    while True:
        if n & width:
            if out is None:
                out = power
            else:
                m = min(len(out), len(power) - have)
                out = mix(out[:m] + np.uint64(width)) + power[have:have + m]
            have += width
        if have == n:
            return mix(out[:len(hashes) - n + 1])
        power = mix(power[:-width] + np.uint64(width)) + power[width:]
        width *= 2


def ragged(groups: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """One binary value for each row: its ``values`` (sorted by row) packed."""
    sizes = np.bincount(groups, minlength=rows).astype(np.int64) * values.itemsize
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_binary(), rows,
                                 [None, pa.py_buffer(offsets.tobytes()),
                                  pa.py_buffer(np.ascontiguousarray(values).tobytes())]).cast(pa.binary())
