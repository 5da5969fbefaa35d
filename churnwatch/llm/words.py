"""Hashing the words of whole Arrow text columns with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those separators are single bytes in UTF-8, so
words are found on the raw column buffer, without a Python string per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 4096
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_ORDER = _powers(64, 0x9FB21C651E98DF25)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its n + 1 offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def bounded(batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes``, so that numpy's copies stay small.

    A slice has one row at least, however long.
    """
    for batch in batches:
        step = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
        for lo in range(0, batch.num_rows, step):
            part = batch.slice(lo, step)
            if part.nbytes > 2 * max_bytes and part.num_rows > 1:
                yield from bounded([part], max_bytes)
            else:
                yield part


def separators(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + np.uint8(32) * (data - np.uint8(65) < 26)


def hash_words(data: np.ndarray, offsets: np.ndarray):
    """Starts, ends and 64-bit hashes of all words, and each text's range of words."""
    inside = ~separators(data)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _STEP
    # The eight bytes from every position on, read as one number.
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    done = 0
    while len(left):
        rest = lengths[left] - done
        part = eights[starts[left] + done] & _FIRST_BYTES[np.minimum(rest, 8)]
        hashes[left] = mix(hashes[left] ^ part)
        left = left[rest > 8]
        done += 8
    for k in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[k]: ends[k]], digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, the text's boundaries aside."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out += hashes[k: n + k] * _ORDER[k]
    return mix(out)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A shorter text has its whole word sequence as its only member; a text
    without words has none.
    """
    runs = windows(hashes, width)
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo >= width:
            members = np.sort(runs[lo: hi - width + 1])
            yield members[np.concatenate(([True], members[1:] != members[:-1]))]
        elif hi > lo:
            whole = (hashes[lo:hi] * _ORDER[: hi - lo]).sum(keepdims=True)
            yield mix(whole ^ _ORDER[hi - lo])
        else:
            yield runs[:0]
