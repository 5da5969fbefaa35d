"""Statistics of whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.words import bounded, hash_words, separators, text_buffer, windows

REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbols", "capitals", "exclamations", "digits", "dup_lines", "repeats",
            "distinct_words", "common_word", "punctuation")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(flags, offsets[full], dtype=np.int64)
    return out


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(runs: np.ndarray) -> int:
    """Words inside those 8-word runs that occur more than once."""
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, twice))
    return int(np.minimum(np.diff(at), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of every text, a row each; null counts as empty."""
    data, offsets = text_buffer(column)
    _, _, hashes, bounds = hash_words(data, offsets)
    runs = windows(hashes, REPEAT_WINDOW)
    raw = data.tobytes()
    n = len(column)
    lines, repeats, distinct, common = (np.zeros(n, np.int64) for _ in range(4))
    for k, (lo, hi, a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), bounds[:-1].tolist(),
                                           bounds[1:].tolist())):
        if b == a:
            continue
        lines[k] = _repeated_lines(raw[lo:hi])
        if b - a > REPEAT_WINDOW:
            repeats[k] = _repeated_words(runs[a: b - REPEAT_WINDOW + 1])
        words = np.sort(hashes[a:b])
        starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1], [True])))
        distinct[k], common[k] = len(starts) - 1, np.diff(starts).max()
    words = np.diff(bounds)
    chars = _per_text(~separators(data) & (data & 0xC0 != 0x80), offsets)
    symbols = _per_text(_SYMBOLS[data], offsets)
    per_char = [_per_text(x, offsets) / np.maximum(chars, 1) for x in
                (data - np.uint8(65) < 26, data == 33, data - np.uint8(48) < 10, _MARKS[data])]
    some = np.maximum(words, 1)
    features = [np.log1p(words), np.log1p(chars / some), np.sqrt(symbols / np.maximum(chars, 1)), np.sqrt(per_char[0]),
                np.sqrt(per_char[1]), np.sqrt(per_char[2]), np.sqrt(lines / some), np.sqrt(repeats / some),
                np.log1p(distinct) / np.log1p(some), np.sqrt(common / some), np.sqrt(per_char[3])]
    return np.stack([words, chars, symbols, lines, repeats], 1), np.stack(features, 1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        counts, features = measure(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T), *map(pa.array, features.T)],
                                         ["id", *COUNTS, *FEATURES])


def text_stats(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row (id, counts, features) for every document, in one pass over the texts."""
    schema = ", ".join(["id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in FEATURES)])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(_rows, schema)


def held_out(id_col: str = "id"):
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled(stats: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """The training rows: statistics of documents with a 0/1 label, without the held-out fifth."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).cast("long").alias("id"),
                                                             F.col(label_col).cast("int").alias("label"))
    return stats.where(~held_out()).join(known, "id").select("id", "label", *FEATURES)
