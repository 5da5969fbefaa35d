"""Encoding texts to SentencePiece ids and back, giant texts in parallel chunks.

The model is byte-pair encoding, whose pieces have no scores to add up.  But a
sequence of pieces is the encoder's own exactly if it also is when any part of it
is encoded alone.  So a path through a text weighs 0 if it is the encoder's, and
minus infinity if not, and the best path is found by max-plus algebra:

* a giant text is cut into chunks.  Where a piece could span the cut, the
  boundary has a state for each piece that could cover its last character;
* each chunk gives a matrix of path weights from its left to its right states;
* the matrices of a text, combined in order, tell the true state of every
  boundary, and each chunk is then encoded on its own between its two states.

Most cuts fall where no piece can span them, such as before a space, and have a
single state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch, unused_name
from churnwatch.llm.words import bounded

CHUNK = 16_384
_SEARCH = 256  # characters before a cut in which to look for a boundary that no piece spans


class Codec:
    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = self.model.get_piece_size()
        plain = (k for k in range(count) if not (self.model.is_byte(k) or self.model.is_control(k) or self.model.is_unknown(k)))
        self.pieces = {self.model.id_to_piece(k).replace("▁", " "): k for k in plain}
        self.joined = {p[i: i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.longest = max(map(len, self.pieces))

    def ids(self, text: str, start: bool) -> list[int]:
        """The ids of a part of a text; only its start gets the model's leading space."""
        # No piece holds a line feed, so the leading space and the feed are ids of their own.
        return self.model.encode(text) if start else self.model.encode("\n" + text)[2:]

    def cuts(self, text: str, chunk: int) -> list[int]:
        out = [0]
        while len(text) - out[-1] > 2 * chunk:
            at = out[-1] + chunk
            closed = (c for c in range(at, at - min(_SEARCH, chunk // 2), -1) if text[c - 1: c + 1] not in self.joined)
            out.append(next(closed, at))
        return [*out, len(text)]

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """The pieces (start, end) that may cover the character before ``cut``; an empty one if none can span it."""
        if cut in (0, len(text)) or text[cut - 1: cut + 1] not in self.joined:
            return [(cut, cut)]
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(len(text), a + self.longest) + 1)
                if text[a:b] in self.pieces]

    def between(self, text: str, left: tuple[int, int], right: tuple[int, int], start: bool) -> list[int] | None:
        """The ids after the left piece up to the right one, or None if the encoder has no such path."""
        ids = self.ids(text[left[0]: right[1]], start)
        first, last = text[left[0]: left[1]], text[right[0]: right[1]]
        if first and (not ids or ids[0] != self.pieces[first]) or last and (not ids or ids[-1] != self.pieces[last]):
            return None
        return ids[1:] if first else ids


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    return Codec(SparkFiles.get(name))


def best_states(weights: list[np.ndarray]) -> list[int]:
    """The boundary states on the best path through the chunks' matrices, by max-plus products from both ends."""
    ahead, back = [np.zeros(weights[0].shape[0])], [np.zeros(weights[-1].shape[1])]
    for w in weights:
        ahead.append((ahead[-1][:, None] + w).max(0))
    for w in reversed(weights):
        back.append((w + back[-1][None, :]).max(1))
    return [int((a + b).argmax()) for a, b in zip(ahead, reversed(back))]


def _chunks(name: str, chunk: int) -> Callable:
    """Cut texts; each chunk carries the characters of all its boundary pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in bounded(batches):
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.replace("▁", " ")
                cuts = codec.cuts(text, chunk)
                ends = [codec.states(text, c) for c in cuts]
                rows = []
                for k, (left, right) in enumerate(zip(ends[:-1], ends[1:])):
                    lo, hi = min(a for a, _ in left), max(b for _, b in right)
                    rows.append({"key": key, "chunk": k, "text": text[lo:hi], "left": [[a - lo, b - lo] for a, b in left],
                                 "right": [[a - lo, b - lo] for a, b in right]})
                yield pa.RecordBatch.from_pylist(rows, _CHUNK_ROW)

    return run


_PAIRS = pa.list_(pa.list_(pa.int32()))
_CHUNK_ROW = pa.schema([("key", pa.int64()), ("chunk", pa.int32()), ("text", pa.string()), ("left", _PAIRS), ("right", _PAIRS)])


def _weigh(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in bounded(batches):
            out = []
            for k, text, left, right in zip(*(batch.column(c).to_pylist() for c in ("chunk", "text", "left", "right"))):
                # With one state on each side there is nothing to choose.
                out.append([0.0] if len(left) == len(right) == 1 else
                           [-np.inf if codec.between(text, a, b, k == 0) is None else 0.0 for a in left for b in right])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.float64()))], [*batch.schema.names, "weights"])

    return run


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("chunk")
    best = best_states([np.reshape(w, (n, -1)) for w, n in zip(rows["weights"], rows["states"])])
    return pd.DataFrame({"key": rows["key"], "chunk": rows["chunk"], "from": best[:-1], "to": best[1:]})


def _encode_chunks(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in bounded(batches):
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "left", "right", "chunk")))
            ids = [codec.between(text, left, right, k == 0) for text, left, right, k in rows]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["key", "chunk", "ids"])

    return run


def _encode_texts(name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in bounded(batches, 1 << 20):
            ids = [None if x is None else codec.model.encode(x) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32())), *batch.columns[1:]], ["tokens", *batch.schema.names[1:]])

    return run


def _ship(spark, model_file: str) -> str:
    spark.sparkContext.addFile(model_file)
    return model_file.rpartition("/")[2]


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """The documents with ``tokens``, the model's ids of the text, in place of the text.

    Texts of more than two chunks are encoded in chunks of about ``chunk``
    characters, each distinct one once.  A null text has null tokens, an empty one
    none.  An input column named ``tokens`` is replaced.  A repeated row gives a row each.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sentencepiece")
    name = _ship(spark, model_file)
    rest = [c for c in docs.columns if c not in (text_col, "tokens")]
    text, key = unused_name(docs, "_text"), unused_name(docs, "_key")
    docs = docs.select(F.col(text_col).cast("string").alias(text), *rest)
    giant = F.coalesce(F.length(text) > 2 * chunk, F.lit(False))
    schema = docs.select(F.lit(None).cast("array<int>").alias("tokens"), *rest).schema
    short = docs.where(~giant).mapInArrow(_encode_texts(name), schema)

    giants = docs.where(giant).withColumn(key, F.xxhash64(text))
    rows = giants.select(key, text).dropDuplicates([key]).mapInArrow(
        _chunks(name, chunk), "key long, chunk int, text string, left array<array<int>>, right array<array<int>>")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = scratch.save(rows.repartition(parts, "key", "chunk").mapInArrow(
        _weigh(name), "key long, chunk int, text string, left array<array<int>>, right array<array<int>>, weights array<double>"))
    states = rows.select("key", "chunk", "weights", F.size("left").alias("states")).groupBy("key").applyInPandas(
        _choose, "key long, chunk int, `from` int, `to` int")
    placed = rows.join(states, ["key", "chunk"]).select("key", "chunk", "text", F.get("left", F.col("from")).alias("left"),
                                                        F.get("right", F.col("to")).alias("right"))
    encoded = placed.mapInArrow(_encode_chunks(name), "key long, chunk int, ids array<int>").groupBy("key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda x: x["ids"])).alias("tokens"))
    long = giants.join(encoded.withColumnRenamed("key", key), key).select("tokens", *rest)
    return short.unionAll(long).select(*rest, "tokens")


def decode_tokens(rows: DataFrame, model_file: str, tokens_col: str = "tokens", text_col: str = "text") -> DataFrame:
    """The rows with ``text_col``, the text of their ids, as a last column; null ids have a null text.

    The text is the encoded one, but for the character U+2581, which comes back as a space.
    """
    name = _ship(rows.sparkSession, model_file)
    rest = [c for c in rows.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in bounded(batches, 1 << 20):
            texts = [None if x is None else codec.model.decode(x) for x in batch.column(tokens_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*rest, text_col])

    return rows.select(*rest).mapInArrow(run, rows.select(*rest, F.lit(None).cast("string").alias(text_col)).schema)
