"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed letter sequences, weighted by TF-IDF and scaled to
length 1.  Each language's sample of labelled texts is clustered into a few
centroids, so that its registers need not share one.  A text gets the language
of the centroid with the largest cosine, and is rejected if it lies much farther
from that centroid than nearly all of the cluster's own texts do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.words import bounded, fold_case, text_buffer

UNDETERMINED = "und"

_SLOT_BITS = 12
_SLOTS = 1 << _SLOT_BITS
_SPREAD = np.uint32(0x9E3779B1)
_TEXTS_AT_ONCE = 512
_OWN_TEXTS = 0.99  # the share of a cluster's own texts that set its reach
_LEAST_COSINE = 0.5  # of the reach; texts below are rejected


def _sequences(column: pa.Array) -> np.ndarray:
    """Per text the logarithmic counts of its sequences of three bytes around a letter, in hashed slots."""
    data, offsets = text_buffer(column)
    n = len(offsets) - 1
    # Everything but letters becomes one separator.  Bytes above 127 belong to letters beyond ASCII.
    data = fold_case(data)
    data = np.where((data - np.uint8(97) < 26) | (data > 127), data, np.uint8(32))
    # A separator on either side of every text keeps texts apart.
    spaced = np.full(len(data) + 2 * n, 32, np.uint8)
    text = np.repeat(np.arange(n), np.diff(offsets))
    at = np.arange(len(data)) + 2 * text + 1
    spaced[at] = data
    at, text = at[data != 32], text[data != 32]
    wide = spaced.astype(np.uint32)
    codes = (wide[at - 1] << np.uint32(16) | wide[at] << np.uint32(8) | wide[at + 1]) * _SPREAD >> np.uint32(32 - _SLOT_BITS)
    counts = np.bincount(text * _SLOTS + codes, minlength=n * _SLOTS)
    return np.log1p(counts.reshape(n, _SLOTS).astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        for lo in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield batch.slice(lo, _TEXTS_AT_ONCE)


def _sampled_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        vectors = [row.tobytes() for row in _sequences(batch.column(1)).astype(np.float16)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["lang", "vector"])


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(-1, _SLOTS).astype(np.float32)


def _texts_with_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each slot; the last number counts the texts."""
    hits = np.zeros(_SLOTS + 1, np.int64)
    for batch in batches:
        if batch.num_rows:
            hits += np.append(np.count_nonzero(_matrix(batch.column(0)), axis=0), batch.num_rows)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_SLOTS + 1)), pa.array(hits)], ["slot", "hits"])


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1, and the cosine that nearly all of each one's own vectors reach.

    Starts from vectors far from each other, so equal input gives equal centroids.
    """
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    nearest = vectors @ centres[0]
    chosen = []
    for _ in range(min(clusters, len(vectors))):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest if len(chosen) > 1 else -1, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        filled = np.unique(own)
        centres = _unit(np.stack([vectors[own == k].mean(axis=0) for k in filled]))
    cosines = vectors @ centres.T
    own = np.argmax(cosines, axis=1)
    filled = np.unique(own)
    return centres[filled], np.array([np.quantile(cosines[own == k, k], 1 - _OWN_TEXTS) for k in filled])


def _centroids(weights, clusters: int) -> Callable:
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        # In a fixed order, since sums of floats depend on it.
        vectors = _unit(_matrix(pa.array(sorted(rows.column("vector").to_pylist()), pa.binary())) * weights.value)
        centres, reach = cluster(vectors[vectors.any(axis=1)], clusters) if vectors.any() else (vectors[:0], np.zeros(0))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(centres), pa.string()), "reach": pa.array(reach, pa.float64()),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary())})

    return run


@dataclass(frozen=True)
class LanguageCentroids:
    """Fitted centroids: 16 KB each, a few per language."""

    weights: np.ndarray  # per slot, the inverse document frequency
    languages: list[str]  # per centroid
    centroids: np.ndarray  # centroid x slot
    reach: np.ndarray  # per centroid, the cosine that nearly all of its own texts reach

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its nearest centroid and the cosine."""
        cosines = _unit(_sequences(column) * self.weights) @ self.centroids.T
        return np.argmax(cosines, axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample: int = 1000,
                  clusters: int = 4) -> LanguageCentroids:
    """Learn from about ``sample`` texts per language, drawn by a hash of the text; languages with fewer give all.

    Null languages and texts are left out.  What reaches Spark's driver grows only
    with the number of languages.
    """
    scratch = Scratch(docs.sparkSession, "languages")
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("n") < F.lit(sample << 30)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")
    # Copies of one text are drawn together, and one of them is enough.
    vectors = scratch.save(chosen.mapInArrow(_sampled_vectors, "lang string, vector binary").distinct())
    hits = np.zeros(_SLOTS + 1)
    counted = vectors.select("vector").mapInArrow(_texts_with_slot, "slot long, hits long").groupBy("slot").agg(F.sum("hits").alias("hits")).toArrow()
    hits[counted["slot"].to_numpy()] = counted["hits"].to_numpy()
    weights = np.log((1 + hits[-1]) / (1 + hits[:-1])).astype(np.float32) + np.float32(0.1)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    found = vectors.groupBy("lang").applyInArrow(_centroids(shared, clusters), "lang string, reach double, centroid binary")
    found = sorted(found.collect(), key=lambda r: (r["lang"], bytes(r["centroid"])))
    centroids = np.frombuffer(b"".join(r["centroid"] for r in found), np.float32).reshape(-1, _SLOTS)
    return LanguageCentroids(weights, [r["lang"] for r in found], centroids, np.array([r["reach"] for r in found]))


def _identified(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.value.languages, UNDETERMINED], object)
        for batch in _slices(batches):
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            place, cosine, far = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            if len(model.value.languages) and lettered.any():
                place, cosine = model.value.nearest(batch.column(1))
                far = cosine < _LEAST_COSINE * model.value.reach[place]
                place[~lettered], cosine[~lettered], far[~lettered] = -1, 0, True
            nearest = names[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(far, UNDETERMINED, nearest), pa.string()), pa.array(nearest, pa.string()), pa.array(cosine)],
                ["id", "lang", "nearest", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageCentroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, nearest, score) of every text, read whole.

    ``nearest`` is the language of the nearest centroid and ``score`` its cosine.
    ``lang`` is the same, or ``und`` where the text is too far from all centroids.
    Null texts and texts without a letter are ``und`` in both, with score 0, and so is
    everything if the model has no languages.  Repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        _identified(shared), f"id {id_type}, lang string, nearest string, score double")
    return found.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no language is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(True))
