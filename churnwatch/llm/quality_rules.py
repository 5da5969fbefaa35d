"""Quality rules for texts: fixed limits, then gradient-boosted trees.

The trees are trained by histograms of binned statistics.  On chosen statistics
they are monotone: more repetition or symbols never raise a score.  All trees are
complete and of one depth, so a forest is three numpy arrays and a text's path is
found by index arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.text_stats import COUNTS, FEATURES, labelled, text_stats

DIRECTIONS = {"symbols": -1, "exclamations": -1, "dup_lines": -1, "repeats": -1, "common_word": -1}
_DEPTH, _BINS = 3, 64


@dataclass(frozen=True)
class Forest:
    features: np.ndarray  # tree x inner node
    limits: np.ndarray  # tree x inner node; larger values go right
    leaves: np.ndarray  # tree x leaf
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        margin = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))


def train(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, trees: int = 60, rate: float = 0.2,
          least_rows: int = 10, ridge: float = 1.0) -> Forest:
    """Boost trees on the log loss; ``directions`` has 1, -1 or 0 for each feature."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, _BINS + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** _DEPTH - 1
    features, limits, leaves = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    margin = np.full(len(rows), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = labels - p, p * (1 - p)
        node, between = np.zeros(len(rows), int), {0: (-np.inf, np.inf)}
        for k in range(2 * inner + 1):
            at, (low, high) = np.flatnonzero(node == k), between[k]
            value = np.clip(slope[at].sum() / (bend[at].sum() + ridge), low, high)
            if k >= inner:
                leaves[t, k - inner] = rate * value
                margin[at] += rate * value
                continue
            best, middle, way = 1e-6, value, 0
            for f, cut in enumerate(cuts):
                slopes, bends, counts = (np.bincount(binned[at, f], w, len(cut) + 1).cumsum()
                                         for w in (slope[at], bend[at], np.ones(len(at))))
                left, right = (np.clip(g / (h + ridge), low, high) for g, h in
                               ((slopes[:-1], bends[:-1]), (slopes[-1] - slopes[:-1], bends[-1] - bends[:-1])))
                gain = (slopes[:-1] * left - (bends[:-1] + ridge) * left ** 2 / 2 - slopes[-1] * value
                        + (slopes[-1] - slopes[:-1]) * right - (bends[-1] - bends[:-1] + ridge) * right ** 2 / 2
                        + (bends[-1] + ridge) * value ** 2 / 2)
                allowed = (np.minimum(counts[:-1], counts[-1] - counts[:-1]) >= least_rows) & (
                    directions[f] * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                if len(gain) and gain.max() > best:
                    i = int(gain.argmax())
                    best, middle, way = gain[i], (left[i] + right[i]) / 2, directions[f]
                    features[t, k], limits[t, k] = f, cut[i]
            # Below a split on a monotone statistic, no leaf may cross the middle.
            smaller, larger = (low, middle), (middle, high)
            between[2 * k + 1] = (low, high) if way == 0 else smaller if way > 0 else larger
            between[2 * k + 2] = (low, high) if way == 0 else larger if way > 0 else smaller
            node[at] = 2 * k + 1 + (rows[at, features[t, k]] > limits[t, k])
    return Forest(features, limits, leaves, base)


def _verdicts(forest: Forest | None, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            scores = forest.score(np.stack([batch.column(c).to_numpy() for c in FEATURES], 1)) if forest else np.ones(batch.num_rows)
            failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, counts.values()), pa.array(failed), pa.array(scores),
                 pa.array(~failed & (scores >= threshold))], ["id", *COUNTS, "base_failed", "score", "kept"])

    return run


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", threshold: float = 0.3, training_rows: int = 50_000) -> DataFrame:
    """(id, counts, base_failed, score, kept) of every document.

    The fixed limits fail texts of fewer than 20 words, and texts with more than
    30% of their words in repeated runs of eight words.  Of the rest, the trees
    keep those that score ``threshold`` or more.

    The trees learn from at most ``training_rows`` labelled documents, taken by a
    hash of the id, without the held-out fifth.  Null texts count as empty.
    Repeated ids give a row each.  Without labelled documents only the fixed limits hold, and every score is 1.
    """
    scratch = Scratch(docs.sparkSession, "quality_rules")
    stats = scratch.save(text_stats(docs, id_col, text_col))
    sample = (labelled(stats, labels, id_col, label_col).orderBy(F.xxhash64("id"), *FEATURES, "label")
              .limit(training_rows).toArrow())
    rows = np.stack([sample[c].to_numpy() for c in FEATURES], 1)
    directions = np.array([DIRECTIONS.get(f, 0) for f in FEATURES])
    forest = train(rows, sample["label"].to_numpy(), directions) if len(rows) else None
    schema = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"
    return stats.mapInArrow(_verdicts(forest, threshold), schema).withColumnRenamed("id", id_col)
