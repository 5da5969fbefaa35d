"""A quality score from regularised quadratic discriminant analysis.

Each class of documents is a normal distribution over transformed text
statistics.  Its covariance is shrunk towards the pooled one and towards a
multiple of the identity.  The score is the probability of the good class, from
the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.scratch import Scratch
from churnwatch.llm.text_stats import FEATURES, held_out, labelled, text_stats


@dataclass(frozen=True)
class Discriminant:
    means: np.ndarray  # class x feature
    inverse_factors: np.ndarray  # per class the inverse of the covariance's Cholesky factor
    offsets: np.ndarray  # per class the log prior less half the log determinant

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        far = [((features - m) @ inverse.T) ** 2 for m, inverse in zip(self.means, self.inverse_factors)]
        logs = self.offsets - 0.5 * np.stack([x.sum(1) for x in far], 1)
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def fit(rows: DataFrame, to_pooled: float = 0.2, to_identity: float = 0.02) -> Discriminant:
    """Fit on all rows (label, features); only sums of each class reach the driver.

    Raises ``ValueError`` if a class has no rows.
    """
    products = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = {r["label"]: r for r in rows.groupBy("label").agg(F.count("*").alias("n"), *map(F.sum, FEATURES), *products).collect()}
    if set(sums) != {0, 1}:
        raise ValueError("the labelled documents must hold both classes")
    size = len(FEATURES)
    counts = np.array([sums[k]["n"] for k in (0, 1)], float)
    means = np.array([[sums[k][f"sum({f})"] for f in FEATURES] for k in (0, 1)]) / counts[:, None]
    own = np.zeros((2, size, size))
    for k in (0, 1):
        own[k][np.triu_indices(size)] = [sums[k][f"{a}*{b}"] for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
        own[k] = (own[k] + np.triu(own[k], 1).T) / counts[k] - np.outer(means[k], means[k])
    pooled = np.tensordot(counts / counts.sum(), own, 1)
    scale = np.diag(np.diag(pooled) + 1e-6)
    shrunk = (1 - to_identity) * ((1 - to_pooled) * own + to_pooled * pooled) + to_identity * scale
    factors = np.linalg.cholesky(shrunk)
    logs = np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(factors), logs)


def _scores(model: Discriminant) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.stack([batch.column(c).to_numpy() for c in FEATURES], 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(features))], ["id", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """(id, held_out, score, predicted) of every document.

    Learns from all labelled documents but a held-out fifth; null labels and
    labels other than 0 and 1 are left out.  Null texts score as empty ones.
    Repeated ids give a row each.  A null id counts as held out.  Without labelled
    documents of both classes nothing can be told apart, and every score is 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    stats = scratch.save(text_stats(docs, id_col, text_col).select("id", *FEATURES))
    known = labelled(stats, labels, id_col, label_col)
    if known.where("label in (0, 1)").select("label").distinct().count() == 2:
        scored = stats.mapInArrow(_scores(fit(known)), "id long, score double")
    else:
        scored = stats.select("id", F.lit(0.5).alias("score"))
    return scored.select(F.col("id").alias(id_col), F.coalesce(held_out(), F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
