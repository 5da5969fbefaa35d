"""churnwatch: churn-risk analytics for customer accounts as Spark jobs.

The library validates and profiles labelled account tables, derives risk
features, splits and samples repeatably, fits preprocessing and MLlib
classifiers, tunes decision thresholds, scores upload batches into action
bands, evaluates held-out scores and measures drift with the population
stability index.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["columns"]
