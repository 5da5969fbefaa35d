"""Preprocessing fitted on training rows: median fill, standardising, modes and indicators.

Fitting runs a few aggregate passes and brings only statistics to the
driver.  The fitted state turns into plain SQL expressions, so applying it is
a projection inside the scan's code-generated stage, and it persists as a
``SQLTransformer`` stage of an MLlib ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.columns import CATEGORICAL_COLUMNS, ID, LABEL, MODEL_NUMERIC
from churnwatch.operators.features import account_features, features_sql, finite_sql
from churnwatch.operators.quantiles import approx_quantiles, exact_quantiles


def fit_medians(features: DataFrame, columns=MODEL_NUMERIC, exact: bool = True) -> dict:
    """Median of each column's finite non-null values; 0 for a column without values."""
    fn = exact_quantiles if exact else approx_quantiles
    stats = fn(features, columns, [0.5])
    return {c: (stats[c]["q"][0] if stats[c]["q"][0] is not None else 0.0) for c in columns}


def medians_table(spark: SparkSession, medians: dict) -> DataFrame:
    return spark.createDataFrame([(c, float(v)) for c, v in medians.items()], "feature string, median double")


def fit_standardize(features: DataFrame, medians: dict, columns=MODEL_NUMERIC) -> dict:
    """Mean and population deviation of each column after median filling; scale 1 for a constant column."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c]))) for c in columns}
    aggs = []
    for c in columns:
        aggs += [F.avg(filled[c]).alias(f"m__{c}"), F.stddev_pop(filled[c]).alias(f"s__{c}")]
    row = features.agg(*aggs).collect()[0]
    out = {}
    for c in columns:
        std = row[f"s__{c}"]
        std = 0.0 if std is None else float(std)
        mean = row[f"m__{c}"]
        out[c] = (float(mean) if mean is not None else float(medians[c]), std, std if std != 0.0 else 1.0)
    return out


def category_counts(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Rows per (feature, value) of the categorical columns, nulls included as a null value."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(stack.alias("kv")).select("kv.feature", "kv.value")
            .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))


def modes_table(df: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Most frequent non-null value per categorical column, ties to the smallest; null and 0 when none."""
    counts = category_counts(df, columns).where(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))
    best = counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _order int")
    return (names.join(best, ["feature"], "left")
            .select("feature", F.col("value").alias("mode"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "_order"))


def one_hot_table(df: DataFrame, modes: dict, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Indicator slots: one per (feature, category) after mode filling, sorted by code point."""
    filled = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(modes.get(c))).alias(c) for c in columns])
    cats = category_counts(filled, columns).where(F.col("value").isNotNull()).select("feature", "value")
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    w = Window.orderBy(order[F.col("feature")], F.col("value"))
    # The category list is the model's width, so it is small by construction.
    return cats.select("feature", F.col("value").alias("category"),
                       (F.row_number().over(w) - 1).cast("int").alias("slot"))


def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_num(v: float) -> str:
    return repr(float(v)) + "D"


@dataclass
class FittedPreprocessor:
    """Fitted statistics of the model's inputs."""

    medians: dict
    scaling: dict  # column -> (mean, std, scale)
    modes: dict
    categories: list  # [(feature, category)] in slot order
    numeric: tuple = MODEL_NUMERIC
    categorical: tuple = CATEGORICAL_COLUMNS
    extra: dict = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.numeric) + len(self.categories)

    def terms(self) -> list[str]:
        return list(self.numeric) + [f"{f}={c}" for f, c in self.categories]

    # Expressions over a DataFrame that already carries the derived features.
    def numeric_exprs(self) -> list[Column]:
        out = []
        for c in self.numeric:
            mean, _, scale = self.scaling[c]
            filled = F.coalesce(F.col(c).cast("double"), F.lit(float(self.medians[c])))
            out.append((filled - F.lit(mean)) / F.lit(scale))
        return out

    def indicator_exprs(self) -> list[Column]:
        out = []
        for f, cat in self.categories:
            v = F.coalesce(F.col(f).cast("string"), F.lit(self.modes.get(f)))
            out.append(F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def features_array(self) -> Column:
        return F.array(*(self.numeric_exprs() + self.indicator_exprs()))

    # The same expressions as SQL text for persisted pipeline stages.
    def _slot_sql(self) -> list[str]:
        parts = []
        for i, c in enumerate(self.numeric):
            mean, _, scale = self.scaling[c]
            value = finite_sql(f"CAST(`{c}` AS DOUBLE)")
            parts.append(f"(coalesce({value}, {_sql_num(self.medians[c])}) - {_sql_num(mean)})"
                         f" / {_sql_num(scale)} AS `_x{i}`")
        for k, (f, cat) in enumerate(self.categories):
            mode = self.modes.get(f)
            fill = _sql_str(mode) if mode is not None else "CAST(NULL AS STRING)"
            parts.append(f"CASE WHEN coalesce(CAST(`{f}` AS STRING), {fill}) = {_sql_str(cat)} "
                         f"THEN 1.0D ELSE 0.0D END AS `_x{len(self.numeric) + k}`")
        return parts

    def slot_columns(self) -> list[str]:
        return [f"_x{i}" for i in range(self.width)]

    def encode_stage(self) -> SQLTransformer:
        return SQLTransformer(statement="SELECT *, " + ", ".join(self._slot_sql()) + " FROM __THIS__")

    def transform(self, df: DataFrame, keep=(ID, LABEL)) -> DataFrame:
        """``keep`` columns present plus ``features``, the model's input vector as an array."""
        feats = account_features(df)
        kept = [c for c in keep if c in df.columns]
        return feats.select(*kept, self.features_array().alias("features"))


def fit_preprocessor(df: DataFrame, exact: bool = True) -> FittedPreprocessor:
    """Fit medians, scaling, modes and indicator slots on labelled rows (features derived first)."""
    feats = account_features(df)
    medians = fit_medians(feats, exact=exact)
    scaling = fit_standardize(feats, medians)
    # Modes and indicator slots from one count per (column, value): the mode
    # is itself an observed value, so filling nulls adds no category.
    counts = category_counts(df).where(F.col("value").isNotNull()).collect()
    modes, values = {}, {c: [] for c in CATEGORICAL_COLUMNS}
    for c in CATEGORICAL_COLUMNS:
        own = [(r["rows"], r["value"]) for r in counts if r["feature"] == c]
        modes[c] = min(own, key=lambda t: (-t[0], t[1].encode("utf-8")))[1] if own else None
        values[c] = sorted((v for _, v in own), key=lambda v: v.encode("utf-8"))
    categories = [(c, v) for c in CATEGORICAL_COLUMNS for v in values[c]]
    return FittedPreprocessor(medians=medians, scaling=scaling, modes=modes, categories=categories)


def features_stage() -> SQLTransformer:
    """Feature derivation as a persisted SQL stage."""
    return SQLTransformer(statement=features_sql())
