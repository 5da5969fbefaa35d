"""Column expressions: missing-value rules, safe division, bands, keyed draws.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwatch.columns import ACTIONS, DEFAULT_HIGH, DEFAULT_MEDIUM

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, infinities included, are kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c) -> Column:
    """NaN and +-infinity become null."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None)).otherwise(c)


def z(c) -> Column:
    """The value as a double, or 0 when it is null or NaN."""
    return F.coalesce(nan_to_null(_col(c).cast("double")), F.lit(0.0))


def safe_div(a, b) -> Column:
    """a / b, or 0 when b is 0, an operand is null or NaN, or the quotient is not finite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.coalesce(finite_or_null(q), F.lit(0.0))


def round6(c) -> Column:
    """Round a metric to six decimals, half to even."""
    return F.bround(_col(c), 6)


def rint6(c) -> Column:
    """Round a probability to six decimals the way array rounding does: rint(p * 1e6) / 1e6."""
    return F.rint(_col(c) * F.lit(1e6)) / F.lit(1e6)


def check_band_thresholds(medium: float, high: float) -> None:
    """Band thresholds must satisfy 0 <= medium < high <= 1."""
    if not (0.0 <= medium < high <= 1.0):
        raise ValueError(
            f"risk band thresholds must satisfy 0 <= medium < high <= 1, got medium={medium}, high={high}")


def band_of(p, medium: float = DEFAULT_MEDIUM, high: float = DEFAULT_HIGH) -> Column:
    """high when p >= high, medium when p >= medium, else low (NaN counts as missing, so low)."""
    check_band_thresholds(medium, high)
    p = nan_to_null(_col(p))
    return (F.when(p >= F.lit(high), F.lit("high"))
            .when(p >= F.lit(medium), F.lit("medium"))
            .otherwise(F.lit("low")))


def action_of(band) -> Column:
    """The retention action of a risk band."""
    band = _col(band)
    expr = F.when(band == F.lit("low"), F.lit(ACTIONS["low"]))
    for name in ("medium", "high"):
        expr = expr.when(band == F.lit(name), F.lit(ACTIONS[name]))
    return expr


_TWO_53 = float(2 ** 53)


def keyed_uniform(seed: int, purpose: str, *cols) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed, a purpose tag and the row's values.

    The draw is a hash of the row, so it is the same on any partitioning and
    row order; identical rows get identical draws.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(2 ** 53).cast("bigint")).cast("double") / F.lit(_TWO_53)


def keyed_normal(seed: int, purpose: str, *cols) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = F.lit(1.0) - keyed_uniform(seed, purpose + ":1", *cols)  # in (0, 1]
    u2 = keyed_uniform(seed, purpose + ":2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_int(seed: int, purpose: str, low: int, high: int, *cols) -> Column:
    """A uniform integer in [low, high], inclusive."""
    u = keyed_uniform(seed, purpose, *cols)
    return (F.floor(u * F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def sql_double(v: float) -> str:
    """A double as a Spark SQL literal."""
    v = float(v)
    if math.isnan(v):
        return "double('NaN')"
    if math.isinf(v):
        return "double('inf')" if v > 0 else "double('-inf')"
    return repr(v) + "D"


def count_at_or_below_sql(column: str, bounds, strict: bool = False) -> str:
    """SQL: how many of ``bounds`` are <= the column value (< when ``strict``); null when the value is null."""
    op = "<" if strict else "<="
    terms = " + ".join(f"CASE WHEN {sql_double(b)} {op} `{column}` THEN 1 ELSE 0 END" for b in bounds) or "0"
    return f"CASE WHEN `{column}` IS NULL THEN NULL ELSE {terms} END"
