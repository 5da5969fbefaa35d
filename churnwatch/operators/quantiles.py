"""Exact and approximate quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and ``percentile_approx`` sends a summary from every task to
one reducer.  Here each column is summarised by a KLL sketch, merged in two
levels, and the exact values are found between cut points taken from it:

1. the sketch gives values near every wanted rank;
2. one pass counts the rows between those values, which tells exactly where each
   wanted order statistic lies, often on a cut point itself;
3. the few rows left between two cut points are ranked.  Should many be left,
   they are cut again in the same way first.

The sketch only chooses the cut points.  A poor choice costs another pass, never
the result.  The quantile is the linear interpolation a + (b - a) * t of the two
order statistics around position p * (n - 1), so repeated values give exact edges
without float noise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions import count_at_or_below_sql, finite_or_null

# Ranks given by a sketch are off by at most n / accuracy.
DEFAULT_ACCURACY = 1000
# Sketches of all tasks are merged into so many first, and these into one.
_LANES = 256
# Rows between two cut points that one task ranks.
_FEW = 1_000_000


def _finite(df: DataFrame, columns) -> DataFrame:
    return df.select(*[finite_or_null(F.col(f"`{c}`").cast("double")).alias(c) for c in columns])


def _positions(p: float, n: int) -> tuple[int, int, float]:
    """0-based lower and upper order statistics around p * (n - 1) and the weight t."""
    h = (n - 1) * p
    lo = int(math.floor(h))
    hi = min(lo + 1, n - 1) if h > lo else lo
    return lo, hi, h - lo


def _sketch_size(accuracy: int) -> int:
    """The KLL parameter k for a rank error of about two thirds of 1 / accuracy."""
    return min(65_535, max(200, 8 * accuracy))


def _summaries(data: DataFrame, ranks: dict[str, list[float]], accuracy: int) -> dict[str, dict]:
    """Per column its count ``n``, ``min``, ``max`` and the approximate values ``q`` at the given ranks."""
    k = F.lit(_sketch_size(accuracy))
    columns = [c for c in data.columns if c in ranks]
    first, second, out = [], [], []
    for i, c in enumerate(columns):
        first += [F.count(f"`{c}`").alias(f"n{i}"), F.min(f"`{c}`").alias(f"l{i}"), F.max(f"`{c}`").alias(f"h{i}"),
                  F.kll_sketch_agg_double(f"`{c}`", k).alias(f"s{i}")]
        second += [F.sum(f"n{i}").alias(f"n{i}"), F.min(f"l{i}").alias(f"l{i}"), F.max(f"h{i}").alias(f"h{i}"),
                   F.kll_merge_agg_double(f"s{i}", k).alias(f"s{i}")]
        wanted = F.array(*[F.lit(min(1.0, max(0.0, float(r)))) for r in ranks[c]])
        out += [f"n{i}", f"l{i}", f"h{i}",
                F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"s{i}", wanted)).alias(f"q{i}")]
    lanes = data.withColumn("_lane", F.pmod(F.spark_partition_id(), F.lit(_LANES))).groupBy("_lane").agg(*first)
    row = lanes.agg(*second).select(*out).first()
    return {c: {"n": row[f"n{i}"] or 0, "min": row[f"l{i}"], "max": row[f"h{i}"], "q": row[f"q{i}"]}
            for i, c in enumerate(columns)}


def _cut_points(values, low: float, high: float) -> list[float]:
    """Ascending bounds that set every given value apart from its neighbours, the extremes included."""
    points = {float(v) + 0.0 for v in (*values, low, high)}
    return sorted(points | {math.nextafter(v, math.inf) for v in points})


def _order_statistics(data: DataFrame, wanted: dict[str, set[int]], stats: dict[str, dict],
                      accuracy: int) -> dict[tuple[str, int], float]:
    """The values at the wanted 0-based positions of each column's sorted values."""
    bounds = {c: _cut_points(stats[c]["q"], stats[c]["min"], stats[c]["max"]) for c in wanted}
    slots = ", ".join(f"named_struct('column', {i}, 'slot', {count_at_or_below_sql(c, bounds[c])})"
                      for i, c in enumerate(wanted))
    # One row per column and cut point.
    counted = (data.select(F.expr(f"inline(array({slots}))")).where("slot is not null")
               .groupBy("column", "slot").count().collect())
    rows = {(r["column"], r["slot"]): r["count"] for r in counted}

    found: dict[tuple[str, int], float] = {}
    spans: dict[tuple[str, float, float], dict] = {}
    for i, c in enumerate(wanted):
        before = 0
        for slot in range(1, len(bounds[c]) + 1):
            size = rows.get((i, slot), 0)
            inside = [pos for pos in wanted[c] if before <= pos < before + size]
            low = bounds[c][slot - 1]
            if inside and math.nextafter(low, math.inf) == bounds[c][min(slot, len(bounds[c]) - 1)]:
                found.update({(c, pos): low for pos in inside})
            elif inside:
                spans[c, low, bounds[c][slot]] = {"before": before, "size": size, "positions": inside}
            before += size
    few = {k: s for k, s in spans.items() if s["size"] <= _FEW}
    many = {k: s for k, s in spans.items() if s["size"] > _FEW}
    if few:
        found.update(_ranked(data, few))
    if many:
        found.update(_cut_again(data, many, accuracy))
    return found


def _ranked(data: DataFrame, spans: dict) -> dict[tuple[str, int], float]:
    """Wanted values inside short spans of a column, by ranking the rows of each span."""
    keys = list(spans)
    by_column: dict[str, list[int]] = {}
    for i, (c, _, _) in enumerate(keys):
        by_column.setdefault(c, []).append(i)
    cells = []
    for c, members in by_column.items():
        span = F.coalesce(*[F.when((F.col(f"`{c}`") >= keys[i][1]) & (F.col(f"`{c}`") < keys[i][2]), i) for i in members])
        cells.append(F.struct(span.alias("span"), F.col(f"`{c}`").alias("value")))
    values = (data.select(F.inline(F.array(*cells))).where("span is not null")
              .groupBy("span", "value").agg(F.count("*").alias("rows")))
    end = F.sum("rows").over(Window.partitionBy("span").orderBy("value"))
    places = F.array(*[F.array(*[F.lit(pos - s["before"]) for pos in s["positions"]]) for s in spans.values()])
    hits = (values.withColumn("end", end).withColumn("place", F.explode(F.get(places, F.col("span"))))
            .where("place < end and place >= end - rows").select("span", "place", "value").collect())
    return {(keys[r["span"]][0], r["place"] + spans[keys[r["span"]]]["before"]): r["value"] for r in hits}


def _cut_again(data: DataFrame, spans: dict, accuracy: int) -> dict[tuple[str, int], float]:
    """Wanted values inside long spans, each taken as a column of its own."""
    names = {f"span{i}": k for i, k in enumerate(spans)}
    parts = data.select(*[F.when((F.col(f"`{c}`") >= low) & (F.col(f"`{c}`") < high), F.col(f"`{c}`")).alias(name)
                          for name, (c, low, high) in names.items()])
    wanted, ranks = {}, {}
    for name, key in names.items():
        span = spans[key]
        wanted[name] = {pos - span["before"] for pos in span["positions"]}
        ranks[name] = _near([pos / span["size"] for pos in wanted[name]], accuracy)
    found = _order_statistics(parts, wanted, _summaries(parts, ranks, accuracy), accuracy)
    return {(names[name][0], pos + spans[names[name]]["before"]): value for (name, pos), value in found.items()}


def _near(ranks, accuracy: int) -> list[float]:
    """Each rank with the two around it that surely enclose it."""
    return [r + d / accuracy for r in ranks for d in (-1, 0, 1)]


def exact_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Linear-interpolation quantiles of each column over its finite non-null values.

    Returns ``{column: {"n": n, "min": m, "max": M, "q": [q_p for p in probs]}}``
    with ``q`` None when the column has no value.  ``accuracy`` sets the size of
    the sketches, not the result.
    """
    columns = list(dict.fromkeys(columns))
    probs = [float(p) for p in probs]
    data = _finite(df, columns)
    stats = _summaries(data, {c: _near(probs, accuracy) for c in columns}, accuracy)
    wanted = {c: {pos for p in probs for pos in _positions(p, stats[c]["n"])[:2]} for c in columns if stats[c]["n"]}
    values = _order_statistics(data, wanted, stats, accuracy) if wanted else {}
    out = {}
    for c in columns:
        q = [None] * len(probs)
        for j, p in enumerate(probs if c in wanted else []):
            lo, hi, t = _positions(p, stats[c]["n"])
            a, b = values[c, lo], values[c, hi]
            q[j] = a if a == b or t == 0.0 else a + (b - a) * t
        out[c] = {**stats[c], "q": q}
    return out


def approx_quantiles(df: DataFrame, columns, probs, accuracy: int = DEFAULT_ACCURACY) -> dict:
    """Approximate quantiles in bounded memory: data values within n / accuracy ranks of p * n."""
    columns = list(dict.fromkeys(columns))
    stats = _summaries(_finite(df, columns), {c: list(probs) for c in columns}, accuracy)
    return {c: {**s, "q": list(s["q"]) if s["n"] else [None] * len(probs)} for c, s in stats.items()}
