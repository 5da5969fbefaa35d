"""Column expressions shared by the operators."""

from churnwatch.functions.exprs import (
    action_of,
    count_at_or_below_sql,
    band_of,
    check_band_thresholds,
    finite_or_null,
    keyed_int,
    keyed_normal,
    keyed_uniform,
    nan_to_null,
    rint6,
    round6,
    safe_div,
    sql_double,
    z,
)
