"""Fitted preprocessing: median imputation, robust scaling and feature assembly.

Statistics are fitted on training rows only, all
columns at once, and applied to any table as literal column arithmetic. The exact
fits order the values of a column over many tasks; the ``approx`` variants use
mergeable quantile sketches and need a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.distributions import exact_quantiles

APPROX_ACCURACY = 10000


def _quantiles(train: DataFrame, cols, probs: list[float], approx: bool) -> dict[str, list[float] | None]:
    if not approx:
        return exact_quantiles(train, cols, probs)
    row = train.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, APPROX_ACCURACY).alias(c) for c in cols]).first()
    return {c: [float(q) for q in row[c]] if row[c] and row[c][0] is not None else None for c in cols}


def fit_medians(train: DataFrame, cols, approx: bool = False) -> dict[str, float | None]:
    """Median of each column's training values that are not null or NaN (None when there are none)."""
    return {c: q and q[0] for c, q in _quantiles(train, cols, [0.5], approx).items()}


def impute(df: DataFrame, fills: dict[str, float | None], default: float = 0.0) -> DataFrame:
    """Fill NULLs with the fitted value (``default`` for a column without one); cast to double."""
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(default if fills[c] is None else fills[c])).alias(c)
        if c in fills else F.col(c) for c in df.columns])


def fit_robust(train: DataFrame, cols, approx: bool = False) -> dict[str, tuple[float, float] | None]:
    """Per column: (median, interquartile range, 1 when that is 0), or None without values."""
    return {c: q and (q[1], (q[2] - q[0]) or 1.0) for c, q in _quantiles(train, cols, [0.25, 0.5, 0.75], approx).items()}


def robust_scale(df: DataFrame, stats: dict[str, tuple[float, float] | None]) -> DataFrame:
    cols = []
    for c in df.columns:
        if c in stats:
            st = stats[c]
            x = F.col(c).cast("double")
            cols.append((x if st is None else (x - F.lit(st[0])) / F.lit(st[1])).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def assemble_array(cols, name: str = "features"):
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(name)
