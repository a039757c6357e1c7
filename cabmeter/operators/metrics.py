"""Regression error metrics as aggregate expressions, overall or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rmse(y, p) -> Column:
    d = _col(y).cast("double") - _col(p).cast("double")
    return F.sqrt(F.avg(d * d))


def mae(y, p) -> Column:
    return F.avg(F.abs(_col(y).cast("double") - _col(p).cast("double")))


def r2(y, p) -> Column:
    """1 - SSE/SST; with a constant label 1 for an exact fit and 0 otherwise; null below two rows."""
    yd = _col(y).cast("double")
    d = yd - _col(p).cast("double")
    mse, var = F.avg(d * d), F.var_pop(yd)
    return (
        F.when(F.count(yd) < 2, F.lit(None).cast("double"))
        .when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - mse / var)
    )


def usable(y, p) -> Column:
    """A row whose label and prediction are both known (NaN prediction is unknown)."""
    return _col(y).isNotNull() & _col(p).isNotNull() & ~F.isnan(_col(p))


def regression_report(df: DataFrame, y: str, p: str, groups: list[str]) -> DataFrame:
    """n, skipped, rmse, mae and r2 per group over usable rows, ranked by rmse."""
    ok = usable(y, p)
    yy, pp = F.when(ok, F.col(y)), F.when(ok, F.col(p))
    out = df.groupBy(*groups).agg(
        F.count_if(ok).alias("n"),
        F.count_if(~ok).alias("skipped"),
        rmse(yy, pp).alias("rmse"),
        mae(yy, pp).alias("mae"),
        r2(yy, pp).alias("r2"),
    )
    # One row per group (model run): the ranking window sees a handful of rows.
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), *[F.col(g) for g in groups])
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
