"""Monthly backtest: least squares on all earlier trips, scored on each following month.

Every month is read once. Its sums of products add up to those of any training period, so
no month's fit reads the rows of earlier ones again. Missing inputs take the mean of their
training rows; since that mean differs from month to month, the sums keep where inputs
are missing apart, and each fit fills them in afterwards.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions.geo import nan_to_null
from cabmeter.operators import metrics
from cabmeter.plans.training import model_rows
from cabmeter.schema import LABEL, MODEL_INPUTS
from cabmeter.sources.tables import taxi_trips

MONTHS = tuple(dt.date(2026, month, 1) for month in range(2, 7))


def month_products(rows: DataFrame, inputs: list[str], centre: list[float]) -> dict[dt.date, np.ndarray]:
    """For each month of (month, _y, inputs) the sums of products of 1, label, inputs and their gaps.

    A missing input is 0 with a gap of 1. Inputs are taken relative to ``centre``, which
    keeps the sums precise. Their size depends on the numbers of inputs and months alone.
    """
    width, middle = 2 + 2 * len(inputs), np.array(centre)

    def add(batches):
        sums: dict = {}
        for batch in batches:
            month = np.array(batch.column(0).cast(pa.int32()))
            values = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            gaps = np.isnan(values[:, 1:])
            every = np.column_stack([np.ones(len(month)), values[:, 0], np.where(gaps, 0.0, values[:, 1:] - middle), gaps])
            for m in np.unique(month):
                part = every[month == m]
                sums[m] = sums.get(m, 0.0) + part.T @ part
        for m, total in sums.items():
            cell = np.arange(width * width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), m, np.int32)).cast(pa.date32()), pa.array(cell), pa.array(total.ravel())], names=["month", "cell", "part"])

    parts = rows.select("month", "_y", *inputs).mapInArrow(add, "month date, cell int, part double")
    found: dict = {}
    for month, cell, total in parts.groupBy("month", "cell").agg(F.sum("part")).collect():
        found.setdefault(month, np.zeros((width, width))).flat[cell] = total
    return found


def fit_from_products(products: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """(intercept, coefficients, fill values) of the least-squares fit with missing inputs at their mean.

    An input without any value or variance in these rows gets the coefficient 0.
    """
    size = len(products) // 2 - 1
    n, sums, missing = products[0, 0], products[0, 2 : 2 + size], products[0, 2 + size :]
    fill = sums / np.maximum(n - missing, 1)
    # Each filled input is its value plus its gap times the fill value.
    use = np.zeros((len(products), 2 + size))
    use[:2, :2] = np.eye(2)
    use[2 : 2 + size, 2:], use[2 + size :, 2:] = np.eye(size), np.diag(fill)
    filled = use.T @ products @ use
    mean = filled[0] / n
    spread = filled / n - np.outer(mean, mean)
    # Less variance than this beside the squares that it comes from is rounding.
    varies = np.diag(spread)[2:] > 1e-12 * np.diag(filled)[2:] / n
    scale = np.sqrt(np.where(varies, np.diag(spread)[2:], 1.0))
    weights = np.zeros(size)
    if varies.any():
        within = spread[2:, 2:][np.ix_(varies, varies)] / np.outer(scale[varies], scale[varies])
        weights[varies] = np.linalg.lstsq(within, spread[2:, 1][varies] / scale[varies], rcond=1e-12)[0] / scale[varies]
    return float(mean[1] - weights @ mean[2:]), weights, fill


def backtest(rows: DataFrame, inputs: list[str], label: str = LABEL, months: tuple[dt.date, ...] = MONTHS, time_col: str = "pickup_datetime") -> DataFrame:
    """One row per month of ``months`` that has both earlier rows and rows of its own.

    Returns month, n_train, n_validate, rmse and mae of the model on the month's rows, and
    baseline_rmse, the error of always predicting the mean label of the training rows.
    Rows without a label or a time take no part.
    """
    spark, first, last = rows.sparkSession, min(months), max(months)
    before_first = (first - dt.timedelta(days=1)).replace(day=1)
    month = F.greatest(F.trunc(F.to_date(time_col), "month"), F.lit(before_first))
    values = {c: nan_to_null(F.col(c).cast("double")) for c in inputs}
    known = rows.where(F.col(time_col).isNotNull() & F.col(label).isNotNull())
    dated = known.select(month.alias("month"), F.col(label).cast("double").alias("_y"), *(v.alias(c) for c, v in values.items())).where(F.col("month") <= F.lit(last))
    centre = [float(c or 0.0) for c in dated.agg(*(F.round(F.avg(c), 2) for c in inputs)).first()]
    products = month_products(dated, inputs, centre)

    fits = []
    for at in sorted(months):
        earlier = [total for m, total in products.items() if m < at]
        if at in products and earlier:
            total = sum(earlier)
            intercept, weights, fill = fit_from_products(total)
            fits.append((at, int(total[0, 0]), float(total[0, 1] / total[0, 0]), intercept, weights.tolist(), fill.tolist()))
    names = "month date, n_train bigint, _mean double, _intercept double, _weights array<double>, _fill array<double>"
    prediction = F.col("_intercept")
    for i, (c, middle) in enumerate(zip(inputs, centre, strict=True)):
        prediction = prediction + F.col("_weights")[i] * F.coalesce(F.col(c) - F.lit(middle), F.col("_fill")[i])
    # One row per month.
    scored = dated.join(F.broadcast(spark.createDataFrame(fits, names)), "month").withColumn("_p", prediction)
    return scored.groupBy("month", "n_train").agg(
        F.count("*").alias("n_validate"),
        metrics.rmse("_y", "_p").alias("rmse"),
        metrics.mae("_y", "_p").alias("mae"),
        metrics.rmse("_y", "_mean").alias("baseline_rmse"),
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether retraining the linear duration model every month would have worked."""
    return backtest(model_rows(taxi_trips(spark, data_dir)), MODEL_INPUTS)
