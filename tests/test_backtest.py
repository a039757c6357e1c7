"""The monthly backtest against a separate dense fit for every month."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.plans.backtest import MONTHS, backtest, monthly_backtest
from cabmeter.plans.training import model_rows
from cabmeter.schema import LABEL, MODEL_INPUTS
from cabmeter.sources.tables import taxi_trips


def plain(rows, inputs, label, months):
    """(n_train, n_validate, rmse, mae, baseline) per month from the rows themselves."""
    time = np.array([r["pickup_datetime"] for r in rows])
    x = np.array([[np.nan if r[c] is None else float(r[c]) for c in inputs] for r in rows])
    y = np.array([float(r[label]) for r in rows])
    made = {}
    for first in months:
        start, end = dt.datetime(first.year, first.month, 1), dt.datetime(first.year, first.month + 1, 1)
        train, own = time < start, (time >= start) & (time < end)
        if not train.any() or not own.any():
            continue
        fill = np.array([np.nanmean(c) if (~np.isnan(c)).any() else 0.0 for c in x[train].T])
        filled = np.where(np.isnan(x), fill, x)
        use = filled[train].std(axis=0) > 1e-12
        design = np.column_stack([np.ones(len(x)), (filled - fill)[:, use]])
        gap = y[own] - design[own] @ np.linalg.lstsq(design[train], y[train], rcond=None)[0]
        base = y[own] - y[train].mean()
        made[first] = (train.sum(), own.sum(), np.sqrt((gap**2).mean()), np.abs(gap).mean(), np.sqrt((base**2).mean()))
    return made


def compare(found, expected):
    assert {r.month for r in found} == set(expected)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(expected[row.month], rel=1e-7)


def test_every_month_equals_a_separate_fit(spark, sf001):
    rows = model_rows(taxi_trips(spark, sf001)).where("pickup_datetime is not null").collect()
    found = monthly_backtest(spark, sf001).collect()
    compare(found, plain(rows, MODEL_INPUTS, LABEL, MONTHS))
    assert len(found) == 5 and all(r.rmse < r.baseline_rmse for r in found)


def test_missing_constant_and_empty_inputs(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(400):
        a, b = random.standard_normal(2).tolist()
        time = dt.datetime(2026, 1 + i % 4, 1 + i % 28) if i % 50 else None
        rows.append((time, a if i % 7 else None, b if i % 5 else float("nan"), float(i % 4 == 3), None, 3 * a - b + 5 + i % 3))
    table = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, a double, b double, month_flag double, never double, y double")
    months = tuple(dt.date(2026, m, 1) for m in (2, 4, 5))
    known = [r for r in table.withColumn("b", F.nanvl("b", F.lit(None).cast("double"))).collect() if r.pickup_datetime]
    inputs = ["a", "b", "month_flag", "never"]
    compare(backtest(table, inputs, "y", months).collect(), plain(known, inputs, "y", months))
    later = table.withColumn("y", F.when(F.month("pickup_datetime") == 4, 99.0).otherwise(F.col("y")))
    assert backtest(later, inputs, "y", months[:1]).collect() == backtest(table, inputs, "y", months[:1]).collect()
    assert backtest(table.limit(0), inputs, "y", months).count() == 0
