"""ARIMA(p, d, q) forecasts per series, fitted for many series at a time.

Series of equal length are the rows of one matrix, so numpy goes through their
days once for all of them.  The model is fitted on the standardised training
values ((y - mean) / population std, std 0 taken as 1) by the two-step
Hannan-Rissanen regression: a long autoregression estimates the shocks,
then least squares on lagged values and lagged shocks gives the AR and MA
coefficients.  This is a conditional least-squares fit, not exact maximum
likelihood, so coefficients differ slightly from likelihood-based tools;
forecasts are compared by their errors.  Coefficients are shrunk towards
zero until the AR part is stationary and the MA part invertible.  The 95%
interval uses the psi weights of the integrated model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date

Z95 = 1.959963984540054
# Series that numpy works on together: enough to spread the cost of a call, few enough for the processor's cache.
SERIES_AT_ONCE = 512
# Condition number up to which normal equations keep enough digits.
WELL_CONDITIONED = 1e8


def _largest_root(c: np.ndarray) -> np.ndarray:
    """Per row, the greatest modulus of the roots of z^k - c_1 z^(k-1) - ... - c_k."""
    k = c.shape[1]
    if k == 1:
        return np.abs(c[:, 0])
    if k == 2:
        inside = c[:, 0] ** 2 + 4 * c[:, 1]
        return np.where(inside < 0, np.sqrt(np.abs(c[:, 1])), (np.abs(c[:, 0]) + np.sqrt(np.abs(inside))) / 2)
    companion = np.zeros((len(c), k, k))
    companion[:, 0] = c
    companion[:, 1:, :-1] = np.eye(k - 1)
    return np.abs(np.linalg.eigvals(companion)).max(axis=1)


def _stable(coef: np.ndarray) -> np.ndarray:
    """Shrink the coefficients in each row until all roots of 1 - sum c_i B^i lie outside the unit circle."""
    c = coef.astype(float)
    left = np.arange(len(c)) if c.shape[1] else np.empty(0, int)
    for _ in range(200):
        if not len(left):
            break
        left = left[_largest_root(c[left]) >= 0.999]
        c[left] *= 0.95
    return c


def _lags(x: np.ndarray, k: int, start: int) -> list[np.ndarray]:
    """The ``k`` values before each one from ``start`` on, latest first, as one matrix per lag."""
    return [x[:, start - i:x.shape[1] - i] for i in range(1, k + 1)]


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("rt,rt->r", a, b)


def _products(columns: list[np.ndarray]) -> np.ndarray:
    """Per row, the sums of products of every two columns."""
    out = np.empty((len(columns[0]), len(columns), len(columns)))
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            out[:, i, j] = out[:, j, i] = _dot(a, columns[j])
    return out


def _lag_products(x: np.ndarray, m: int) -> np.ndarray:
    """:func:`_products` of a constant, the ``m`` lags of ``x`` and ``x`` itself, from its day ``m`` on.

    The products of two lags are those of the lags before them, but for the first and the last day.
    """
    rows, n = x.shape
    lag = np.empty((rows, m + 1, m + 1))
    sums = np.empty((rows, m + 1))
    sums[:, 0] = x[:, m:].sum(axis=1)
    for j in range(m + 1):
        lag[:, 0, j] = lag[:, j, 0] = _dot(x[:, m:], x[:, m - j:n - j])
    for i in range(m):
        first, last = x[:, m - 1 - i], x[:, n - 1 - i]
        sums[:, i + 1] = sums[:, i] + first - last
        lag[:, i + 1, i + 1:] = lag[:, i, i:m] + first[:, None] * x[:, :m - i][:, ::-1] - last[:, None] * x[:, n - m:n - i][:, ::-1]
        lag[:, i + 1:, i + 1] = lag[:, i + 1, i + 1:]
    order = [*range(1, m + 1), 0]
    out = np.empty((rows, m + 2, m + 2))
    out[:, 0, 0] = n - m
    out[:, 0, 1:] = out[:, 1:, 0] = sums[:, order]
    out[:, 1:, 1:] = lag[:, order][:, :, order]
    return out


def _regress(columns: list[np.ndarray], y: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Coefficients of the least squares of each row's ``y`` on its columns.

    ``products`` are those of the columns and ``y``.  Where many coefficients do, the
    smallest are taken.  The normal equations are solved for all rows at once.  Rows whose
    columns (nearly) depend on each other would lose digits that way and are solved one by one.
    """
    gram, target = products[:, :-1, :-1], products[:, :-1, -1:]
    size = np.sqrt(np.einsum("rij,rij->r", gram, gram))[:, None, None]
    # A trace on the diagonal keeps every matrix invertible; the second step takes its effect out again.
    inverse = np.linalg.inv(gram + np.maximum(size, 1.0) * 1e-15 * np.eye(len(columns)))
    coef = inverse @ target
    coef += inverse @ (target - gram @ coef)
    clear = size[:, 0, 0] * np.sqrt(np.einsum("rij,rij->r", inverse, inverse)) < WELL_CONDITIONED
    for i in np.flatnonzero(~clear):
        coef[i, :, 0] = np.linalg.lstsq(np.column_stack([x[i] for x in columns]), y[i], rcond=None)[0]
    return coef[:, :, 0]


def fit_all(w: np.ndarray, p: int, q: int, constant: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(const, phi, theta, residuals) of an ARMA(p, q) on each row of ``w``."""
    rows, n = w.shape
    phi, theta, const = np.zeros((rows, p)), np.zeros((rows, q)), np.zeros(rows)
    e = np.zeros((rows, n))
    m = int(min(max(p + q, 10), max(n // 4, 1))) if q > 0 else 0
    if q > 0 and n > 2 * m + 1:
        columns = [np.ones((rows, n - m)), *_lags(w, m, m)]
        coef = _regress(columns, w[:, m:], _lag_products(w, m))
        before = sliding_window_view(w[:, :-1], m, axis=1)
        e[:, m:] = w[:, m:] - coef[:, :1] - np.einsum("rtk,rk->rt", before, coef[:, :0:-1])
    start = max(p, q, m)
    if n - start > p + q + 1 and p + q + constant:
        columns = [*[np.ones((rows, n - start))] * constant, *_lags(w, p, start), *_lags(e, q, start)]
        coef = _regress(columns, w[:, start:], _products([*columns, w[:, start:]]))
        if constant:
            const, coef = coef[:, 0], coef[:, 1:]
        phi, theta = coef[:, :p], coef[:, p:]
    phi = _stable(phi)
    theta = -_stable(-theta)
    # Days before the first count 0; one line holds a day of all series.
    known = np.ascontiguousarray(w.T)
    resid = np.zeros((q + n, rows))
    resid[q:] = known - const
    for i in range(p):
        resid[q + 1 + i:] -= phi[:, i] * known[:n - 1 - i]
    back = np.ascontiguousarray(theta.T)
    for t in range(q, q + n if q else 0):
        for j in range(q):
            resid[t] -= back[j] * resid[t - 1 - j]
    return const, phi, theta, resid[q:].T


def fit(w: np.ndarray, p: int, q: int, constant: bool) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`fit_all` for one series."""
    const, phi, theta, resid = fit_all(np.asarray(w, dtype=float)[None], p, q, constant)
    return float(const[0]), phi[0], theta[0], resid[0]


def forecast_all(y: np.ndarray, steps: int, p: int, d: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """(point forecast, half-width of the 95% interval) for ``steps`` days after each row of ``y``."""
    y = np.asarray(y, dtype=float)
    point, half = np.zeros((len(y), steps)), np.zeros((len(y), steps))
    if not y.size:
        return point, half
    point += y[:, -1:]  # stays where nothing ever changes
    moving = np.flatnonzero((y != y[:, :1]).any(axis=1)) if d else np.arange(len(y))
    if y.shape[1] > d:
        # A forecast grows with its series: one unit on a day stands for all series that only sold on that day.
        single = np.count_nonzero(y[moving], axis=1) == 1
        once, moving = moving[single], moving[~single]
        day = (y[once] != 0).argmax(axis=1)
        days, which = np.unique(day, return_inverse=True)
        if len(once):
            units = y[once, day][:, None]
            one, width = _forecast(np.eye(y.shape[1])[days], steps, p, d, q)
            point[once], half[once] = units * one[which], np.abs(units) * width[which]
        for first in range(0, len(moving), SERIES_AT_ONCE):
            rows = moving[first:first + SERIES_AT_ONCE]
            point[rows], half[rows] = _forecast(y[rows], steps, p, d, q)
    return point, half


def _forecast(y: np.ndarray, steps: int, p: int, d: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    mean, std = y.mean(axis=1, keepdims=True), y.std(axis=1, keepdims=True)
    std[std == 0] = 1.0
    z = (y - mean) / std
    w = np.diff(z, n=d)
    const, phi, theta, resid = fit_all(w, p, q, constant=(d == 0))
    past_w = np.zeros((p + steps, len(y)))
    past_e = np.zeros((q + steps, len(y)))
    for past, values, k in ((past_w, w, p), (past_e, resid, q)):
        seen = min(k, values.shape[1])
        past[k - seen:k] = values[:, values.shape[1] - seen:].T
    for t in range(steps):
        past_w[p + t] = const
        for i in range(p):
            past_w[p + t] += phi[:, i] * past_w[p + t - 1 - i]
        for j in range(q):
            past_w[p + t] += theta[:, j] * past_e[q + t - 1 - j]
    fz = past_w[p:].T
    for k in range(d, 0, -1):
        fz = np.diff(z, n=k - 1)[:, -1:] + np.cumsum(fz, axis=1)
    ar_poly = np.column_stack([np.ones(len(y)), -phi])
    for _ in range(d):
        ar_poly = np.pad(ar_poly, ((0, 0), (0, 1))) - np.pad(ar_poly, ((0, 0), (1, 0)))
    psi = np.zeros((steps, len(y)))
    psi[0] = 1.0
    for j in range(1, steps):
        if j <= q:
            psi[j] = theta[:, j - 1]
        for i in range(1, min(j, ar_poly.shape[1] - 1) + 1):
            psi[j] -= ar_poly[:, i] * psi[j - i]
    sigma2 = np.mean(resid ** 2, axis=1, keepdims=True)
    return mean + std * fz, Z95 * np.sqrt(sigma2 * np.cumsum(psi ** 2, axis=0).T) * std


def forecast(y: np.ndarray, steps: int, p: int, d: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`forecast_all` for one series."""
    point, half = forecast_all(np.asarray(y, dtype=float)[None], steps, p, d, q)
    return point[0], half[0]


def arima_per_series(dense: DataFrame, keys: list[str], train_end, horizon: int, p: int, d: int, q: int,
                     echo_known: bool = True) -> DataFrame:
    """Known rows (dates up to ``train_end``) echo the series; ``horizon``
    forecast rows follow, dated day by day after ``train_end``.

    The days of a series are gathered into one short array, and the arrays go to numpy in Arrow batches.
    """
    last = F.lit(as_date(train_end))
    day = F.struct(F.col("date").cast("date").alias("date"), F.col("y").cast("double").alias("y"))
    known = dense.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(F.col("date") <= last, day))).alias("_days"))
    values = F.transform("_days", lambda x: x["y"])
    fitted = known.withColumn("_ahead", _ahead(horizon, p, d, q)(values))
    none = F.lit(None).cast("double")

    def row(date: Column, kind: str, value: Column, lower: Column, upper: Column) -> Column:
        return F.struct(date.alias("date"), F.lit(kind).alias("kind"), value.alias("value"), lower.alias("lower"), upper.alias("upper"))

    rows = F.transform("_ahead", lambda x, i: row(F.date_add(last, i + 1), "forecast", x["value"], x["value"] - x["half"], x["value"] + x["half"]))
    if echo_known:
        rows = F.concat(F.transform("_days", lambda x: row(x["date"], "known", x["y"], none, none)), rows)
    return fitted.select(*keys, F.inline(rows))


def _ahead(horizon: int, p: int, d: int, q: int):
    """The forecast days after an array of daily values, with half their 95% interval; 0 after an empty one."""
    @F.arrow_udf("array<struct<value: double, half: double>>")
    def ahead(days: pa.Array) -> pa.Array:
        sizes, flat = days.value_lengths().to_numpy(), days.flatten().to_numpy(zero_copy_only=False)
        first = np.cumsum(sizes) - sizes
        point, half = np.zeros((len(sizes), horizon)), np.zeros((len(sizes), horizon))
        for n in np.unique(sizes):
            rows = np.flatnonzero(sizes == n)
            point[rows], half[rows] = forecast_all(flat[first[rows, None] + np.arange(n)], horizon, p, d, q)
        pairs = pa.StructArray.from_arrays([pa.array(point.ravel()), pa.array(half.ravel())], ["value", "half"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * horizon, pa.int32()), pairs)

    return ahead


def per_series(df: DataFrame, keys: list[str], fn, schema: str, order: str = "date") -> DataFrame:
    """Apply ``fn`` (one series as a pandas frame -> result frame) to every
    series of ``df``, many series per Arrow batch.

    Rows are hash-partitioned by the series keys and sorted within each
    partition, then streamed through ``mapInPandas``: a series that runs past
    the end of a batch is carried into the next one, so a task holds at most
    one batch plus one series, however many series it processes.  This avoids
    the fixed cost of one grouped call per short series.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartition(n_parts, *keys).sortWithinPartitions(*keys, order)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf.iloc[-1]
            is_last = np.ones(len(pdf), dtype=bool)
            for k in keys:
                is_last &= (pdf[k] == last[k]).to_numpy()
            done, carry = pdf[~is_last], pdf[is_last]
            if len(done):
                yield pd.concat([fn(g) for _, g in done.groupby(keys, sort=False)], ignore_index=True)
        if carry is not None and len(carry):
            yield fn(carry)

    return ordered.mapInPandas(run, schema)
