"""Forecast evaluation: one train/test split per series, and a rolling
comparison of the rule-based and ARIMA forecasts over seven-month windows.

The sale days of a series are gathered once and every window is cut out of
them; all scoring is grouped Spark aggregation.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.dates import as_date, day_range
from stockpulse.operators import arima, forecast, series
from stockpulse.operators.joins import sized_broadcast
from stockpulse.operators.ranking import global_top_k
from stockpulse.session import shared_dir

ACCEPT_RMSE = 3.0  # models with a test rmse above this are not kept
DEFAULT_ORDER = (2, 1, 1)


def evaluate_split(rows: DataFrame, start, window: int, horizon: int, order=DEFAULT_ORDER,
                   accept_rmse: float = ACCEPT_RMSE, frequency: str = "daily") -> DataFrame:
    """Per series: fit on the W training days, forecast H days, score the
    forecast against the test days; ``accepted`` when rmse <= accept_rmse.
    With a weekly or monthly ``frequency`` the target on a sale day is that
    period's total (see :func:`series.period_target`)."""
    split = series.train_test(rows, start, window, horizon, frequency, gathered=True)
    pairs = split.select(*series.SERIES, F.inline(_test_days(as_date(start), window, horizon, order)("train", "test")))
    scores = forecast.score(pairs, series.SERIES, "date")
    return scores.withColumn("accepted", F.col("rmse") <= F.lit(accept_rmse))


def _test_days(start: dt.date, window: int, horizon: int, order: tuple[int, int, int]):
    """Every test day of a series with its forecast ``p`` and its units ``y``, from the days with sales of :func:`series.train_test`."""
    dates = np.datetime64(start, "D") + np.arange(window, window + horizon)

    def dense(sales: pa.Array, first: int, days: int) -> np.ndarray:
        flat, y = sales.flatten(), np.zeros((len(sales), days))
        y[np.repeat(np.arange(len(sales)), sales.value_lengths().to_numpy()), flat.field("day").to_numpy() - first] = flat.field("y").to_numpy()
        return y

    @F.arrow_udf("array<struct<date: date, p: double, y: double>>")
    def test_days(train: pa.Array, test: pa.Array) -> pa.Array:
        p = arima.forecast_all(dense(train, 0, window), horizon, *order)[0]
        columns = [pa.array(np.tile(dates, len(train))), pa.array(p.ravel()), pa.array(dense(test, window, horizon).ravel())]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(train) + 1) * horizon, pa.int32()), pa.StructArray.from_arrays(columns, ["date", "p", "y"]))

    return test_days


WINDOW_MONTHS = 7


def window_rows(rows: DataFrame, first_start, last_month: str) -> DataFrame:
    """Series rows spread to the seven-month windows that hold them."""
    return series.rolling_windows(rows, first_start, last_month)


def error_distribution(rows: DataFrame, first_start, last_month: str, window: int = 180, horizon: int = 30) -> DataFrame:
    """Per branch, the spread of a stand-in forecast's errors over every series
    and rolling window: the units of the last ``horizon`` training days stand for
    those of the test days.  Windows without sales are counted, not made."""
    windows = series.window_starts(first_start, last_month)
    offset = F.datediff("date", "window_start")
    near = window_rows(rows, first_start, last_month).where((offset >= window - horizon) & (offset < window + horizon))
    error = F.abs(F.sum(F.when(offset < window, F.col("quantity")).otherwise(-F.col("quantity")))).cast("decimal(38,0)")
    errors = (near.groupBy("window_start", *series.SERIES).agg(error.alias("e")).groupBy("branch")
              .agg(F.count("*").alias("n"), F.sum("e").alias("s"), F.sum(F.col("e").cast("double") * F.col("e").cast("double")).alias("ss"),
                   F.min("e").alias("lo"), F.max("e").alias("hi")))
    scores = rows.select(*series.SERIES).distinct().groupBy("branch").agg((F.count("*") * len(windows)).alias("scores"))
    mean = F.coalesce(F.col("s").cast("double"), F.lit(0.0)) / F.col("scores")
    spread = F.sqrt(F.greatest(F.coalesce("ss", F.lit(0.0)) / F.col("scores") - mean * mean, F.lit(0.0)))
    least = F.when(F.col("n") == F.col("scores"), F.col("lo").cast("double")).otherwise(0.0)
    return scores.where("scores > 0").join(errors, "branch", "left").select(
        "branch", "scores", mean.alias("rmse_avg"), spread.alias("rmse_std"), least.alias("rmse_min"),
        F.coalesce(F.col("hi").cast("double"), F.lit(0.0)).alias("rmse_max"))


def window_forecasts(rows: DataFrame, clients: DataFrame, starts: list[dt.date], window: int = 180, horizon: int = 30,
                     order=DEFAULT_ORDER, rules: DataFrame | None = None, always: dt.date | None = None) -> DataFrame:
    """Forecasts of every model for every series and window, beside the true units.

    A window trains on the ``window`` days from its start and forecasts the units of
    the next ``horizon`` days: ``previous_month`` repeats the last ``horizon``
    training days, ``heuristic`` is the rule-based prediction (with the rule sheet
    ``rules`` if given) and ``arima`` the rounded sum of the daily forecast.  Without
    training sales all forecasts are 0, and none is below 0.  With ``always``, windows in
    which a series sold nothing (all their units and forecasts are 0) are left out,
    but for the window that starts on that day.

    The sales are gathered once, into one short array of sale days per series; all
    windows are cut out of it, for many series at a time, so no row is shuffled for a window.
    """
    known = sized_broadcast(clients.select(F.col("client_id").alias("_cid")).distinct())
    registered = F.when(F.col("_cid").isNotNull(), F.col("quantity")).otherwise(0)
    daily = (rows.join(known, rows["client_id"] == known["_cid"], "left").groupBy(*series.SERIES, "date")
             .agg(F.sum("quantity").alias("u"), F.sum(registered).alias("c")))
    # The arrays are small but their fits are not: keep them apart in as many tasks as there are partitions.
    # Spark would drop this after the grouping, which has the same keys.
    daily = daily.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *series.SERIES)
    arrays = daily.groupBy(*series.SERIES).agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "u", "c")).alias("_days"))

    per = arrays.select(*series.SERIES, F.inline(_window_units(starts, window, horizon, order, always)("_days")))
    q = [F.col(f"q{i}") for i in range(forecast.FLOW_MONTHS)]
    sheet = None
    if rules is not None:
        letters = [*q[:-1], F.floor(F.lit(forecast.MONTH_END_FACTOR) * q[-1])]
        code = F.concat(*[forecast.flow_letter(x, y) for x, y in zip(letters, letters[1:])])
        per = per.withColumn("code", code).join(sized_broadcast(forecast.rule_sheet(rules)), "code", "left")
        sheet = F.coalesce("sheet", F.array())
    _, heuristic = forecast.rule_columns(q, F.col("last_date"), F.col("client_units"), sheet=sheet)
    return per.select("window_start", *series.SERIES, "truth", "previous_month",
                      F.when(F.col("last_date").isNotNull(), heuristic).otherwise(0.0).alias("heuristic"),
                      F.greatest("arima", F.lit(0.0)).alias("arima"))


# Series whose windows are worked out together, and windows whose days are laid out together: bounds the memory of a task.
SERIES_AT_ONCE = 1000
WINDOWS_AT_ONCE = 20_000


def _window_units(starts: list[dt.date], window: int, horizon: int, order: tuple[int, int, int], always: dt.date | None = None):
    """What the models need of each window of a series, from its days with sales.

    ``truth`` are the units after the training days and ``previous_month`` those of
    the last ``horizon`` training days.  ``q0`` to ``q3`` are the units of the four calendar months that end
    with the last training sale (``last_date``, null without any), ``client_units`` the
    most that registered clients bought in one of them, and ``arima`` is the rounded sum of the daily forecast.
    """
    begins = np.sort(np.array(starts, dtype="datetime64[D]").astype(np.int32))
    months = forecast.FLOW_MONTHS
    wanted = begins == np.datetime64(always, "D").astype(np.int32) if always else np.ones(len(begins), bool)

    def month(day: np.ndarray) -> np.ndarray:
        return day.astype("datetime64[D]").astype("datetime64[M]").astype(np.int64)

    def of_series(days: pa.Array) -> pa.Array:
        sizes, flat = days.value_lengths().to_numpy(), days.flatten()
        day, units, client = (flat.field(name).to_numpy() for name in ("day", "u", "c"))
        # Each day with sales, once for every window that holds it.
        first = np.searchsorted(begins, day - (window + horizon), side="right")
        times = np.searchsorted(begins, day, side="right") - first
        sale = np.repeat(np.arange(len(day)), times)
        held_by = np.arange(len(sale)) + np.repeat(first - np.cumsum(times) + times, times)
        cells = len(days) * len(begins)
        cell = np.repeat(np.arange(len(days)), sizes)[sale] * len(begins) + held_by
        offset = day[sale] - begins[held_by]

        def total(values: np.ndarray, picked: np.ndarray) -> np.ndarray:
            return np.bincount(cell[picked], values[sale[picked]], cells)

        train = offset < window
        last = np.full(cells, -1, np.int64)
        np.maximum.at(last, cell[train], day[sale[train]])
        back = np.where(train, month(last)[cell] - month(day)[sale], months)
        out = {"window_start": pa.array(np.tile(begins, len(days))).cast(pa.date32()), "truth": total(units, ~train),
               "previous_month": total(units, train & (offset >= window - horizon)),
               "last_date": pa.array(last.astype(np.int32), mask=last < 0).cast(pa.date32())}
        out |= {f"q{i}": total(units, back == months - 1 - i).astype(np.int64) for i in range(months)}
        out["client_units"] = np.max([total(client, back == i) for i in range(months)], axis=0).astype(np.int64)

        out["arima"] = np.zeros(cells)
        trained = np.flatnonzero(train)[np.argsort(cell[train], kind="stable")]
        selling, begin = np.unique(cell[trained], return_index=True)
        begin = np.append(begin, len(trained))
        for at in range(0, len(selling), WINDOWS_AT_ONCE):
            rows = selling[at:at + WINDOWS_AT_ONCE]
            picked = trained[begin[at]:begin[at + len(rows)]]
            y = np.zeros((len(rows), window))
            y[np.searchsorted(rows, cell[picked]), offset[picked]] = units[sale[picked]]
            out["arima"][rows] = np.round(arima.forecast_all(y, horizon, *order)[0].sum(axis=1))
        columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in out.values()]
        kept = np.tile(wanted, len(days))
        kept[cell] = True
        ends = np.append(0, np.cumsum(kept.reshape(len(days), len(begins)).sum(axis=1)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(out)).filter(pa.array(kept)))

    fields = ["window_start: date", "truth: double", "previous_month: double", "last_date: date",
              *[f"q{i}: bigint" for i in range(months)], "client_units: bigint", "arima: double"]

    @F.arrow_udf(f"array<struct<{', '.join(fields)}>>")
    def windows(days: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_series(days.slice(i, SERIES_AT_ONCE)) for i in range(0, max(len(days), 1), SERIES_AT_ONCE)])

    return windows


def choose_models(forecasts: DataFrame, starts: list[dt.date], latest: dt.date) -> DataFrame:
    """Per series, the model with the smallest root mean squared error over the windows that begin on ``starts``.

    Returns ``model``, its ``error``, ``previous_month_error`` and ``next_units``, the
    model's forecast in the window that begins on ``latest``; of equal errors the model
    named first in ``MODELS`` wins.  Windows that ``forecasts`` leaves out count as forecast without error.
    """
    counted = F.col("window_start").isin(starts)
    scores = forecasts.where(F.lit(len(starts) > 0)).groupBy(*series.SERIES).agg(*[F.struct(
        F.sqrt(F.sum(F.when(counted, (F.col(name) - F.col("truth")) * (F.col(name) - F.col("truth"))).otherwise(0.0)) / max(len(starts), 1)).alias("error"),
        F.lit(i).alias("i"), F.lit(name).alias("model"),
        F.max(F.when(F.col("window_start") == F.lit(latest), F.col(name))).alias("next_units")).alias(name) for i, name in enumerate(MODELS)])
    return scores.withColumn("_best", F.array_min(F.array(*MODELS))).select(
        *series.SERIES, "_best.model", "_best.error", F.col("previous_month.error").alias("previous_month_error"), "_best.next_units")


def rolling_origin(rows: DataFrame, clients: DataFrame, first_start, last_month: str, window: int = 180,
                   horizon: int = 30, order=DEFAULT_ORDER) -> dict[str, DataFrame]:
    """Heuristic vs ARIMA over seven-month windows a month apart (see :func:`window_forecasts`).

    Every series is scored in every window.  Returns ``periods`` (per-window errors,
    wins, draws and losses of ARIMA against the heuristic), ``series`` (metrics per
    series and model), ``totals`` (errors of all periods summed per model),
    ``distribution`` (mean, deviation, least and greatest error per branch and model)
    and ``ranking`` (the five best and worst series by mean ARIMA error).
    """
    keys = ["window_start", *series.SERIES]
    per = window_forecasts(rows, clients, series.window_starts(first_start, last_month), window, horizon, order)
    # One row per (series, window) holds all the fitting work; it is written to
    # the shared checkpoint folder so the four reports (and a lost executor)
    # never refit the models.
    shared_dir(rows.sparkSession)
    per = per.checkpoint(eager=True)
    ea, eh = F.abs(F.col("arima") - F.col("truth")), F.abs(F.col("heuristic") - F.col("truth"))
    periods = per.groupBy("window_start").agg(
        F.count("*").alias("n_series"),
        F.avg(ea).alias("arima_mae"), F.avg(eh).alias("heuristic_mae"),
        F.sqrt(F.avg(ea * ea)).alias("arima_rmse"), F.sqrt(F.avg(eh * eh)).alias("heuristic_rmse"),
        F.count_if(ea < eh).alias("wins"), F.count_if(ea == eh).alias("draws"), F.count_if(ea > eh).alias("losses"))
    long = per.select(*keys, "truth", F.explode(F.array(
        F.struct(F.lit("arima").alias("model"), F.col("arima").alias("p")),
        F.struct(F.lit("heuristic").alias("model"), F.col("heuristic").alias("p")))).alias("m")) \
        .select(*keys, "m.model", "m.p", F.col("truth").alias("y"))
    per_series = forecast.score(long, [*series.SERIES, "model"], "window_start")
    # A period has one number, whose rmse is its absolute error.
    error = F.abs(F.col("p") - F.col("y"))
    totals = long.groupBy("model").agg(F.sum(error).alias("rmse"), F.sum(error).alias("mae"), F.sum(F.col("p") - F.col("y")).alias("mfe"))
    distribution = long.groupBy("branch", "model").agg(
        F.count("*").alias("scores"), F.avg(error).alias("rmse_avg"), F.stddev_pop(error).alias("rmse_std"),
        F.min(error).alias("rmse_min"), F.max(error).alias("rmse_max"))
    arima_series = per_series.where(F.col("model") == "arima").withColumn("rmse", F.col("mae"))
    best = global_top_k(arima_series, [F.col("rmse").asc(), F.col("branch"), F.col("product_id")], 5) \
        .withColumn("side", F.lit("best"))
    worst = global_top_k(arima_series, [F.col("rmse").desc(), F.col("branch"), F.col("product_id")], 5) \
        .withColumn("side", F.lit("worst"))
    ranking = best.unionByName(worst).select("side", "rank", *series.SERIES, "rmse")
    return {"periods": periods, "series": per_series, "totals": totals, "distribution": distribution, "ranking": ranking}


MODELS = ("previous_month", "heuristic", "arima")


def evaluate_model(rows: DataFrame, clients: DataFrame, name: str, start, window: int, horizon: int, order=DEFAULT_ORDER,
                   accept_rmse: float = ACCEPT_RMSE) -> DataFrame:
    """Per series, how far a model's forecast of the units of the test days as a whole is off.

    The columns are those of :func:`evaluate_split`, with one pair per series.
    """
    per = window_forecasts(rows, clients, [as_date(start)], window, horizon, order).select(
        *series.SERIES, "window_start", F.col(model(name)).alias("p"), F.col("truth").alias("y"))
    return forecast.score(per, series.SERIES, "window_start").withColumn("accepted", F.col("rmse") <= F.lit(accept_rmse))


def model(name: str) -> str:
    """The column of :func:`window_forecasts` that holds the forecasts of model ``name``."""
    if name.lower() not in MODELS:
        raise ValueError(f"unknown model {name!r}; known: {sorted(MODELS)}")
    return name.lower()
