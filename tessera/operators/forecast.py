"""Per-series seasonal ARIMA: order search, backtest and forecast.

Series are dealt into groups of a few for ``groupBy(...).applyInPandas``, so the
cluster fits many groups in parallel while one call holds only the series of its
group (their length is bounded by the calendar, one value per period). Inside a
task the models are fitted with NumPy only:

* the series is differenced ``d`` times and seasonally ``D`` times;
* AR, seasonal AR, MA and seasonal MA coefficients (and a mean when there is no
  differencing) minimise the conditional sum of squares (Box and Jenkins), with
  a bounded Nelder-Mead search that takes all orders of all series of a group together;
* every candidate is scored on the same observations, so AICs compare;
* forecasts run the full difference-and-ARMA recursion forward with future
  shocks at zero; bounds use the psi weights of the model.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

BOUND = 0.98
Z95 = 1.959963984540054
TOGETHER = 16  # series of a group


def order_grid(max_order: int = 1) -> list[tuple[int, int, int, int, int, int]]:
    """Every (p, d, q, P, D, Q) with each part in 0..max_order (64 orders for 1)."""
    return list(itertools.product(range(max_order + 1), repeat=6))


def _seasonal(coef: float, s: int, sign: float) -> np.ndarray:
    poly = np.zeros(s + 1)
    poly[0], poly[s] = 1.0, sign * coef
    return poly


def polynomials(params: Sequence[float], order: Sequence[int], s: int) -> tuple[np.ndarray, np.ndarray, float]:
    """AR polynomial (with a leading 1, lag coefficients negated), MA polynomial and mean."""
    p, d, q, P, D, Q = order
    it = iter(params)
    phi = [next(it) for _ in range(p)]
    Phi = [next(it) for _ in range(P)]
    theta = [next(it) for _ in range(q)]
    Theta = [next(it) for _ in range(Q)]
    mu = next(it) if d + D == 0 else 0.0
    ar = np.array([1.0] + [-c for c in phi])
    for c in Phi:
        ar = np.convolve(ar, _seasonal(c, s, -1.0))
    ma = np.array([1.0] + list(theta))
    for c in Theta:
        ma = np.convolve(ma, _seasonal(c, s, 1.0))
    return ar, ma, mu


def difference_polynomial(d: int, D: int, s: int) -> np.ndarray:
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(D):
        poly = np.convolve(poly, _seasonal(1.0, s, -1.0))
    return poly


def residuals(y: np.ndarray, params: Sequence[float], order: Sequence[int], s: int) -> np.ndarray:
    """Conditional residuals on the original index (zero where not yet defined)."""
    p, d, q, P, D, Q = order
    ar, ma, mu = polynomials(params, order, s)
    diff = difference_polynomial(d, D, s)
    full_ar = np.convolve(ar, diff)
    n = len(y)
    start = len(full_ar) - 1
    e = np.zeros(n)
    if start >= n:
        return e
    x = y - mu if d + D == 0 else y
    u = np.convolve(x, full_ar)[start:n]
    ma_lags = [(j, ma[j]) for j in range(1, len(ma)) if ma[j] != 0.0]
    if not ma_lags:
        e[start:] = u
        return e
    for k, t in enumerate(range(start, n)):
        acc = u[k]
        for j, c in ma_lags:
            if t - j >= start:
                acc -= c * e[t - j]
        e[t] = acc
    return e


def nelder_mead(f, x0: np.ndarray, size: np.ndarray, iterations: int = 400, tol: float = 1e-10) -> np.ndarray:
    """Minimises many functions at once, each from its row of ``x0`` with a Nelder-Mead simplex of its own.

    Function i has the first ``size[i]`` columns as variables. ``f(points, which)`` returns the values of the functions
    ``which``, each at its row of ``points``. A function whose simplex has settled takes no further part.
    """
    n, k = x0.shape
    corner = np.arange(k + 1)
    corners = np.repeat(x0[:, None], k + 1, axis=1)
    corners[:, corner[1:], corner[:-1]] += np.where(x0 == 0, 0.5, 0.5 * np.abs(x0) + 0.1)

    def values_at(points: np.ndarray, which: np.ndarray) -> np.ndarray:
        found = f(points.reshape(-1, k), np.repeat(which, k + 1)).reshape(-1, k + 1)
        return np.where(corner <= size[which, None], found, np.inf)

    live = np.arange(n)
    values = values_at(corners, live)
    for turn in range(iterations * max(1, k)):
        rank = np.argsort(values[live], axis=1, kind="stable")
        corners[live] = np.take_along_axis(corners[live], rank[:, :, None], 1)
        values[live] = np.take_along_axis(values[live], rank, 1)
        lowest, highest = values[live, 0], values[live, size[live]]
        live = live[(highest - lowest > tol * (np.abs(lowest) + tol)) & (turn < iterations * size[live])]
        if not live.size:
            break
        last = size[live]
        worst, lowest, highest = corners[live, last], values[live, 0], values[live, last]
        centroid = np.einsum("ijk,ij->ik", corners[live], corner < last[:, None]) / last[:, None]
        point = centroid + (centroid - worst)
        value = f(point, live)
        further = value < lowest
        again = np.flatnonzero(further | (value >= values[live, last - 1]))
        other = centroid[again] + np.where(further[again], 2.0, -0.5)[:, None] * (centroid[again] - worst[again])
        found = f(other, live[again])
        better = found < np.where(further[again], value[again], highest[again])
        point[again[better]], value[again[better]] = other[better], found[better]
        shrinks = np.zeros(len(live), bool)
        shrinks[again[~better]] = ~further[again[~better]]
        moved, shrunk = live[~shrinks], live[shrinks]
        corners[moved, size[moved]], values[moved, size[moved]] = point[~shrinks], value[~shrinks]
        if shrunk.size:
            best = corners[shrunk, :1]
            corners[shrunk] = best + 0.5 * (corners[shrunk] - best)
            values[shrunk] = values_at(corners[shrunk], shrunk)
    return corners[np.arange(n), np.argmin(values, axis=1)]


def _undo_average(e: np.ndarray, coefs: np.ndarray, lag: int) -> None:
    """Turns each row of ``e`` into its shocks, given what it adds of earlier ones: ``coefs[:, i]`` times that ``(i + 1) * lag`` back."""
    if coefs.shape[1] == 1:
        # 1 / (1 - cB) = (1 + cB)(1 + c^2 B^2)(1 + c^4 B^4)..., so the steps double
        c = -coefs
        while lag < e.shape[1]:
            e[:, lag:] += c * e[:, :-lag]
            c, lag = c * c, 2 * lag
    elif coefs.shape[1]:
        for t in range(lag, e.shape[1]):
            for i in range(min(coefs.shape[1], t // lag)):
                e[:, t] -= coefs[:, i] * e[:, t - (i + 1) * lag]


def fit_orders(y: np.ndarray, orders: Sequence[Sequence[int]], s: int, first: int) -> list[dict]:
    """Fits every order to one series; see :func:`fit_series`."""
    return fit_series([y] * len(orders), orders, s, first)


def fit_series(values: Sequence[np.ndarray], orders: Sequence[Sequence[int]], s: int, first: int) -> list[dict]:
    """Fits each of ``orders`` to the series at its place in ``values``; scores residuals from index ``first`` on, whatever the order.

    The searches advance together, so that each NumPy call serves all of them. Series may differ in length.
    """
    p, d, q, P, D, Q = np.array(orders).T
    parts = np.column_stack([p, P, q, Q, d + D == 0]).astype(int)  # as polynomials() takes them
    starts = np.cumsum([0, *parts.max(axis=0)])
    size = parts.sum(axis=1)
    # where each order's parameters stand among those of all orders; the column after these takes the rest
    place = np.full((len(parts), max(1, size.max())), starts[-1])
    for row, counts in zip(place, parts):
        row[:counts.sum()] = [starts[j] + i for j, c in enumerate(counts) for i in range(c)]
    is_mean = (place == starts[-1] - 1) & (parts[:, 4:] == 1)
    length = np.array([len(y) for y in values])
    series = np.zeros((len(parts), length.max()))
    for row, y, a, b in zip(series, values, d, D):
        row[:len(y)] = np.convolve(y, difference_polynomial(a, b, s))[:len(y)]
    defined = np.arange(length.max()) >= (p + d + s * (P + D))[:, None]
    # shocks after the end of a shorter series don't count
    ended = np.arange(length.max()) >= length[:, None] if length.min() < length.max() else None

    def params_of(z: np.ndarray, which: np.ndarray) -> np.ndarray:
        return np.where(is_mean[which], z, BOUND * np.tanh(z))

    def sse_of(z: np.ndarray, which: np.ndarray) -> np.ndarray:
        every = np.zeros((len(z), starts[-1] + 1))
        np.put_along_axis(every, place[which], params_of(z, which), 1)
        phi, Phi, theta, Theta, mu = np.split(every[:, :-1], starts[1:-1], axis=1)
        x = series[which] - mu.sum(axis=1, keepdims=True)
        e = x.copy()
        for i in range(phi.shape[1]):
            e[:, i + 1:] -= phi[:, i:i + 1] * x[:, :-i - 1]
        for i in range(Phi.shape[1]):
            e[:, s:] -= Phi[:, i:i + 1] * e[:, :-s]
        e *= defined[which]
        _undo_average(e, theta, 1)
        for i in range(Theta.shape[1]):
            _undo_average(e, Theta[:, i:i + 1], s)
        if ended is not None:
            e[ended[which]] = 0
        return np.einsum("ij,ij->i", e[:, first:], e[:, first:])

    every = np.arange(len(parts))
    z = nelder_mead(sse_of, np.where(is_mean, np.array([np.mean(y) for y in values])[:, None], 0.0), size)
    fits = []
    for n, k, params, sse in zip((length - first).tolist(), size, params_of(z, every), sse_of(z, every)):
        sigma2 = float(sse) / n
        aic = n * math.log(sigma2) + 2 * (int(k) + 1) if sigma2 > 0 else float("-inf")
        fits.append({"params": params[:k], "sse": float(sse), "n": n, "sigma2": sigma2, "aic": aic})
    return fits


def fit(y: np.ndarray, order: Sequence[int], s: int, first: int) -> dict:
    """Fits one order; see :func:`fit_orders`."""
    return fit_orders(y, [order], s, first)[0]


def forecast(y: np.ndarray, params: np.ndarray, order: Sequence[int], s: int, steps: int,
             sigma2: float) -> tuple[np.ndarray, np.ndarray]:
    """Dynamic forecasts ``steps`` ahead of the end of ``y`` and their standard errors."""
    p, d, q, P, D, Q = order
    ar, ma, mu = polynomials(params, order, s)
    full_ar = np.convolve(ar, difference_polynomial(d, D, s))
    const = mu * float(np.sum(ar)) if d + D == 0 else 0.0
    e = residuals(y, params, order, s)
    hist = list(y)
    shocks = list(e)
    preds = []
    for _ in range(steps):
        t = len(hist)
        value = const
        for i in range(1, len(full_ar)):
            if t - i >= 0:
                value -= full_ar[i] * hist[t - i]
        for j in range(1, len(ma)):
            if t - j >= 0 and t - j < len(shocks):
                value += ma[j] * shocks[t - j]
        hist.append(value)
        shocks.append(0.0)
        preds.append(value)
    psi = np.zeros(steps)
    for j in range(steps):
        acc = ma[j] if j < len(ma) else 0.0
        for i in range(1, min(j, len(full_ar) - 1) + 1):
            acc -= full_ar[i] * psi[j - i]
        psi[j] = acc if j else 1.0
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return np.array(preds), se


def order_name(order: Sequence[int], s: int) -> str:
    p, d, q, P, D, Q = order
    return f"({p},{d},{q})x({P},{D},{Q},{s})"


# --- Spark wrappers -----------------------------------------------------------------

SEARCH_SCHEMA = ("series string, p int, d int, q int, sp int, sd int, sq int, period int, ok boolean, "
                 "aic double, sse double, n_obs int, params array<double>, error string")
PREDICTION_SCHEMA = ("series string, kind string, step int, t bigint, actual double, predicted double, "
                     "lower double, upper double, order_name string")


def _dealt(series: DataFrame, key: str) -> GroupedData:
    """Series in groups of about TOGETHER, or of fewer where some cores would have none.

    Series are few bytes but long work, so Spark would put them into few tasks by their size.
    """
    n = series.select(key).distinct().count()
    groups = max(4 * series.sparkSession.sparkContext.defaultParallelism, n // TOGETHER)
    return series.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups))).repartition(groups, "_group").groupBy("_group")


def search_orders(series: DataFrame, key: str, time: str, value: str, period: int,
                  grid: Sequence[Sequence[int]] | None = None, min_length: int | None = None) -> DataFrame:
    """Fits every order of ``grid`` to each series and returns one row per (series, order).

    Values must be positive (the model runs on ``log10``); a series with a
    non-positive value or too few points yields failed rows. ``time`` must be an
    integer index with one step per period.
    """
    orders = [tuple(o) for o in (grid or order_grid())]
    first = 2 * period + 2
    need = min_length or first + 8

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        every = [(str(g[key].iloc[0]), g[value].to_numpy(dtype=float)) for _, g in pdf.sort_values(time).groupby(key, dropna=False)]
        usable = [len(vals) >= need and np.all(np.isfinite(vals)) and np.all(vals > 0) for _, vals in every]
        logs = [np.log10(vals) for (_, vals), ok in zip(every, usable) if ok]
        fits = iter(fit_series([y for y in logs for _ in orders], orders * len(logs), period, first) if logs else [])
        rows = []
        for ((name, vals), ok), o in itertools.product(zip(every, usable), orders):
            row = {"series": name, "p": o[0], "d": o[1], "q": o[2], "sp": o[3], "sd": o[4], "sq": o[5], "period": period}
            if ok:
                r = next(fits)
                rows.append({**row, "ok": bool(np.isfinite(r["aic"])), "aic": float(r["aic"]), "sse": r["sse"],
                             "n_obs": r["n"], "params": [float(x) for x in r["params"]], "error": None})
            else:
                rows.append({**row, "ok": False, "aic": None, "sse": None, "n_obs": int(len(vals)), "params": [],
                             "error": "series too short or not positive"})
        return pd.DataFrame(rows)

    keyed = series.select(F.col(key).cast("string").alias(key), time, value)
    return _dealt(keyed, key).applyInPandas(run, SEARCH_SCHEMA)


def best_orders(candidates: DataFrame) -> DataFrame:
    """The lowest-AIC successful order per series."""
    ok = candidates.where("ok")
    cols = ["p", "d", "q", "sp", "sd", "sq", "period", "aic", "params"]
    best = ok.groupBy("series").agg(F.min_by(F.struct(*cols), F.col("aic")).alias("b"))
    return best.select("series", *[F.col(f"b.{c}").alias(c) for c in cols])


def backtest_and_forecast(series: DataFrame, orders: DataFrame, key: str, time: str, value: str,
                          holdout: int, steps: int) -> DataFrame:
    """For each series with a chosen order: refits on all but the last ``holdout`` points and
    predicts them dynamically (``kind = backtest``), then refits on everything and forecasts
    ``steps`` ahead (``kind = forecast``). Values are mapped back from ``log10`` with 95% bounds."""
    keyed = series.select(F.col(key).cast("string").alias("series"), F.col(time).alias("_t"), F.col(value).alias("_v"))
    joined = keyed.join(orders.select("series", "p", "d", "q", "sp", "sd", "sq", "period"), "series")

    def predicted(name: str, pdf: pd.DataFrame, o: tuple, s: int, y: np.ndarray, tested: dict | None, final: dict) -> Iterator[dict]:
        t = pdf["_t"].to_numpy(dtype=np.int64)
        for kind, r, known, ahead in (("backtest", tested, len(y) - holdout, holdout), ("forecast", final, len(y), steps)):
            if r is None:
                continue
            pred, se = forecast(y[:known], r["params"], o, s, ahead, r["sigma2"])
            for h in range(ahead):
                yield {"series": name, "kind": kind, "step": h + 1, "t": int(t[known + h] if kind == "backtest" else t[-1] + h + 1),
                       "actual": float(10 ** y[known + h]) if kind == "backtest" else None, "predicted": float(10 ** pred[h]),
                       "lower": float(10 ** (pred[h] - Z95 * se[h])), "upper": float(10 ** (pred[h] + Z95 * se[h])),
                       "order_name": order_name(o, s)}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for s, alike in pdf.sort_values("_t").groupby("period"):
            s, first = int(s), 2 * int(s) + 2
            every = [(str(name), g, tuple(int(g[c].iloc[0]) for c in ["p", "d", "q", "sp", "sd", "sq"]), s, np.log10(g["_v"].to_numpy(dtype=float)))
                     for name, g in alike.groupby("series")]
            long = [len(y) - holdout > first + 2 for *_, y in every]
            tests = [(y[:len(y) - holdout], o) for (_, _, o, _, y), ok in zip(every, long) if ok]
            fits = fit_series(*zip(*tests, *[(y, o) for _, _, o, _, y in every]), s, first)
            tested = iter(fits[:len(tests)])
            for one, ok, final in zip(every, long, fits[len(tests):]):
                rows += predicted(*one, next(tested) if ok else None, final)
        return pd.DataFrame(rows, columns=[f.split(" ")[0] for f in PREDICTION_SCHEMA.split(", ")])

    return _dealt(joined, "series").applyInPandas(run, PREDICTION_SCHEMA)
