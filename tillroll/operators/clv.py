"""Forward-looking customer lifetime value: BG/NBD frequency with Gamma-Gamma spend.

Per customer the models need three numbers from the order history: ``x``, the
number of repeat purchase days (purchase days after the first); ``t_x``, the
time from the first to the last purchase day; and ``T``, the time from the
first purchase day to the end of observation. Gamma-Gamma also needs ``m``,
the mean value of the repeat purchase days.

BG/NBD (Fader, Hardie and Lee, 2005): while alive a customer buys at a
Poisson rate drawn from Gamma(r, alpha); after each purchase they drop out
with a probability drawn from Beta(a, b). Gamma-Gamma: the value of a
customer's purchases is Gamma(p, nu) with nu drawn from Gamma(q, gamma).

Fitting is maximum likelihood on Spark: the per-customer statistics are
grouped into distinct ``(x, t_x, T)`` rows with counts and written once; then
each step of a damped Newton search is one job in which every task evaluates
the log-likelihood of its rows with numpy, at the current parameters and at a
small finite-difference stencil around them. Only the parameter vector and
one partial sum per task and stencil point reach the driver, however many
customers there are. Scoring is a per-batch numpy map over the same statistics.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.special import hyp2f1, log_gamma

# Time unit of t_x, T and the horizon, in days.
TIME_UNIT_DAYS = 7.0
# Prediction horizon in days.
HORIZON_DAYS = 365
# Finite-difference step in log-parameter space.
_FD_STEP = 1e-3


@dataclass(frozen=True)
class BgNbd:
    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float
    converged: bool = True


@dataclass(frozen=True)
class GammaGamma:
    p: float
    q: float
    gamma: float
    log_likelihood: float
    converged: bool = True


def customer_stats(orders: DataFrame, observation_end: dt.date, unit_days: float = TIME_UNIT_DAYS) -> DataFrame:
    """customer_id, x, t_x_days, T_days, m (mean repeat purchase-day value, 0 if none)."""
    days = orders.groupBy("customer_id", "invoice_date_only").agg(F.sum("order_revenue").cast("double").alias("v"))
    end = F.lit(observation_end).cast("date")
    first = F.min("invoice_date_only")
    s = days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("x"),
        F.datediff(F.max("invoice_date_only"), first).alias("t_x_days"),
        F.datediff(end, first).alias("T_days"),
        F.sum("v").alias("_total"),
        F.min_by("v", "invoice_date_only").alias("_first_value"),
    )
    m = F.when(F.col("x") > 0, (F.col("_total") - F.col("_first_value")) / F.col("x")).otherwise(F.lit(0.0))
    return s.select("customer_id", "x", "t_x_days", "T_days", m.alias("m"))


def _bgnbd_ll(params, x, tx, T) -> np.ndarray:
    """Per-row BG/NBD log-likelihood in x, t_x, T (time units)."""
    r, alpha, a, b = params
    const = -math.lgamma(r) + r * math.log(alpha) + math.lgamma(a + b) - math.lgamma(b)
    base = log_gamma(x + r) + log_gamma(x + b) - log_gamma(x + a + b) + const
    a3 = -(x + r) * np.log(T + alpha)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = math.log(a) - np.log(x + (b - 1.0)) - (x + r) * np.log(tx + alpha)
    tail = np.where(x > 0, np.logaddexp(a3, np.where(x > 0, a4, a3)), a3)
    return base + tail


def _gg_ll(params, x, m) -> np.ndarray:
    """Per-row Gamma-Gamma log-likelihood in x and m (rows with x > 0 and m > 0)."""
    p, q, g = params
    px = x * p
    return (
        log_gamma(px + q) - log_gamma(px) - math.lgamma(q) + q * math.log(g)
        + (px - 1.0) * np.log(m) + px * np.log(x) - (px + q) * np.log(m * x + g)
    )


def _stencil(theta: np.ndarray) -> list[np.ndarray]:
    d = len(theta)
    eye = np.eye(d) * _FD_STEP
    pts = [theta]
    for i in range(d):
        pts += [theta + eye[i], theta - eye[i]]
    for i in range(d):
        for j in range(i + 1, d):
            pts.append(theta + eye[i] + eye[j])
    return pts


def _derivatives(theta: np.ndarray, f: list[float]):
    d = len(theta)
    h = _FD_STEP
    f0 = f[0]
    plus = [f[1 + 2 * i] for i in range(d)]
    minus = [f[2 + 2 * i] for i in range(d)]
    g = np.array([(plus[i] - minus[i]) / (2 * h) for i in range(d)])
    H = np.zeros((d, d))
    k = 1 + 2 * d
    for i in range(d):
        H[i, i] = (plus[i] - 2 * f0 + minus[i]) / h**2
    for i in range(d):
        for j in range(i + 1, d):
            H[i, j] = H[j, i] = (f[k] - plus[i] - plus[j] + f0) / h**2
            k += 1
    return g, H


def _stencil_sums(rows: DataFrame, row_ll, columns: tuple[str, ...], points: list[np.ndarray]) -> list[float]:
    """sum(n * row_ll(exp(p), *columns)) for every point ``p``, in one pass over ``rows``.

    Each task evaluates all points on its Arrow batches with numpy and emits
    one partial sum per point; only those partial sums are shuffled.
    """
    params = [np.exp(p) for p in points]

    def partial(batches):
        acc = np.zeros(len(params))
        for pdf in batches:
            n = pdf["n"].to_numpy(dtype=float)
            cols = [pdf[c].to_numpy(dtype=float) for c in columns]
            with np.errstate(all="ignore"):
                for i, pr in enumerate(params):
                    acc[i] += float(np.sum(n * row_ll(pr, *cols)))
        yield pd.DataFrame({"i": np.arange(len(params), dtype=np.int32), "s": acc})

    out = rows.mapInPandas(partial, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).collect()
    vals = [float("nan")] * len(params)
    for r in out:
        vals[r.i] = float(r.s)
    return vals


def maximise(rows: DataFrame, row_ll, columns: tuple[str, ...], theta0, max_steps: int = 200, tol: float = 1e-9):
    """Maximise sum(n * row_ll(exp(theta), *columns)) over log-parameters ``theta``.

    ``rows`` carries a weight column ``n``. Each step is one Spark job that
    evaluates the log-likelihood at theta and at a finite-difference stencil
    around it; a Levenberg-damped Newton step is accepted only if it raises
    the likelihood. The search stops once a step gains less than ``tol``
    relative to the log-likelihood, e.g. when a parameter drifts towards a
    boundary where the likelihood is flat.

    Returns the parameters, their log-likelihood and whether the search ended
    that way, rather than after ``max_steps`` or without finding a better point.
    """
    theta = np.asarray(theta0, dtype=float)

    def evaluate(th):
        return _stencil_sums(rows, row_ll, columns, _stencil(th))

    f = evaluate(theta)
    if not math.isfinite(f[0]):
        raise ValueError("log-likelihood is not finite at the starting point")
    g, H = _derivatives(theta, f)
    lam = 1e-3 * max(1.0, float(np.max(np.abs(np.diag(H)))))
    converged = False
    for _ in range(max_steps):
        A = -H + lam * np.eye(len(theta))
        try:
            step = np.linalg.solve(A, g)
        except np.linalg.LinAlgError:
            lam *= 10
            continue
        step = np.clip(step, -2.0, 2.0)
        cand = theta + step
        fc = evaluate(cand)
        if all(math.isfinite(v) for v in fc) and fc[0] >= f[0]:
            gain = fc[0] - f[0]
            theta, f = cand, fc
            g, H = _derivatives(theta, f)
            lam = max(lam / 10, 1e-12)
            if gain <= tol * (1.0 + abs(f[0])) or float(np.max(np.abs(step))) < 1e-6:
                converged = True
                break
        else:
            lam *= 10
            if lam > 1e12:
                break
    return np.exp(theta), f[0], converged


def fit_bgnbd(stats: DataFrame, unit_days: float = TIME_UNIT_DAYS) -> BgNbd:
    """Fit BG/NBD on customer statistics (``customer_stats`` columns)."""
    rows = (
        stats.groupBy("x", "t_x_days", "T_days").agg(F.count(F.lit(1)).alias("n"))
        .select(
            "x", "n",
            (F.col("t_x_days") / unit_days).alias("t_x"),
            (F.col("T_days") / unit_days).alias("T"),
        )
        .checkpoint()
    )
    mean_x, mean_T = rows.agg(
        (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mx"), (F.sum(F.col("n") * F.col("T")) / F.sum("n")).alias("mT")
    ).first()
    alpha0 = max(float(mean_T or 1.0), 1e-3) / max(float(mean_x or 0.0), 0.1)
    params, ll, converged = maximise(rows, _bgnbd_ll, ("x", "t_x", "T"), np.log([1.0, alpha0, 1.0, 1.0]))
    return BgNbd(*[float(v) for v in params], log_likelihood=ll, converged=converged)


def fit_gamma_gamma(stats: DataFrame) -> GammaGamma:
    """Fit Gamma-Gamma on customers with repeat purchases of positive value."""
    rows = stats.filter((F.col("x") > 0) & (F.col("m") > 0)).select("x", "m", F.lit(1).alias("n")).checkpoint()
    mean_m = rows.agg(F.avg("m")).first()[0] or 1.0
    params, ll, converged = maximise(rows, _gg_ll, ("x", "m"), np.log([1.0, 2.0, float(mean_m)]))
    return GammaGamma(*[float(v) for v in params], log_likelihood=ll, converged=converged)


def p_alive(m: BgNbd, x, tx, T) -> np.ndarray:
    """Probability that a customer with history (x, t_x, T) has not dropped out."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        odds = (m.a / (x + (m.b - 1.0))) * np.exp((x + m.r) * (np.log(T + m.alpha) - np.log(tx + m.alpha)))
        return np.where(x > 0, 1.0 / (1.0 + odds), 1.0)


def expected_purchases(m: BgNbd, horizon: float, x, tx, T) -> np.ndarray:
    """E[purchases in the next ``horizon`` time units | x, t_x, T].

    Uses the Euler transform 2F1(r+x, b+x; c; z) = (1-z)^(c-r-b-2x) 2F1(a+b-1-r, a-1; c; z)
    with c = a+b+x-1, whose series converges fast even for heavy buyers.
    """
    c = x + (m.a + m.b - 1.0)
    z = horizon / (T + m.alpha + horizon)
    f = hyp2f1(m.a + m.b - 1.0 - m.r, m.a - 1.0, c, z)
    numer = c / (m.a - 1.0) * (1.0 - np.power(1.0 - z, m.a - 1.0) * f)
    return numer * p_alive(m, x, tx, T)


def expected_value(gg: GammaGamma, x, mv) -> np.ndarray:
    """E[mean purchase value | x, m]; the population mean for customers without repeats."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cond = gg.p * (gg.gamma + x * mv) / (x * gg.p + (gg.q - 1.0))
    return np.where((x > 0) & (mv > 0), cond, gg.p * gg.gamma / (gg.q - 1.0))


SCORE_SCHEMA = (
    "customer_id string, repeat_purchases long, recency_days int, age_days int, avg_repeat_value double, "
    "p_alive double, expected_purchases double, expected_avg_value double, clv double"
)


def score(stats: DataFrame, bg: BgNbd, gg: GammaGamma, horizon_days: float = HORIZON_DAYS,
          unit_days: float = TIME_UNIT_DAYS) -> DataFrame:
    """Per customer: probability alive, expected purchases, value and lifetime value over the horizon."""
    horizon = horizon_days / unit_days

    def per_batch(batches):
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            tx = pdf["t_x_days"].to_numpy(dtype=float) / unit_days
            T = pdf["T_days"].to_numpy(dtype=float) / unit_days
            mv = pdf["m"].to_numpy(dtype=float)
            purchases = expected_purchases(bg, horizon, x, tx, T)
            value = expected_value(gg, x, mv)
            yield pd.DataFrame({
                "customer_id": pdf["customer_id"],
                "repeat_purchases": pdf["x"].astype("int64"),
                "recency_days": pdf["t_x_days"].astype("int32"),
                "age_days": pdf["T_days"].astype("int32"),
                "avg_repeat_value": mv,
                "p_alive": p_alive(bg, x, tx, T),
                "expected_purchases": purchases,
                "expected_avg_value": value,
                "clv": purchases * value,
            })

    return stats.select(F.col("customer_id").cast("string"), "x", "t_x_days", "T_days", "m").mapInPandas(per_batch, SCORE_SCHEMA)


def probabilistic_clv(orders: DataFrame, observation_end: dt.date, horizon_days: float = HORIZON_DAYS,
                      unit_days: float = TIME_UNIT_DAYS, save_to: str | None = None) -> DataFrame:
    """Fit both models and score every customer.

    The fitted parameters, their log-likelihood and whether the fit converged are
    written as JSON to ``save_to``, one row per model. A parameter near 0, such as
    ``a`` where nobody seems to drop out, shows there.
    """
    stats = customer_stats(orders, observation_end, unit_days).checkpoint()
    bg = fit_bgnbd(stats, unit_days)
    gg = fit_gamma_gamma(stats)
    if save_to:
        fitted = [(name, {k: float(v) for k, v in asdict(m).items() if k != "converged"}, m.converged)
                  for name, m in (("purchases", bg), ("value", gg))]
        schema = "model string, parameters map<string, double>, converged boolean"
        orders.sparkSession.createDataFrame(fitted, schema).coalesce(1).write.mode("overwrite").json(save_to)
    return score(stats, bg, gg, horizon_days, unit_days)
