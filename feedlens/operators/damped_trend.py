"""The damped local trend model on one series, in NumPy.

These functions run inside Spark tasks (``applyInPandas``), one series or one
backtest split per call; a call sees at most one row per day of its series.

Model, with damping ``theta``, smoothing weights ``alpha`` (level) and ``gamma``
(slope) and an optional regressor ``x`` with coefficient ``beta``::

    start:     l = y[0] - beta*x[0],  b = 0
    each row:  f  = l + theta*b + beta*x          (one-step fit)
               l' = alpha*(y - beta*x) + (1 - alpha)*(l + theta*b)
               b' = gamma*(l' - l) + (1 - gamma)*theta*b
    forecast:  y[T+h] = l + (theta + ... + theta^h)*b + beta*x[T+h]

For fixed (alpha, gamma, theta) the one-step errors are affine in beta, so beta
has a closed form; the weights are found by a vectorised grid search refined
around the best point.  The fit is a maximum a posteriori estimate under a
Gaussian likelihood with the noise scale profiled out, Beta(2, 2) priors on the
weights and a weak normal prior on beta.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BETA_PRIOR_SD = 1e6


@dataclass
class Fit:
    alpha: float
    gamma: float
    theta: float
    beta: float
    sigma: float
    level: float
    slope: float
    fitted: np.ndarray  # one-step fits, fitted[0] is the start level plus regression


def run(y: np.ndarray, alpha, gamma, theta: float, x: np.ndarray | None = None, beta=0.0):
    """Run the recursion; ``alpha``, ``gamma`` and ``beta`` may be arrays (one value
    per candidate).  Returns (one-step fits of shape (T, ...), final level, final slope)."""
    y = np.asarray(y, dtype=float)
    alpha, gamma, beta = np.asarray(alpha, float), np.asarray(gamma, float), np.asarray(beta, float)
    shape = np.broadcast(alpha, gamma, beta).shape
    xs = np.zeros_like(y) if x is None else np.asarray(x, dtype=float)
    level = np.broadcast_to(y[0] - beta * xs[0], shape).astype(float).copy()
    slope = np.zeros(shape)
    fits = np.empty((len(y),) + shape)
    for t in range(len(y)):
        f = level + theta * slope
        fits[t] = f + beta * xs[t]
        new_level = alpha * (y[t] - beta * xs[t]) + (1 - alpha) * f
        slope = gamma * (new_level - level) + (1 - gamma) * theta * slope
        level = new_level
    return fits, level, slope


def damped_steps(theta: float, horizon: int) -> np.ndarray:
    """theta + theta^2 + ... + theta^h for h = 1..horizon."""
    return np.cumsum(theta ** np.arange(1, horizon + 1))


def forecast(level: float, slope: float, theta: float, horizon: int,
             x_future: np.ndarray | None = None, beta: float = 0.0) -> np.ndarray:
    """Point forecasts for h = 1..horizon from a final state."""
    out = level + damped_steps(theta, horizon) * slope
    if x_future is not None:
        out = out + beta * np.asarray(x_future, dtype=float)
    return out


def _log_prior(w: np.ndarray) -> np.ndarray:
    return np.log(w) + np.log1p(-w)  # Beta(2, 2), up to a constant


def _objective(y, x, alpha, gamma, theta):
    """Negative log posterior (up to constants) and the best beta per candidate."""
    n = len(y) - 1
    fits_y, _, _ = run(y, alpha, gamma, theta)
    e_y = (y[:, None] - fits_y)[1:] if fits_y.ndim == 2 else (y - fits_y)[1:]
    if x is None or not np.any(x):
        beta = np.zeros(np.shape(alpha))
        sse = np.sum(e_y ** 2, axis=0)
    else:
        fits_x, _, _ = run(x, alpha, gamma, theta)
        e_x = (x[:, None] - fits_x)[1:]
        beta = np.sum(e_y * e_x, axis=0) / (np.sum(e_x ** 2, axis=0) + 1.0 / BETA_PRIOR_SD ** 2)
        sse = np.sum((e_y - beta * e_x) ** 2, axis=0)
    scale = max(float(np.mean(y ** 2)), 1.0)
    nlp = 0.5 * n * np.log(sse / scale + 1e-12) - _log_prior(alpha) - _log_prior(gamma)
    return nlp, beta


def fit_map(y, theta: float, x=None) -> Fit:
    """Maximum a posteriori fit of alpha, gamma (and beta with a regressor)."""
    y = np.asarray(y, dtype=float)
    x = None if x is None else np.asarray(x, dtype=float)
    points = 25
    lo_a, hi_a, lo_g, hi_g = 0.01, 0.99, 0.01, 0.99
    for _ in range(4):
        a, g = np.meshgrid(np.linspace(lo_a, hi_a, points), np.linspace(lo_g, hi_g, points),
                           indexing="ij")
        a, g = a.ravel(), g.ravel()
        nlp, _ = _objective(y, x, a, g, theta)
        k = int(np.argmin(nlp))
        alpha, gamma = float(a[k]), float(g[k])
        wa, wg = 2 * (hi_a - lo_a) / (points - 1), 2 * (hi_g - lo_g) / (points - 1)
        lo_a, hi_a = max(1e-4, alpha - wa), min(1 - 1e-4, alpha + wa)
        lo_g, hi_g = max(1e-4, gamma - wg), min(1 - 1e-4, gamma + wg)
    _, beta_arr = _objective(y, x, np.array([alpha]), np.array([gamma]), theta)
    beta = float(beta_arr[0])
    fits, level, slope = run(y, alpha, gamma, theta, x, beta)
    resid = (y - fits)[1:]
    sigma = float(np.sqrt(np.mean(resid ** 2))) if len(resid) else 0.0
    return Fit(float(alpha), float(gamma), theta, beta, sigma, float(level), float(slope), fits)


class _Sums:
    """The recursion over ``y`` and ``x`` for many weights at once, with running sums of its errors.

    For fixed weights the errors on y - beta * x are those on y less beta times those on x, so these
    sums give the best beta, and its squared errors, after every row.
    """

    def __init__(self, alpha: np.ndarray, gamma: np.ndarray, theta: float):
        self.alpha, self.gamma, self.theta = alpha, gamma, theta
        self.level, self.slope, self.seen = None, np.zeros((2, *alpha.shape)), 0
        self.yy, self.xy, self.xx = np.zeros((3, *alpha.shape))

    def keep(self, count: int) -> None:
        """Go on with the first ``count`` rows of weights."""
        for name in ("alpha", "gamma", "yy", "xy", "xx"):
            setattr(self, name, getattr(self, name)[:count])
        self.level, self.slope = self.level[:, :count], self.slope[:, :count]

    def add(self, y: float, x: float) -> None:
        """Take in the next row."""
        value = np.array([y, x]).reshape(2, *[1] * self.alpha.ndim)
        if self.level is None:
            self.level = np.broadcast_to(value, self.slope.shape).astype(float)
        ahead = self.level + self.theta * self.slope
        error = value - ahead
        if self.seen:
            self.yy = self.yy + error[0] ** 2
            self.xy, self.xx = self.xy + error[0] * error[1], self.xx + error[1] ** 2
        level = ahead + self.alpha * error
        self.slope = self.gamma * (level - self.level) + (1 - self.gamma) * self.theta * self.slope
        self.level, self.seen = level, self.seen + 1

    def best(self, k) -> tuple[np.ndarray, np.ndarray]:
        """Best beta and squared errors of row ``k`` of the weights."""
        beta = self.xy[k] / (self.xx[k] + 1.0 / BETA_PRIOR_SD ** 2)
        return beta, np.maximum(self.yy[k] - 2 * beta * self.xy[k] + beta ** 2 * self.xx[k], 0.0)


def fit_prefixes(y, theta: float, lengths: list[int], x=None) -> list[Fit]:
    """:func:`fit_map` of the first n rows, for every n in the rising ``lengths``.

    All prefixes start at row 1, so one pass over the series gives the objective of each of them on the
    first grid.  The refined grids of all prefixes go through one more pass together per refinement;
    prefixes with the same grid share it.  ``fitted`` stays empty.
    """
    y = np.asarray(y, dtype=float)
    x = np.zeros(len(y)) if x is None else np.asarray(x, dtype=float)
    points, count = 25, len(lengths)
    scales = np.maximum(np.cumsum(y ** 2) / np.arange(1, len(y) + 1), 1.0)
    bounds = np.tile([0.01, 0.99, 0.01, 0.99], (count, 1))
    chosen = np.zeros((count, 2))
    ends = {length: k for k, length in enumerate(lengths)}
    for _ in range(4):
        # Grids in order of the longest prefix that needs them, so that finished ones can be dropped.
        grids, last, place = np.unique(bounds[::-1], axis=0, return_index=True, return_inverse=True)
        order = np.argsort(last, kind="stable")
        rank = np.argsort(order)[place.ravel()][::-1]
        steps = np.linspace(grids[order][:, ::2], grids[order][:, 1::2], points)
        shape = (len(grids), points, points)
        alpha = np.broadcast_to(steps[:, :, 0].T[:, :, None], shape).reshape(len(grids), -1)
        gamma = np.broadcast_to(steps[:, :, 1].T[:, None, :], shape).reshape(len(grids), -1)
        prior = _log_prior(alpha) + _log_prior(gamma)
        sums = _Sums(alpha, gamma, theta)
        for t in range(lengths[-1] if count else 0):
            sums.add(y[t], x[t])
            k = ends.get(t + 1)
            if k is not None:
                _, sse = sums.best(rank[k])
                cost = 0.5 * t * np.log(sse / scales[t] + 1e-12) - prior[rank[k]]
                at = int(np.argmin(cost))
                chosen[k] = alpha[rank[k], at], gamma[rank[k], at]
                if k + 1 < count:
                    sums.keep(int(rank[k + 1:].max()) + 1)
        width = 2 * (bounds[:, 1::2] - bounds[:, ::2]) / (points - 1)
        bounds[:, ::2], bounds[:, 1::2] = np.maximum(1e-4, chosen - width), np.minimum(1 - 1e-4, chosen + width)
    fits = []
    sums = _Sums(chosen[:, 0], chosen[:, 1], theta)
    for t in range(lengths[-1] if count else 0):
        sums.add(y[t], x[t])
        k = ends.get(t + 1)
        if k is not None:
            beta, sse = sums.best(k)
            state = [part[0, k] - beta * part[1, k] for part in (sums.level, sums.slope)]
            fits.append(Fit(*map(float, (*chosen[k], theta, beta, np.sqrt(sse / t) if t else 0.0, *state)), np.empty(0)))
    return fits


def fixed(y, alpha: float, gamma: float, theta: float) -> Fit:
    """The recursion with given weights (no fitting)."""
    y = np.asarray(y, dtype=float)
    fits, level, slope = run(y, alpha, gamma, theta)
    resid = (y - fits)[1:]
    sigma = float(np.sqrt(np.mean(resid ** 2))) if len(resid) else 0.0
    return Fit(alpha, gamma, theta, 0.0, sigma, float(level), float(slope), fits)


def _paths(noise: np.ndarray, level, slope, alpha, gamma, theta: float, beta, x_future: np.ndarray) -> np.ndarray:
    """Future values with ``noise`` (paths, horizon) fed back through the recursion; the other
    parameters are numbers or hold one value per path."""
    sims = np.empty_like(noise)
    for h in range(noise.shape[1]):
        f = level + theta * slope
        y_sim = f + noise[:, h]
        sims[:, h] = y_sim + beta * x_future[h]
        new_level = alpha * y_sim + (1 - alpha) * f
        slope = gamma * (new_level - level) + (1 - gamma) * theta * slope
        level = new_level
    return sims


def simulate(fit: Fit, horizon: int, paths: int, seed: int, x_future=None) -> np.ndarray:
    """``paths`` simulated future paths (Gaussian noise with the fit's scale, fed back
    through the recursion), shape (paths, horizon).

    Draws come in antithetic pairs, so the simulated values are symmetric about the
    point forecast.
    """
    half = np.random.default_rng(seed).standard_normal((paths // 2, horizon)) * fit.sigma
    noise = np.concatenate([half, -half] + ([np.zeros((1, horizon))] if paths % 2 else []))
    xf = np.zeros(horizon) if x_future is None else np.asarray(x_future, dtype=float)
    return _paths(noise, fit.level, fit.slope, fit.alpha, fit.gamma, fit.theta, fit.beta, xf)


def band(values: np.ndarray, point, q=(5.0, 95.0)) -> tuple[np.ndarray, np.ndarray]:
    """Percentiles of simulated ``values`` over paths, always containing ``point``."""
    lower, upper = np.percentile(values, q, axis=0)
    return np.minimum(lower, point), np.maximum(upper, point)


def _sse(y: list, x: list, alpha: float, gamma: float, theta: float, beta: float) -> float:
    """Sum of squared one-step errors after the first row, on plain floats (the
    sampler evaluates it thousands of times per chain)."""
    level, slope, total = y[0] - beta * x[0], 0.0, 0.0
    for t in range(len(y)):
        f = level + theta * slope
        if t:
            total += (y[t] - f - beta * x[t]) ** 2
        new_level = alpha * (y[t] - beta * x[t]) + (1 - alpha) * f
        slope = gamma * (new_level - level) + (1 - gamma) * theta * slope
        level = new_level
    return total


def _log_post(y, x, alpha, gamma, theta, beta, log_sigma):
    if not (0 < alpha < 1 and 0 < gamma < 1):
        return -math.inf
    n = len(y) - 1
    sigma = math.exp(log_sigma)
    # The least error, a millionth of the series' scale, bounds sigma on a series that never changes.
    ll = -n * log_sigma - 0.5 * (_sse(y, x, alpha, gamma, theta, beta) + n * 1e-12) / sigma ** 2
    prior = math.log(alpha) + math.log1p(-alpha) + math.log(gamma) + math.log1p(-gamma)
    prior += -0.5 * (beta / BETA_PRIOR_SD) ** 2
    return ll + prior


def sample_posterior(y, theta: float, x=None, warmup: int = 2000, draws: int = 1000,
                     seed: int = 0) -> dict[str, np.ndarray]:
    """Random-walk Metropolis draws of (alpha, gamma, beta, obs_sigma) for one chain.

    Starts at the MAP fit; step sizes adapt during warm-up towards a 0.2-0.4
    acceptance rate and are then frozen.  Returns ``draws`` kept samples.
    """
    y = np.asarray(y, dtype=float)
    x_arr = None if x is None else np.asarray(x, dtype=float)
    # One prior for series of any size: the chain runs on the series in units of its own scale.
    unit = float(np.sqrt(np.mean(y ** 2))) or 1.0
    y = y / unit
    use_beta = x_arr is not None and np.any(x_arr)
    start = fit_map(y, theta, x_arr)
    rng = np.random.default_rng(seed)
    state = np.array([start.alpha, start.gamma, start.beta if use_beta else 0.0,
                      math.log(max(start.sigma, 1e-6))])
    scale_y = max(float(np.std(y)), 1e-3)
    steps = np.array([0.05, 0.05, 0.1 * scale_y if use_beta else 0.0, 0.1])
    # Spread chains: jitter the start within the prior's support.
    state[:2] = np.clip(state[:2] + rng.normal(0, 0.05, 2), 0.01, 0.99)
    y_list = [float(v) for v in y]
    x_list = [float(v) for v in x_arr] if x_arr is not None else [0.0] * len(y_list)
    current = _log_post(y_list, x_list, state[0], state[1], theta, state[2], state[3])
    kept = np.empty((draws, 4))
    accepted = 0
    for it in range(warmup + draws):
        proposal = state + rng.standard_normal(4) * steps
        cand = _log_post(y_list, x_list, proposal[0], proposal[1], theta, proposal[2], proposal[3])
        if math.log(rng.random()) < cand - current:
            state, current = proposal, cand
            accepted += 1
        if it < warmup and (it + 1) % 100 == 0:
            rate = accepted / 100
            steps *= 1.3 if rate > 0.4 else (0.7 if rate < 0.2 else 1.0)
            accepted = 0
        if it >= warmup:
            kept[it - warmup] = state
    return {"alpha": kept[:, 0], "gamma": kept[:, 1], "beta": kept[:, 2] * unit,
            "obs_sigma": np.exp(kept[:, 3]) * unit}


def draw_forecasts(y, theta: float, samples: dict[str, np.ndarray], horizon: int,
                   x=None, x_future=None) -> np.ndarray:
    """Point forecasts of every posterior draw, shape (draws, horizon)."""
    y = np.asarray(y, dtype=float)
    _, level, slope = run(y, samples["alpha"], samples["gamma"], theta, x, samples["beta"])
    steps = damped_steps(theta, horizon)
    xf = np.zeros(horizon) if x_future is None else np.asarray(x_future, dtype=float)
    return level[:, None] + steps[None, :] * slope[:, None] + samples["beta"][:, None] * xf[None, :]


def simulate_draws(y, theta: float, samples: dict[str, np.ndarray], horizon: int, seed: int,
                   x=None, x_future=None) -> np.ndarray:
    """Two simulated future paths of every posterior draw, with opposite noise, shape
    (2 * draws, horizon): they carry both the spread of the draws and the noise."""
    _, level, slope = run(y, samples["alpha"], samples["gamma"], theta, x, samples["beta"])
    noise = np.random.default_rng(seed).standard_normal((len(level), horizon)) * samples["obs_sigma"][:, None]
    xf = np.zeros(horizon) if x_future is None else np.asarray(x_future, dtype=float)
    return np.concatenate([_paths(signed, level, slope, samples["alpha"], samples["gamma"], theta,
                                  samples["beta"], xf) for signed in (noise, -noise)])
