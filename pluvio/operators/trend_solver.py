"""NumPy solver for the changepoint trend model, batched over many series.

Kept free of Spark and of other package imports: it is shipped to executors by
value, so workers need only NumPy and pandas installed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_CHUNK = 512


def changepoint_positions(n: int, n_changepoints: int = 25, changepoint_range: float = 0.8) -> np.ndarray:
    """Row indices of the changepoints among `n` sorted training rows."""
    hist = int(np.floor(n * changepoint_range))
    s = min(n_changepoints, hist - 1)
    if s <= 0:
        return np.zeros(0, dtype=int)
    return np.linspace(0, hist - 1, s + 1).round().astype(int)[1:]


def _design(t: np.ndarray, mask: np.ndarray, cp: np.ndarray, cpmask: np.ndarray) -> np.ndarray:
    """Batched design matrix (B, N, 2 + S): t, 1, hinge columns; zero on padding."""
    x = np.empty((*t.shape, 2 + cp.shape[1]))
    x[:, :, 0], x[:, :, 1] = t, 1.0
    hinge = x[:, :, 2:]
    np.maximum(np.subtract(t[:, :, None], cp[:, None, :], out=hinge), 0.0, out=hinge)
    hinge *= cpmask[:, None, :]
    x *= mask[:, :, None]
    return x


def _face_minimum(a: np.ndarray, c: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Minimiser of 0.5 b'Ab - c'b over the `free` coefficients of each series, the others being 0."""
    width = max(int(free.sum(axis=1).max()), 1)
    at = np.argsort(~free, axis=1, kind="stable")[:, :width]
    own = np.take_along_axis(free, at, axis=1)
    i = np.arange(len(a))[:, None]
    small = a[i[:, :, None], at[:, :, None], at[:, None, :]] * (own[:, :, None] & own[:, None, :])
    small[:, np.arange(width), np.arange(width)] += ~own
    out = np.zeros(c.shape)
    out[i, at] = np.linalg.solve(small, (c[i, at] * own)[:, :, None])[:, :, 0]
    return out


def fit_arrays(
    t: np.ndarray,
    y: np.ndarray,
    mask: np.ndarray,
    cp: np.ndarray,
    cpmask: np.ndarray,
    tau: float = 0.5,
    max_outer: int = 2000,
    max_steps: int = 20_000,
) -> dict[str, np.ndarray]:
    """Fit a batch of padded series at once.

    t, y, mask: (B, N) scaled times, scaled values and a 0/1 validity mask.
    cp, cpmask: (B, S) changepoints and their validity. Returns k, m, delta,
    sigma, the objective and a converged flag per series.

    For a given noise, few slope changes differ from 0. Each step solves for those
    alone, then drops the first that would change its sign, or else takes in the
    one that lowers the objective fastest. Where none would, the coefficients are exact
    and the noise is updated from them.
    """
    b, _ = t.shape
    s = cp.shape[1]
    p = 2 + s
    x = _design(t, mask, cp, cpmask)
    gram = x.transpose(0, 2, 1) @ x
    xty = np.einsum("bnp,bn->bp", x, y * mask)
    n = mask.sum(axis=1)
    yy = np.einsum("bn,bn->b", y * mask, y * mask)
    delta_mask = np.concatenate([np.zeros((b, 2)), cpmask], axis=1)

    def rss_of(beta: np.ndarray, at: np.ndarray) -> np.ndarray:
        fitted = (gram[at] @ beta[:, :, None])[:, :, 0]
        return np.maximum(yy[at] + np.einsum("bp,bp->b", beta, fitted - 2.0 * xty[at]), 0.0)

    # Start from the straight line through the data.
    line = np.linalg.solve(gram[:, :2, :2] + 1e-12 * np.eye(2), xty[:, :2, None])[:, :, 0]
    z = np.zeros((b, p))
    z[:, :2] = line
    act = np.arange(b)
    sigma2 = np.maximum(rss_of(z, act) / np.maximum(n, 1.0), 1e-10)
    sign = np.zeros((b, p))  # of the slope changes that differ from 0
    barred = np.zeros((b, p), dtype=bool)  # taken in and dropped at once: their gain is below rounding
    updates = np.zeros(b, dtype=int)
    converged = np.zeros(b, dtype=bool)
    for _ in range(max_steps):
        s2 = sigma2[act]
        # Multiplying the objective by sigma^2 gives weight sigma^2 / tau on |delta|.
        l1 = s2 / tau
        a = gram[act]
        a[:, [0, 1], [0, 1]] += s2[:, None] / 25.0
        old, sgn = z[act], sign[act]
        free = sgn != 0
        free[:, :2] = True
        new = _face_minimum(a, xty[act] - l1[:, None] * sgn, free)
        crossing = (sgn != 0) & (new * sgn <= 0)
        reach = np.where(crossing, np.abs(old) / np.maximum(np.abs(old) + np.abs(new), 1e-300), np.inf)
        first = reach.argmin(axis=1)
        far = reach.min(axis=1)
        turned = np.flatnonzero(far < np.inf)
        new[turned] = old[turned] + far[turned, None] * (new[turned] - old[turned])
        new[turned, first[turned]] = 0.0
        sign[act[turned], first[turned]] = 0.0
        barred[act[turned], first[turned]] = far[turned] == 0
        z[act] = new

        pull = xty[act] - (a @ new[:, :, None])[:, :, 0]
        excess = np.where(free | barred[act] | (delta_mask[act] == 0), 0.0, np.abs(pull) - l1[:, None] * (1 + 1e-9) - 1e-14 * n[act, None])
        excess[turned] = 0.0
        steepest = excess.argmax(axis=1)
        grows = excess[np.arange(len(act)), steepest] > 0
        sign[act[grows], steepest[grows]] = np.sign(pull[grows, steepest[grows]])

        exact = ~grows
        exact[turned] = False
        at = act[exact]
        rss = rss_of(z[at], at)
        new_s2 = np.maximum(2.0 * rss / (n[at] + np.sqrt(n[at] * n[at] + 16.0 * rss)), 1e-10)
        change = np.abs(new_s2 - sigma2[at]) / sigma2[at]
        sigma2[at] = new_s2
        barred[at] = False
        updates[at] += 1
        converged[at] = change < 1e-5
        act = act[~converged[act] & (updates[act] < max_outer)]
        if len(act) == 0:
            break
    rss = rss_of(z, np.arange(b))
    sigma = np.sqrt(sigma2)
    objective = (
        rss / (2.0 * sigma2) + n * np.log(sigma) + 2.0 * sigma2
        + (z[:, 0] ** 2 + z[:, 1] ** 2) / 50.0 + np.sum(np.abs(z) * delta_mask, axis=1) / tau
    )
    return {
        "k": z[:, 0],
        "m": z[:, 1],
        "delta": z[:, 2:],
        "sigma": sigma,
        "objective": objective,
        "converged": converged,
    }


def fit_frame(pdf: pd.DataFrame, key_cols: list[str], n_cp: int, cp_range: float, tau: float) -> pd.DataFrame:
    """Fit every series row of a pandas batch; rows hold `days` and `y` arrays."""
    cols = [
        "n", "first_day", "last_day", "y_scale", "k", "m", "sigma",
        "changepoints", "deltas", "converged",
    ]
    positions: dict[int, np.ndarray] = {}
    parts = []
    for start in range(0, len(pdf), _CHUNK):
        part = pdf.iloc[start : start + _CHUNK]
        valid, series = [], []
        for i, (days, ys) in enumerate(zip(part["days"], part["y"])):
            d = np.asarray(days, dtype=np.int64)
            v = np.asarray(ys, dtype=np.float64)
            ok = ~np.isnan(v)
            d, v = d[ok], v[ok]
            order = np.argsort(d, kind="stable")
            d, v = d[order], v[order]
            if len(d) and d[0] != d[-1]:
                valid.append(i)
                series.append((d, v))
                if len(d) not in positions:
                    positions[len(d)] = changepoint_positions(len(d), n_cp, cp_range)
        if not valid:
            continue
        bsz = len(valid)
        nmax = max(len(d) for d, _ in series)
        smax = max(len(positions[len(d)]) for d, _ in series)
        t = np.zeros((bsz, nmax))
        y = np.zeros((bsz, nmax))
        mask = np.zeros((bsz, nmax))
        cp = np.zeros((bsz, smax))
        cpmask = np.zeros((bsz, smax))
        scales = np.ones(bsz)
        changepoints = []
        for j, (d, v) in enumerate(series):
            tt = (d - d[0]) / float(d[-1] - d[0])
            scale = float(np.abs(v).max())
            scales[j] = scale if scale > 0 else 1.0
            t[j, : len(d)] = tt
            y[j, : len(d)] = v / scales[j]
            mask[j, : len(d)] = 1.0
            at = tt[positions[len(d)]]
            cp[j, : len(at)] = at
            cpmask[j, : len(at)] = 1.0
            changepoints.append(at)
        fit = fit_arrays(t, y, mask, cp, cpmask, tau=tau)
        if not fit["converged"].all():
            raise RuntimeError(f"the trend fit of {int((~fit['converged']).sum())} series did not settle; nothing was forecast from unfinished fits")
        done = part[key_cols].iloc[valid].reset_index(drop=True)
        values = [
            [len(d) for d, _ in series], [int(d[0]) for d, _ in series], [int(d[-1]) for d, _ in series], scales, fit["k"], fit["m"], fit["sigma"],
            changepoints, [row[: len(at)] for row, at in zip(fit["delta"], changepoints)], fit["converged"],
        ]
        parts.append(done.assign(**{c: pd.Series(v, index=done.index) for c, v in zip(cols, values)}))
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=key_cols + cols)
