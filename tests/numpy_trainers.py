"""Brute-force NumPy versions of the three trainers, written from the update formulas.

Slow and single-machine on purpose: they loop over rounds, shards, steps and
batches exactly as the formulas read, for comparison with the Spark jobs on
small tables.
"""

import math

import numpy as np

from gradshard.functions.hashing import uniform_py


def loss_r(kind, m, y):
    if kind == "logistic":
        return np.maximum(m, 0) + np.log1p(np.exp(-np.abs(m))) - y * m, 1 / (1 + np.exp(-m)) - y
    if kind == "hinge":
        s = 2 * y - 1
        return np.maximum(0, 1 - s * m), np.where(s * m < 1, -s, 0.0)
    return (m - y) ** 2 / 2, m - y


def step(pen, w, g, eta, lam):
    if pen == "none":
        return w - eta * g
    if pen == "l2":
        return (1 - eta * lam) * w - eta * g
    v = w - eta * g
    return np.sign(v) * np.maximum(0, np.abs(v) - eta * lam)


def penalty(pen, w, lam):
    if pen == "none":
        return 0.0
    if pen == "l2":
        return lam * float(w @ w) / 2
    return lam * float(np.abs(w).sum())


def keep(salt, ids, f):
    if f >= 1:
        return np.ones(len(ids), dtype=bool)
    return np.array([uniform_py(salt, int(i)) <= f for i in ids])


def sync(X, y, ids, loss, pen="none", lam=0.0, alpha=1.0, T=10, f=1.0, salt="42", w0=None):
    n = len(y)
    w = np.zeros(X.shape[1]) if w0 is None else np.array(w0, dtype=float)
    hist = []
    for i in range(1, T + 1):
        s = keep(f"{salt}:{i}", ids, f)
        lo, r = loss_r(loss, X[s] @ w, y[s])
        hist.append(lo.sum() / (n * f) + penalty(pen, w, lam))
        w = step(pen, w, X[s].T @ r / (n * f), alpha / math.sqrt(i), lam)
    return w, hist


def local(X, y, ids, loss, pen="none", lam=0.0, alpha=1.0, T=10, f=1.0, P=2, K=1, salt="42", clock="reference", w0=None):
    n = len(y)
    w = np.zeros(X.shape[1]) if w0 is None else np.array(w0, dtype=float)
    shard = ids % P
    used = sorted(set(shard.tolist()))
    c = n * f / len(used)
    hist = []
    for i in range(1, T + 1):
        models, terms = [], []
        for p in used:
            v = w.copy()
            for j in range(1, K + 1):
                s = (shard == p) & keep(f"{salt}:{i}:{j}", ids, f)
                lo, r = loss_r(loss, X[s] @ v, y[s])
                terms.append(lo.sum() / c + penalty(pen, v, lam))
                t = (i - 1) * K + j if clock == "steps" else (i - 1) + T + j
                v = step(pen, v, X[s].T @ r / c, alpha / math.sqrt(t), lam)
            models.append(v)
        w = np.mean(models, axis=0)
        hist.append(float(np.mean(terms)))
    return w, hist


def tiny(X, y, ids, loss, pen="none", lam=0.0, alpha=1.0, T=10, f=1.0, P=2, K=1, B=20, salt="42",
         clock="reference", refresh=False, w0=None):
    w = np.zeros(X.shape[1]) if w0 is None else np.array(w0, dtype=float)
    shard = ids % P
    hist = []
    for i in range(1, T + 1):
        s_all = keep(f"{salt}:{i}", ids, f)
        shard_models, shard_losses = [], []
        for p in sorted(set(shard.tolist())):
            rows = np.where((shard == p) & s_all)[0]
            if len(rows) == 0:
                continue
            rows = rows[np.argsort(ids[rows])]
            models, losses = [], []
            for b0 in range(0, len(rows), B):
                b = rows[b0:b0 + B]
                lo, r = loss_r(loss, X[b] @ w, y[b])
                g = X[b].T @ r / len(b)
                v = w.copy()
                for j in range(1, K + 1):
                    if refresh:
                        g = X[b].T @ loss_r(loss, X[b] @ v, y[b])[1] / len(b)
                    t = (i - 1) * K + j if clock == "steps" else i * T
                    v = step(pen, v, g, alpha / math.sqrt(t), lam)
                models.append(v)
                losses.append(lo.mean())
            shard_models.append(np.mean(models, axis=0))
            shard_losses.append(np.mean(losses))
        if not shard_models:
            hist.append(None)
            continue
        hist.append(float(np.mean(shard_losses)) + penalty(pen, w, lam))
        w = np.mean(shard_models, axis=0)
    return w, hist
