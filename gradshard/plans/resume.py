"""Training state saved after every round, so a stopped job resumes where it was.

The state of all runs after round ``i`` (weights and the history so far) is
written as one new version of a table in the store; a version counts only
once committed, so a job stopped while writing resumes from the previous
round.  Rounds are never repeated in the history.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from gradshard.sources.store import TableStore

STATE_SCHEMA = (
    "key bigint, done int, w array<double>, "
    "history array<struct<round:int, loss:double, penalty:double, objective:double>>"
)


class RoundState:
    """Per-round save and load of a fit's weights and history."""

    def __init__(self, spark: SparkSession, store: TableStore, name: str = "state"):
        self.spark = spark
        self.store = store
        self.name = name

    def load(self):
        df = self.store.read(self.name)
        if df is None:
            return None
        rows = df.collect()
        if not rows:
            return None
        done = min(r["done"] for r in rows)
        weights = {r["key"]: np.array(r["w"], dtype=float) for r in rows}
        history = [
            (r["key"], h["round"], h["loss"], h["penalty"], h["objective"])
            for r in rows for h in r["history"] if h["round"] <= done
        ]
        return done, weights, sorted(history, key=lambda t: (t[1], t[0]))

    def save(self, done: int, weights: dict, history: list) -> None:
        per_key: dict[int, list] = {}
        for k, i, lo, pe, ob in history:
            per_key.setdefault(k, []).append((int(i), _f(lo), _f(pe), _f(ob)))
        rows = [(int(k), int(done), [float(x) for x in w], per_key.get(k, [])) for k, w in weights.items()]
        self.store.write(self.name, self.spark.createDataFrame(rows, STATE_SCHEMA))


def _f(x):
    return None if x is None else float(x)
