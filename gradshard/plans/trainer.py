"""The round loop shared by the three training strategies.

Many independent runs (one per dataset, or one per requested setting) are
trained together: rows are stored once per dataset, and every round is a single
Spark job that carries the current weights of all active runs to the rows and
returns sums (per run, or per run and shard).  The update rule is applied to those
few vectors on the driver.  No training row leaves the executors.

Per round ``i`` (``eta_t = alpha / sqrt(t)``, ``U`` the update rule, ``R`` its
penalty, ``n`` the run's rows, ``f`` the fraction):

* sync: ``S = {u(salt:i, id) <= f}``; ``g = Σ_S r·x / (n·f)``;
  ``history_i = Σ_S loss / (n·f) + R(w)``; ``w = U(w, g, eta_i)``.
* local: every non-empty shard starts at ``v = w`` and for ``j = 1..K`` takes
  ``v = U(v, Σ_S r·x / c, eta_t)`` with ``S = {u(salt:i:j, id) <= f}``,
  ``c = n·f / P'`` (``P'`` non-empty shards) and ``t = (i-1)+T+j`` (or
  ``(i-1)·K+j`` with the ``steps`` clock); ``w`` is the plain mean of the shard
  models.  A local step is one sum per shard, so a shard is never gathered into
  one task.
* tiny_batch: every batch of B consecutive sampled rows (by id, per shard)
  gets ``g_b`` = mean ``r·x`` at the shared ``w`` and ``v_j = U(v_{j-1}, g_b,
  eta_t)`` with ``t = i·T`` (or ``(i-1)·K+j``); the shard model is the plain
  mean of the batch models ``v_K`` and ``w`` the plain mean over shards with a
  non-empty sample.  With ``refresh_gradient`` each step recomputes the batch
  gradient at ``v_{j-1}``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradshard.functions.hashing import uniform_py
from gradshard.functions.losses import Loss, get_loss
from gradshard.functions.updaters import Updater, get_updater
from gradshard.operators.sharding import in_sample, number_batches, shard_of
from gradshard.plans.blocks import Block, RowBlocks, Shape, row_struct

TRAINERS = ("sync", "local", "tiny_batch")
CLOCKS = ("reference", "steps")
#: Shards whose models are applied to a whole block together.
SHARDS_AT_ONCE = 8


@dataclass
class RunSpec:
    """Settings of one training run over the rows of one dataset.

    Rows may be dealt to parts by a column `part`.  A run then uses all of them,
    only those of `only_part`, or all but those of `left_out_part`; with
    `shard_by_part` the parts are the shards of local training.
    """

    key: int
    dataset_id: int
    n_features: int
    loss: str | Loss = "logistic"
    penalty: str | Updater = "none"
    reg_param: float = 0.0
    step_size: float = 1.0
    rounds: int = 100
    fraction: float = 1.0
    local_steps: int = 1
    batch_size: int = 20
    num_shards: int = 2
    salt: str = "42"
    clock: str = "reference"
    refresh_gradient: bool = False
    fit_intercept: bool = False
    initial: np.ndarray | None = None
    only_part: int | None = None
    left_out_part: int | None = None
    shard_by_part: bool = False

    @property
    def d(self) -> int:
        return self.n_features + (1 if self.fit_intercept else 0)

    def eta(self, t: float) -> float:
        return self.step_size / math.sqrt(t)

    def uses(self, part: int, held_out: bool = False) -> bool:
        """Whether rows of a part are trained on; with `held_out`, whether they are left out."""
        if self.left_out_part is not None:
            return (part == self.left_out_part) == held_out
        return not held_out and self.only_part in (None, part)

    def margins(self, x: np.ndarray, w: np.ndarray) -> np.ndarray:
        return w[0] + x @ w[1:] if self.fit_intercept else x @ w

    def shards(self, block: Block) -> list[tuple[int, np.ndarray]]:
        """The rows of a block by shard."""
        if self.shard_by_part:
            return [(block.part, np.arange(len(block.labels)))]
        shard = block.ids % self.num_shards
        return [(p, np.flatnonzero(shard == p)) for p in np.unique(shard).tolist()]

    def gradient(self, x: np.ndarray, r: np.ndarray) -> np.ndarray:
        """Sum of r·x, the intercept's constant 1 first."""
        return np.r_[r.sum(), r @ x] if self.fit_intercept else r @ x


@dataclass
class FitResult:
    """Weights and per-round history of every run of one fit."""

    trainer: str
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    history: list[tuple[int, int, float | None, float | None, float | None]] = field(default_factory=list)
    passes: dict[int, int] = field(default_factory=dict)
    sampled: dict[tuple[int, int], int] = field(default_factory=dict)
    final_loss: dict[int, float] = field(default_factory=dict)
    runs: dict[int, RunSpec] = field(default_factory=dict)
    #: Objective of the shared weights before each round, by (run, round); known where every row is used.
    shared: dict[tuple[int, int], float] = field(default_factory=dict)
    path: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def final_penalty(self, key: int) -> float:
        spec = self.runs[key]
        return get_updater(spec.penalty).penalty(self.weights[key], spec.reg_param)

    def last_history(self, key: int) -> float | None:
        rows = [h for h in self.history if h[0] == key]
        return rows[-1][4] if rows else None

    def weights_frame(self, spark: SparkSession, key_name: str = "run_key") -> DataFrame:
        rows = [(int(k), int(i), float(v) + 0.0) for k, w in sorted(self.weights.items()) for i, v in enumerate(w)]
        schema = T.StructType(
            [
                T.StructField(key_name, T.LongType(), False),
                T.StructField("feature_idx", T.IntegerType(), False),
                T.StructField("weight", T.DoubleType(), False),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def history_frame(self, spark: SparkSession, key_name: str = "run_key") -> DataFrame:
        schema = T.StructType(
            [
                T.StructField(key_name, T.LongType(), False),
                T.StructField("round", T.IntegerType(), False),
                T.StructField("loss", T.DoubleType(), True),
                T.StructField("penalty", T.DoubleType(), True),
                T.StructField("objective", T.DoubleType(), True),
            ]
        )
        rows = [(int(k), int(r), _f(lo), _f(pe), _f(ob)) for k, r, lo, pe, ob in self.history]
        return spark.createDataFrame(rows, schema)


def _f(x):
    return None if x is None else float(x)


@dataclass(frozen=True)
class Measure:
    """Rows scored, their summed loss, those whose class is right, and the sum of their labels."""

    rows: int
    loss: float
    hits: int
    labels: float


def validate_run(spec: RunSpec, trainer: str) -> None:
    """Raise ``ValueError`` for settings the trainers cannot run."""
    if trainer not in TRAINERS:
        raise ValueError(f"unknown trainer {trainer!r}")
    if get_loss(spec.loss).numpy is None:
        raise ValueError("training needs the NumPy form of a loss")
    get_updater(spec.penalty)
    if spec.step_size is None or not spec.step_size > 0:
        raise ValueError("step_size must be positive")
    if spec.rounds is None or spec.rounds < 0:
        raise ValueError("rounds must be at least 0")
    if spec.reg_param is None or spec.reg_param < 0:
        raise ValueError("reg_param must be non-negative")
    if spec.fraction is None or not 0.0 < spec.fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    if trainer in ("local", "tiny_batch") and (spec.local_steps is None or spec.local_steps < 1):
        raise ValueError("local_steps must be at least 1")
    if trainer == "tiny_batch" and (spec.batch_size is None or spec.batch_size < 1):
        raise ValueError("batch_size must be at least 1")
    if spec.num_shards is None or spec.num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    if spec.clock not in CLOCKS:
        raise ValueError(f"unknown clock {spec.clock!r}")
    if spec.n_features is None or spec.n_features < 1:
        raise ValueError("n_features must be at least 1")
    if spec.initial is not None and len(spec.initial) != spec.d:
        raise ValueError(f"initial weights of run {spec.key} have length {len(spec.initial)}, expected {spec.d}")
    if trainer == "tiny_batch" and spec.shard_by_part:
        raise ValueError("tiny batches are cut from shards by id")


class Trainer:
    """Fits a set of runs with one strategy over one clean training table.

    ``rows`` has (id, dataset_id, label, features) and, where runs name parts,
    part.  Rows are packed and checked once; runs of one dataset share them.  With
    ``empty_runs``, runs without rows keep their starting weights.

    Sparse rows have indices and values instead of features.  ``indices`` then
    holds each dataset's indices in ascending order; weights follow that order.
    ``keep_path`` keeps the weights before every synchronous round in the result.
    ``packed`` are the blocks of another trainer over the same rows, which closes
    them; its losses must ask at least as much of the labels.
    """

    def __init__(self, rows: DataFrame, runs: list[RunSpec], trainer: str, state=None, stop_after: int | None = None, empty_runs: bool = False,
                 indices: dict[int, np.ndarray] | None = None, keep_path: bool = False, packed: RowBlocks | None = None):
        if state is not None and trainer != "sync":
            raise ValueError("saving state each round is supported for the sync trainer")
        if empty_runs and trainer != "sync":
            raise ValueError("runs without rows are supported for the sync trainer")
        if not runs:
            raise ValueError("no runs to fit")
        if len({r.key for r in runs}) != len(runs):
            raise ValueError("run keys must be unique")
        for r in runs:
            validate_run(r, trainer)
            if r.n_features != next(o.n_features for o in runs if o.dataset_id == r.dataset_id):
                raise ValueError(f"runs of dataset {r.dataset_id} differ in their number of features")
        self.indices, self.keep_path = indices or {}, keep_path
        if indices and trainer == "tiny_batch" and any(r.fit_intercept or not get_updater(r.penalty).by_entry for r in runs):
            raise ValueError("tiny batches of sparse rows need a rule that works on single weights, and no intercept")
        self.state, self.stop_after, self.empty_runs = state, stop_after, empty_runs
        self.rows, self.trainer = rows, trainer
        self.runs = {r.key: r for r in runs}
        self.n: dict[int, int] = {}
        self.shards: dict[int, list[int]] = {}
        self.packed = packed
        self._blocks: RowBlocks | None = None

    # -- rows ----------------------------------------------------------------

    def blocks(self) -> RowBlocks:
        """The packed rows; counts and checks them on the first call."""
        if self._blocks is not None:
            return self._blocks
        blocks = self.packed or RowBlocks(self.rows, self._shapes())
        self._blocks = blocks
        for dataset, bad in blocks.bad_rows().items():
            raise ValueError(f"dataset {dataset} has {bad} rows with null, NaN, ragged or badly coded values")
        counted = blocks.sums(self.work(lambda s, block: [(p, np.array([float(len(rows))])) for p, rows in s.shards(block)]), len(self.runs))
        for (key, shard), rows in sorted(counted.items()):
            self.n[key] = self.n.get(key, 0) + int(rows[0])
            self.shards.setdefault(key, []).append(shard)
        for key in self.runs:
            if not self.n.setdefault(key, 0) and not self.empty_runs:
                raise ValueError(f"run {key} has no training rows")
        return blocks

    def _shapes(self) -> dict[int, Shape]:
        binary = {s.dataset_id for s in self.runs.values() if get_loss(s.loss).binary}
        return {s.dataset_id: Shape(s.n_features, s.dataset_id in binary, self.indices.get(s.dataset_id)) for s in self.runs.values()}

    def work(self, of, keys: Iterable[int] | None = None, held_out: bool = False):
        """Work on blocks: `of(run, block)` gives (shard, vector) for the given runs of the block's dataset and part."""
        by_dataset: dict[int, list[RunSpec]] = {}
        for k in self.runs if keys is None else keys:
            by_dataset.setdefault(self.runs[k].dataset_id, []).append(self.runs[k])

        def work(block: Block) -> Iterator[tuple[int, int, np.ndarray]]:
            for spec in by_dataset.get(block.dataset_id, ()):
                if spec.uses(block.part, held_out):
                    for shard, vector in of(spec, block):
                        yield spec.key, shard, vector

        return work

    def close(self) -> None:
        if self._blocks is not None and self.packed is None:
            self._blocks.release()
        self._blocks = None

    # -- strategies ----------------------------------------------------------

    def fit(self, score_final: bool = False) -> FitResult:
        """Run every round; with ``score_final`` also score the returned weights on all rows."""
        try:
            res = {"sync": self._fit_sync, "local": self._fit_local, "tiny_batch": self._fit_tiny}[self.trainer]()
            res.runs = dict(self.runs)
            if score_final:
                res.final_loss = self.mean_loss(res.weights)
            return res
        finally:
            self.close()

    def measure(self, weights: dict[int, np.ndarray], held_out: bool = False) -> dict[int, Measure]:
        """Loss and hits of every run at the given weights, over the rows it trains on or those it leaves out."""

        def score(spec: RunSpec, block: Block) -> list[tuple[int, np.ndarray]]:
            m = spec.margins(block.x, weights[spec.key])
            loss = get_loss(spec.loss).numpy(m, block.labels)[0]
            return [(0, np.array([len(m), loss.sum(), ((m > 0) == block.labels).sum(), block.labels.sum()]))]

        sums = self.blocks().sums(self.work(score, weights, held_out), 4 * len(weights))
        return {key: Measure(int(s[0]), float(s[1]), int(s[2]), float(s[3])) for (key, _), s in sums.items()}

    def mean_loss(self, weights: dict[int, np.ndarray]) -> dict[int, float]:
        """Mean row loss of every run at the given weights."""
        return {key: m.loss / m.rows for key, m in self.measure(weights).items()}

    def _gradients(self, v: dict[int, dict[int, np.ndarray]], step: str) -> dict[tuple[int, int], tuple[np.ndarray, float, int]]:
        """Per run and shard: the sum of r·x, the loss and the number of sampled rows at the shard's weights."""

        whole = self.trainer == "sync"

        def add(spec: RunSpec, block: Block) -> Iterator[tuple[int, np.ndarray]]:
            if spec.fraction < 1:
                drawn = [uniform_py(f"{spec.salt}:{step}", i) <= spec.fraction for i in block.ids.tolist()]
                block = block.take(np.array(drawn, bool))
            if not whole and not spec.shard_by_part and spec.num_shards <= SHARDS_AT_ONCE and isinstance(block.x, np.ndarray):
                yield from _shard_gradients(spec, block, v[spec.key])
                return
            for shard, rows in [(0, slice(None))] if whole else spec.shards(block):
                x, y = (block.x, block.labels) if whole else (block.x[rows], block.labels[rows])
                loss, r = get_loss(spec.loss).numpy(spec.margins(x, v[spec.key][shard]), y)
                yield shard, np.r_[spec.gradient(x, r), loss.sum(), len(y)]

        sums = self.blocks().sums(self.work(add, v), sum((self.runs[k].d + 2) * len(of) for k, of in v.items()))
        nothing = {(k, p): np.zeros(len(w) + 2) for k, of in v.items() for p, w in of.items()}
        return {at: (s[:-2], float(s[-2]), int(s[-1])) for at, s in (nothing | sums).items()}

    def largest_gradient(self, weights: dict[int, np.ndarray]) -> dict[int, float]:
        """The largest absolute entry of every run's mean gradient."""
        return {k: float(np.abs(g).max() / self.n[k]) for (k, _), (g, _, _) in self._gradients({k: {0: w} for k, w in weights.items()}, "1").items()}

    def start(self) -> dict[int, np.ndarray]:
        self.blocks()
        return {k: np.zeros(s.d) if s.initial is None else np.array(s.initial, dtype=float) for k, s in self.runs.items()}

    def _fit_sync(self) -> FitResult:
        w = self.start()
        last = max(s.rounds for s in self.runs.values())
        return self.descend(w, min(last, self.stop_after or last))

    def descend(self, start: dict[int, np.ndarray], rounds: int) -> FitResult:
        """Synchronous rounds of the runs that `start` gives weights for, from these weights."""
        res, w, first = FitResult("sync"), dict(start), 1
        if self.state is not None and (saved := self.state.load()) is not None:
            done, weights, history = saved
            w.update({k: v for k, v in weights.items() if k in w})
            res.history.extend(history)
            first = done + 1
        for i in range(first, rounds + 1):
            active = {k: {0: v} for k, v in w.items() if self.runs[k].rounds >= i and self.n[k]}
            for (k, _), (g, loss, rows) in sorted(self._gradients(active, str(i)).items()):
                s = self.runs[k]
                n, rule = self.n[k] * s.fraction, get_updater(s.penalty)
                penalty = rule.penalty(w[k], s.reg_param)
                res.sampled[k, i] = rows
                if self.keep_path:
                    res.path[k, i] = w[k]
                res.history.append((k, i, loss / n, penalty, loss / n + penalty))
                if s.fraction == 1:
                    res.shared[k, i] = loss / n + penalty
                w[k], _ = rule.step(w[k], g / n, s.eta(i), s.reg_param)
            if self.state is not None:
                self.state.save(i, w, res.history)
        res.weights = w
        res.passes = {k: self.runs[k].rounds for k in w}
        return res

    def _fit_local(self) -> FitResult:
        res, w = FitResult("local"), self.start()
        for i in range(1, max(s.rounds for s in self.runs.values()) + 1):
            active = [k for k, s in self.runs.items() if s.rounds >= i]
            v = {k: {p: w[k] for p in self.shards[k]} for k in active}
            terms: dict[int, list[tuple[float, float]]] = {k: [] for k in active}
            for j in range(1, max(self.runs[k].local_steps for k in active) + 1):
                stepping = {k: v[k] for k in active if self.runs[k].local_steps >= j}
                shared = dict.fromkeys(stepping, 0.0)
                for (k, p), (g, loss, _) in sorted(self._gradients(stepping, f"{i}:{j}").items()):
                    s = self.runs[k]
                    c, rule = self.n[k] * s.fraction / len(self.shards[k]), get_updater(s.penalty)
                    t = (i - 1) * s.local_steps + j if s.clock == "steps" else (i - 1) + s.rounds + j
                    terms[k].append((loss / c, rule.penalty(v[k][p], s.reg_param)))
                    shared[k] += loss / self.n[k]
                    v[k][p], _ = rule.step(v[k][p], g / c, s.eta(t), s.reg_param)
                if j == 1:
                    res.shared |= {(k, i): loss + terms[k][0][1] for k, loss in shared.items() if self.runs[k].fraction == 1}
            for k in active:
                w[k] = np.mean(list(v[k].values()), axis=0)
                loss, penalty = (float(m) for m in np.mean(terms[k], axis=0))
                res.history.append((k, i, loss, penalty, loss + penalty))
        res.weights = w
        res.passes = {k: s.rounds * s.local_steps for k, s in self.runs.items()}
        return res

    # -- tiny batches --------------------------------------------------------

    def _fit_tiny(self) -> FitResult:
        res, w = FitResult("tiny_batch"), self.start()
        # runs that cut a dataset into the same batches share them
        cuts: dict[tuple, int] = {}
        cut_of = {}
        for k, s in self.runs.items():
            sample = (s.fraction, s.salt) if s.fraction < 1 else (1.0, "")
            cut_of[k] = cuts.setdefault((s.dataset_id, s.only_part, s.left_out_part, s.num_shards, s.batch_size, *sample), len(cuts))
        sampled = any(s.fraction < 1 for s in self.runs.values())
        batches = None
        try:
            for i in range(1, max(s.rounds for s in self.runs.values()) + 1):
                if not sampled:
                    batches = self.blocks().cut_once(tuple(cuts), lambda: self._cut(cuts, 1))
                else:
                    if batches is not None:
                        batches.release()
                    batches = self._cut(cuts, i)
                sizes = batches.batch_counts()
                active = {k: w[k] for k, s in self.runs.items() if s.rounds >= i}
                by_cut: dict[int, list[int]] = {}
                for k in active:
                    by_cut.setdefault(cut_of[k], []).append(k)
                found = batches.sums(self._batch_models(by_cut, active, i, sizes), sum(len(v) + 2 for v in active.values()))
                for k in active:
                    s = self.runs[k]
                    penalty = get_updater(s.penalty).penalty(w[k], s.reg_param)
                    if (k, 0) not in found:
                        res.history.append((k, i, None, penalty, None))
                        continue
                    loss, total = found[k, 0][-2:].tolist()
                    res.history.append((k, i, loss, penalty, loss + penalty))
                    if s.fraction == 1:
                        res.shared[k, i] = total / self.n[k] + penalty
                    w[k] = found[k, 0][:-2]
        finally:
            if sampled and batches is not None:
                batches.release()
        res.weights = w
        res.passes = {k: s.rounds for k, s in self.runs.items()}
        return res

    def _cut(self, cuts: dict[tuple, int], i: int) -> RowBlocks:
        """The tiny batches of round i, one set for each cut."""
        spark = self.rows.sparkSession
        of = spark.createDataFrame([(cut, *key) for key, cut in cuts.items()], "cut long, dataset_id long, only long, left_out long, P int, B int, f double, salt string")
        part = F.col("part") if "part" in self.rows.columns else F.lit(0)
        # one row per run at most
        rows = self.rows.join(F.broadcast(of), "dataset_id").where(F.coalesce(part == F.col("only"), F.lit(True)) & F.coalesce(part != F.col("left_out"), F.lit(True)))
        kept = rows.where(in_sample(F.concat("salt", F.lit(f":{i}")), F.col("f"), F.col("id")))
        numbered = number_batches(kept.select("cut", shard_of(F.col("id"), F.col("P")).alias("shard"), "B", "id", row_struct(kept).alias("row")), ["cut", "shard"], F.col("B"))
        batches = numbered.groupBy(F.col("cut").alias("dataset_id"), F.col("shard").alias("part"), "batch").agg(F.collect_list("row").alias("row"))
        shapes = self._shapes()
        return RowBlocks.of_batches(batches, {cut: shapes[key[0]] for key, cut in cuts.items()})

    def _batch_models(self, by_cut: dict[int, list[int]], w: dict[int, np.ndarray], i: int, counts: dict[tuple[int, int], int]):
        """Per run: the mean over shards of the mean batch model after K steps and of the mean batch loss, and the sum of row losses.

        `counts` has the batches of every cut and shard, so that tasks add shares of the means and no shard needs a vector of its own.
        """
        specs = {cut: [self.runs[k] for k in keys] for cut, keys in by_cut.items()}
        shards = Counter(cut for cut, _ in counts)
        share = {(cut, shard): 1 / (n * shards[cut]) for (cut, shard), n in counts.items()}

        def work(block: Block) -> Iterator[tuple[int, int, np.ndarray]]:
            models = _dense_batch_models if isinstance(block.x, np.ndarray) else _sparse_batch_models
            sizes = np.diff(np.r_[block.starts, len(block.labels)])
            for s in specs.get(block.dataset_id, ()):
                etas = [s.eta((i - 1) * s.local_steps + j if s.clock == "steps" else i * s.rounds) for j in range(1, s.local_steps + 1)]
                loss, r = get_loss(s.loss).numpy(s.margins(block.x, w[s.key]), block.labels)
                part, of_row = share[block.dataset_id, block.part], 1 / np.repeat(sizes, sizes)
                if get_updater(s.penalty).linear and not s.refresh_gradient:
                    # steps of the sum are the sum of the batches' steps
                    total, g = len(sizes) * w[s.key], s.gradient(block.x, r * of_row)
                    for eta in etas:
                        total = get_updater(s.penalty).step(total, g, eta, s.reg_param)[0]
                else:
                    total = models(s, block, sizes, w[s.key], r, etas)
                yield s.key, 0, np.r_[total * part, (loss * of_row).sum() * part, loss.sum()]

        return work


def _shard_gradients(s: RunSpec, block: Block, v: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Gradient, loss and rows of every shard in a block, without copying the shards' rows apart."""
    shard, at, first = block.ids % s.num_shards, np.arange(len(block.labels)), int(s.fit_intercept)
    models = np.zeros((s.num_shards, s.d))
    models[list(v)] = list(v.values())
    with np.errstate(all="ignore"):
        m = (block.x @ models[:, first:].T)[at, shard] + (models[shard, 0] if first else 0.0)
    loss, r = get_loss(s.loss).numpy(m, block.labels)
    residuals = np.zeros((s.num_shards, len(r)))
    residuals[shard, at] = r
    sums = np.c_[residuals.sum(1)[:, None][:, :first], residuals @ block.x, np.bincount(shard, loss, s.num_shards), np.bincount(shard, minlength=s.num_shards)]
    yield from ((p, sums[p]) for p in np.flatnonzero(sums[:, -1]).tolist())


def _dense_batch_models(s: RunSpec, block: Block, sizes: np.ndarray, w: np.ndarray, r: np.ndarray, etas: list[float]) -> np.ndarray:
    """Sum of the batch models after a step for each eta."""
    x = np.c_[np.ones(len(block.x)), block.x] if s.fit_intercept else block.x
    gradient = lambda r: np.add.reduceat(r[:, None] * x, block.starts, axis=0) / sizes[:, None]
    g, v = gradient(r), np.tile(w, (len(sizes), 1))
    for j, eta in enumerate(etas):
        if s.refresh_gradient and j:
            g = gradient(get_loss(s.loss).numpy((x * np.repeat(v, sizes, axis=0)).sum(1), block.labels)[1])
        v = get_updater(s.penalty).step_each(v, g, eta, s.reg_param)
    return v.sum(0)


def _sparse_batch_models(s: RunSpec, block: Block, sizes: np.ndarray, w: np.ndarray, r: np.ndarray, etas: list[float]) -> np.ndarray:
    """The same for sparse rows: only the weights of indices that occur in a batch differ from those of a batch without rows."""
    x, rule = block.x, get_updater(s.penalty)
    batch = np.repeat(np.arange(len(sizes)), sizes)[x.rows]
    pairs, pair = np.unique(batch * x.shape[1] + x.columns, return_inverse=True)
    column, size = pairs % x.shape[1], sizes[pairs // x.shape[1]]
    gradient = lambda r: np.bincount(pair, x.values * r[x.rows], len(pairs)) / size
    g, v, untouched = gradient(r), w[column], w
    for j, eta in enumerate(etas):
        if s.refresh_gradient and j:
            g = gradient(get_loss(s.loss).numpy(np.bincount(x.rows, x.values * v[pair], x.shape[0]), block.labels)[1])
        v = rule.step(v, g, eta, s.reg_param)[0]
        untouched = rule.step(untouched, np.zeros(len(w)), eta, s.reg_param)[0]
    return len(sizes) * untouched + np.bincount(column, v - untouched[column], len(w))


# Reference SQL (DuckDB) for synchronous full-batch descent from zero, rounds unrolled.
def sync_descent_sql(rows_sql: str, loss: str, penalty: str, reg_param: float, rounds: int, step_size: float = 1.0) -> str:
    """``rows_sql`` yields long-form rows (ds, id, y, k, x); returns (dataset_id, feature_idx, weight)."""
    resid = {
        "logistic": "1 / (1 + exp(-m)) - y",
        "hinge": "CASE WHEN (2 * y - 1) * m < 1 THEN -(2 * y - 1) ELSE 0.0 END",
        "squared": "m - y",
    }[loss]
    lam = float(reg_param)

    def update(eta: float) -> str:
        if penalty == "l2":
            return f"(1 - {eta!r} * {lam!r}) * w - {eta!r} * g"
        if penalty == "l1":
            return f"sign(w - {eta!r} * g) * greatest(abs(w - {eta!r} * g) - {eta!r} * {lam!r}, 0)"
        return f"w - {eta!r} * g"

    ctes = [
        f"r AS MATERIALIZED ({rows_sql})",
        "n AS MATERIALIZED (SELECT ds, count(DISTINCT id) AS n FROM r GROUP BY ds)",
        "w0 AS MATERIALIZED (SELECT DISTINCT ds, k, 0.0 AS w FROM r)",
    ]
    for i in range(1, rounds + 1):
        eta = step_size / (i ** 0.5)
        ctes.append(
            f"m{i} AS MATERIALIZED (SELECT r.ds, r.id, any_value(r.y) AS yy, sum(r.x * w.w) AS m "
            f"FROM r JOIN w{i - 1} w USING (ds, k) GROUP BY r.ds, r.id)"
        )
        ctes.append(
            f"g{i} AS MATERIALIZED (SELECT r.ds, r.k, sum(({resid.replace('y', 'yy')}) * r.x) / any_value(n.n) AS g "
            f"FROM r JOIN m{i} USING (ds, id) JOIN n USING (ds) GROUP BY r.ds, r.k)"
        )
        ctes.append(f"w{i} AS MATERIALIZED (SELECT ds, k, {update(eta)} AS w FROM w{i - 1} JOIN g{i} USING (ds, k))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT ds AS dataset_id, CAST(k AS INTEGER) AS feature_idx, w + 0.0 AS weight FROM w{rounds}"
