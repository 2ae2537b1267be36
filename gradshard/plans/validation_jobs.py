"""Jobs that choose and judge models on rows they were not trained on, or against the best attainable one."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.functions.hashing import uniform
from gradshard.plans.common import job_store, load_clean, task_run, weights_frame
from gradshard.plans.optimum import logistic_optimum
from gradshard.plans.trainer import Trainer

STEP_SIZES, REG_PARAMS, FOLDS = (0.01, 0.1, 1.0), (0.0, 0.01, 0.1), 3


def tune_step_and_penalty(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    """Mean validation loss of every step size and penalty per dataset, and the chosen ones.

    Three-fold cross-validation with an L2 penalty for binary and L1 for
    regression datasets, intercept included.  All fits share the stored rows and
    one job a round.  A loss is null if it is not finite or above that of zero
    weights.  Equal losses go to the smaller step, then the larger penalty.
    The chosen settings are refitted on all rows and written as `model`.
    """
    data = load_clean(spark, root)
    try:
        rows = data.clean.withColumn("part", F.floor(FOLDS * uniform(F.lit("fold"), F.col("id"))))
        grid = [(step, reg) for step in STEP_SIZES for reg in REG_PARAMS]
        penalty = {int(r["dataset_id"]): "l2" if r["task"].strip().lower() == "binary" else "l1" for r in data.datasets()}
        runs, points = [], {}
        for r in data.datasets():
            for point in grid:
                for fold in range(FOLDS):
                    step, reg = point
                    settings = dict(penalty=penalty[int(r["dataset_id"])], step_size=step, reg_param=reg, rounds=rounds, fit_intercept=True)
                    runs.append(task_run(r, key=len(runs), left_out_part=fold, **settings))
                    points[runs[-1].key] = int(r["dataset_id"]), point
        trainer = Trainer(rows, runs, "sync", empty_runs=True) if runs else None
        losses = _held_out_losses(trainer, points, grid) if trainer else {}
        out, chosen = [], {}
        for ds in penalty:
            best = chosen_point({point: losses[ds, point] for point in grid})
            out += [(ds, *point, losses[ds, point], point == best) for point in grid]
            if best is not None:
                chosen[ds] = dict(step_size=best[0], reg_param=best[1])
        final = [task_run(r, penalty=penalty[r["dataset_id"]], rounds=rounds, fit_intercept=True, **chosen[r["dataset_id"]]) for r in data.datasets() if r["dataset_id"] in chosen]
        weights = Trainer(data.clean, final, "sync").fit().weights if final else {}
        job_store(spark, "tune_step_and_penalty").write("model", weights_frame(spark, weights))
        return spark.createDataFrame(out, "dataset_id bigint, step_size double, reg_param double, mean_loss double, chosen boolean")
    finally:
        data.release()


def _held_out_losses(trainer: Trainer, points: dict[int, tuple], grid: list[tuple[float, float]]) -> dict[tuple, float | None]:
    """Mean loss over the left-out rows by (dataset, grid point); null where it is no better than zero weights allow."""
    try:
        start = trainer.start()
        fitted = trainer.descend(start, max(s.rounds for s in trainer.runs.values())).weights
        totals: dict[str, dict[tuple, list[float]]] = {}
        zero = {k: w for k, w in start.items() if points[k][1] == grid[0]}
        for name, weights in (("fitted", fitted), ("zero", zero)):
            for k, m in trainer.measure(weights, held_out=True).items():
                held = totals.setdefault(name, {}).setdefault(points[k], [0.0, 0])
                held[0] += m.loss
                held[1] += m.rows
    finally:
        trainer.close()
    mean = {name: {at: loss / rows for at, (loss, rows) in of.items()} for name, of in totals.items()}
    usable = lambda ds, loss: math.isfinite(loss) and loss <= mean["zero"][ds, grid[0]] * (1 + 1e-9)
    return {(ds, point): loss if usable(ds, loss) else None for (ds, point), loss in mean["fitted"].items()}


def chosen_point(losses: dict[tuple[float, float], float | None]) -> tuple[float, float] | None:
    """The (step size, penalty) of least loss; within 1e-9 the smaller step, then the larger penalty."""
    known = {point: loss for point, loss in losses.items() if loss is not None}
    if not known:
        return None
    least = min(known.values())
    return min((p for p, loss in known.items() if loss <= least * (1 + 1e-9)), key=lambda p: (p[0], -p[1]))


def monday(time: Column) -> Column:
    """Days from 1970-01-01 to the Monday that starts a time's week in UTC."""
    day = F.floor(F.unix_micros(time) / 86_400_000_000)
    return day - F.pmod(day + 3, F.lit(7))


def weekly_retrain_backtest(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Logistic models retrained every week from last week's weights, measured on each week before they train on it.

    Every dataset goes through its own weeks; the n-th weeks of all datasets share
    their jobs.  Each week's weights are written as `weights`.
    """
    data = load_clean(spark, root, keep=("event_time",))
    try:
        rows = data.clean.withColumn("part", monday(F.col("event_time"))).drop("event_time")
        binary = {int(r["dataset_id"]): r for r in data.datasets("binary")}
        # one row per dataset and week
        weeks: dict[int, list[int]] = {}
        for ds, week in rows.where(F.col("dataset_id").isin(list(binary))).select("dataset_id", "part").distinct().orderBy("dataset_id", "part").collect():
            weeks.setdefault(ds, []).append(week)
        runs = [task_run(binary[ds], key=(n * len(weeks)) + i, only_part=week, rounds=rounds, fit_intercept=True)
                for i, (ds, of) in enumerate(weeks.items()) for n, week in enumerate(of)]
        out, kept = [], []
        if runs:
            trainer = Trainer(rows, runs, "sync")
            start = trainer.start()
            current: dict[int, object] = {}
            for n in range(max(len(of) for of in weeks.values())):
                now = {s.key: current.get(s.dataset_id, start[s.key]) for s in runs if s.key // len(weeks) == n}
                for k, m in sorted(trainer.measure(now).items()):
                    s = trainer.runs[k]
                    out.append((s.dataset_id, _date(s.only_part), m.rows, float(m.loss / m.rows), m.hits / m.rows, float(max(m.labels, m.rows - m.labels) / m.rows)))
                for k, w in trainer.descend(now, rounds).weights.items():
                    s = trainer.runs[k]
                    current[s.dataset_id] = w
                    kept += [(s.dataset_id, _date(s.only_part), i, float(v)) for i, v in enumerate(w)]
            trainer.close()
        job_store(spark, "weekly_retrain_backtest").write("weights", spark.createDataFrame(kept, "dataset_id bigint, week date, feature_idx int, weight double"))
        return spark.createDataFrame(out, "dataset_id bigint, week date, rows bigint, log_loss double, accuracy double, majority_rate double")
    finally:
        data.release()


def _date(day: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=day)


def rounds_to_target(spark: SparkSession, root: str, rounds: int = 100, share: float = 0.05) -> DataFrame:
    """Rounds and data passes each trainer needs until its shared model is close to the best attainable objective.

    Close means within `share` of the way from the optimum to zero weights.  The
    objective after a round is taken in the next round's job.
    """
    data = load_clean(spark, root)
    try:
        settings = dict(penalty="l2", reg_param=0.01, rounds=rounds, local_steps=2, num_shards=4, batch_size=20, fit_intercept=True)
        runs = [task_run(r, **settings) for r in data.datasets("binary")]
        out = []
        if runs:
            yardstick = Trainer(data.clean, runs, "sync")
            try:
                _, optimum = logistic_optimum(yardstick)
                for trainer in ("sync", "local", "tiny_batch"):
                    out += _rounds_needed(Trainer(data.clean, runs, trainer, packed=yardstick.blocks()), optimum, share)
            finally:
                yardstick.close()
        return spark.createDataFrame(out, "dataset_id bigint, trainer string, optimum double, rounds_needed int, passes int, final_objective double")
    finally:
        data.release()


def _rounds_needed(trainer: Trainer, optimum: dict[int, float], share: float) -> list[tuple]:
    fit = trainer.fit(score_final=True)
    found = []
    for s in fit.runs.values():
        final = fit.final_loss[s.key] + fit.final_penalty(s.key)
        after = [fit.shared[s.key, i] for i in range(2, s.rounds + 1)] + [final]
        target = optimum[s.key] + share * (math.log(2) - optimum[s.key])
        needed = next((i for i, objective in enumerate(after, 1) if objective <= target), None)
        passes = needed and needed * (s.local_steps if fit.trainer == "local" else 1)
        found.append((s.dataset_id, fit.trainer, float(optimum[s.key]), needed, passes, float(final)))
    return found
