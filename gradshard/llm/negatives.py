"""Mine hard negatives: vectors of other labels that score high, but not as high as a positive.

Scores are inner products of whole numbers.  Candidates stay where they are
read: every task builds cover trees over them and searches for a block of
anchors at a time.  A further coordinate gives all candidates of a tree one
norm, so that a higher inner product with an anchor means a smaller distance.
Covering radii then bound the scores of everything below a node; nodes whose
scores cannot lie in an anchor's window, or cannot beat what it has found, are
left out, and the most promising leaves are opened first.  Scores of opened leaves
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gradshard.session import checkpoint_dir

#: Anchors that are sent to the tasks at a time, about, and candidates of one tree.
ANCHORS_AT_ONCE, TREE_SIZE = 20_000, 4096
#: Ratio of covering radii from level to level; no level has more balls than one for this many candidates.
SHRINK, LEAF = 1.3, 64
#: Scores that a task holds at a time.
HELD_SCORES = 2_000_000


class CoverTree:
    """Nested covers of vectors by ever smaller balls.

    `levels` holds (centres, covering radii, parents) per level.  Radii are those
    measured, so that bounds hold even where a level could not shrink them.
    `leaves` are the positions of the vectors in the balls of the last level.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        norms = (vectors**2).sum(1)
        self.square = norms.max()
        self.points = np.c_[vectors, np.sqrt(self.square - norms)]
        n, self.levels = len(vectors), []
        centres, parents, ball, away = [0], [0], np.zeros(n, int), self._distances(0)
        reach = away.max()
        while True:
            radii = np.zeros(len(centres))
            np.maximum.at(radii, ball, away)
            self.levels.append((np.array(centres), radii, np.array(parents)))
            if not radii.any() or len(centres) * LEAF >= n:
                break
            reach, parents, above = reach / SHRINK, list(range(len(centres))), ball.copy()
            while len(far := np.flatnonzero(away > reach)) and len(centres) * LEAF < n:
                # a new ball takes points from balls of the same parent only
                near = far[above[far] == above[far[0]]]
                distance = self._distances(far[0])[near]
                closer = distance < away[near]
                ball[near[closer]], away[near[closer]] = len(centres), distance[closer]
                centres.append(far[0])
                parents.append(above[far[0]])
        order = np.argsort(ball, kind="stable")
        self.leaves = np.split(order, np.searchsorted(ball[order], np.arange(1, len(centres))))

    def _distances(self, centre: int) -> np.ndarray:
        """All points have the same norm."""
        return np.sqrt(np.maximum(2 * (self.square - self.points @ self.points[centre]), 0))

    def bounds(self, anchors: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of every anchor in every leaf; (inf, -inf) for those that `wanted` rules out on the way."""
        squares = (anchors**2).sum(1)[:, None]
        slack = 1e-6 * (1 + self.square + squares)
        open_ = np.ones((len(anchors), 1), bool)
        for centres, radii, parents in self.levels:
            away = np.sqrt(np.maximum(self.square + squares - 2 * anchors @ self.points[centres, :-1].T, 0))
            score = lambda distance: (self.square + squares - distance**2) / 2
            least, greatest = score(away + radii) - slack, score(np.maximum(away - radii, 0)) + slack
            open_ = open_[:, parents] & wanted(least, greatest)
        return np.where(open_, least, np.inf), np.where(open_, greatest, -np.inf)


class Search:
    """The best candidates of every anchor in each of its score windows, over all trees searched so far."""

    def __init__(self, anchors: list[Row], same_label: bool, most: int) -> None:
        self.ids, self.labels = (np.array([a[c] for a in anchors], np.int64) for c in ("vec_id", "label"))
        self.vectors = np.array([a["vec"] for a in anchors], float).reshape(len(anchors), len(anchors[0]["vec"]))
        self.low, self.high = (np.array([a[c] for a in anchors], float) for c in ("low", "high"))
        self.same_label, self.most = same_label, most
        self.scores = np.full((*self.low.shape, most), -np.inf)
        self.found = np.zeros(self.scores.shape, np.int64)

    def _wanted(self, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """Whether scores between the bounds can lie in a window and among its best."""
        needed = np.maximum(self.low, self.scores[:, :, -1])
        return np.any([(greatest >= needed[:, w, None]) & (least <= self.high[:, w, None]) for w in range(needed.shape[1])], axis=0)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search one tree over candidates."""
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        tree = CoverTree(vectors)
        least, greatest = tree.bounds(self.vectors, self._wanted)
        best = greatest.argmax(1)
        for first in (True, False):
            wanted = self._wanted(least, greatest)
            for leaf, members in enumerate(tree.leaves):
                asking = np.flatnonzero(wanted[:, leaf] & ((best == leaf) == first))
                step = max(1, HELD_SCORES // len(members))
                for start in range(0, len(asking), step):
                    self._open(asking[start : start + step], ids[members], labels[members], vectors[members])

    def _open(self, asking: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score the candidates of a leaf, which come in the order of their ids."""
        scores = self.vectors[asking] @ vectors.T
        allowed = ((self.labels[asking, None] == labels) == self.same_label) & (self.ids[asking, None] != ids)
        for w in range(self.low.shape[1]):
            needed = np.maximum(self.low[asking, w], self.scores[asking, w, -1])
            hit = allowed & (scores >= needed[:, None]) & (scores <= self.high[asking, w, None])
            rows = np.flatnonzero(hit.any(1))
            if not len(rows):
                continue
            own = asking[rows]
            new = np.where(hit[rows], scores[rows], -np.inf)
            top = np.argsort(-new, axis=1, kind="stable")[:, : self.most]
            both = np.c_[self.scores[own, w], np.take_along_axis(new, top, 1)], np.c_[self.found[own, w], ids[top]]
            keep = np.lexsort((both[1], -both[0]), axis=1)[:, : self.most]
            self.scores[own, w], self.found[own, w] = (np.take_along_axis(b, keep, 1) for b in both)

    def result(self) -> pa.RecordBatch:
        rows, windows, places = np.nonzero(self.scores > -np.inf)
        columns = self.ids[rows], windows.astype(np.int32), self.scores[rows, windows, places].astype(np.int64), self.found[rows, windows, places]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "part", "score", "vec_id"])


def _best_in_windows(candidates: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, part, score, vec_id, rank) for the first `most` candidates in every window (low[part], high[part]) of an anchor."""
    blocks = anchors.count() // ANCHORS_AT_ONCE + 1
    found = []
    for block in range(blocks):
        asked: dict[tuple[int, int], list[Row]] = {}
        for row in anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect():
            asked.setdefault((len(row["vec"]), len(row["low"])), []).append(row)
        shared = candidates.sparkSession.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            searches = {kind: Search(rows, same_label, most) for kind, rows in shared.value.items()}
            for batch in batches:
                lengths = pc.list_value_length(batch["vec"]).to_numpy()
                for (length, _), one in searches.items():
                    fitting = batch.filter(pa.array(lengths == length))
                    for start in range(0, len(fitting), TREE_SIZE):
                        part = fitting.slice(start, TREE_SIZE)
                        vectors = part["vec"].flatten().to_numpy().astype(float).reshape(len(part), length)
                        one.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors)
            yield from (one.result() for one in searches.values())

        found.append(candidates.mapInArrow(search, "anchor_id long, part int, score long, vec_id long"))
    first = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256
) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors: `vec_id`, `embedding`, `label`; other columns are ignored.  `anchors`
    says which rows are anchors.  Every component x becomes floor(scale * x), and
    scores are inner products of these, exact up to 2**53.  An anchor's positives
    are its best other vectors of the same label.  The negatives of each are the
    best vectors of other labels that score from `least_percent` to `most_percent`
    of the positive; equal scores are ordered by vec_id.  An anchor without
    positives, or a positive without negatives, gives no row.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part.  Rows that repeat a vec_id count once, with the first label
    and vector in their order.  Vectors of different lengths are not compared.
    """
    checkpoint_dir(vectors.sparkSession)
    whole = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vec"), anchors.alias("anchor")
    ).dropna(subset=["vec_id", "label", "vec"])
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    quantised = whole.where(finite).withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale)))
    unique = quantised.groupBy("vec_id").agg(F.min(F.struct("label", "vec", "anchor")).alias("v")).select("vec_id", "v.*").checkpoint()

    asking = unique.where("anchor").drop("anchor")
    candidates = unique.drop("anchor")
    everything = asking.select("*", F.array(F.lit(float("-inf"))).alias("low"), F.array(F.lit(float("inf"))).alias("high"))
    best = _best_in_windows(candidates, everything, True, n_positives)
    positives = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("place")).checkpoint()

    score = F.col("positive_score")
    bounds = F.struct("place", F.ceil(score * least_percent / 100).cast("double").alias("low"), F.floor(score * most_percent / 100).cast("double").alias("high"))
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(bounds)).alias("of"))
    windowed = asking.join(windows, "vec_id").select("vec_id", "label", "vec", "of.low", "of.high").checkpoint()
    negatives = _best_in_windows(candidates, windowed, False, n_negatives)
    found = negatives.select("anchor_id", (F.col("part") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
