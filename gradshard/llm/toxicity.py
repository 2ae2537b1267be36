"""Score the toxicity of documents, also where insults are disguised.

Writers hide words as in "1d10t", "i d i o t" or "iiidiot".  Such tokens pass a
noisy channel: every character is a lattice column of letters that it may stand
for, or of nothing (a separator, a repetition), and the path that a letter
trigram model of the corpus finds likeliest (Viterbi) restores the word.

Evidence is learned from labelled documents: for every restored word and word
beginning, how many toxic and how many other documents hold it.  A document's
score is a logistic function of its strongest evidence, fitted on the same
documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table

#: What a sign may stand for, besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Lengths of the word beginnings that count as evidence; suffixes vary more than stems do.
STEMS = (4, 5, 6)
#: Labelled documents that evidence is learned from at most, chosen by a hash of their id.
MOST_LABELLED = 20_000
#: Log-likelihood ratio that a feature must reach: chance gives one of a million features as much.
LEAST_EVIDENCE = 28.0
#: Distinct words that a task remembers at a time.
KEPT_WORDS = 500_000
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")
_SPACED = re.compile(r"(?<!\S)[^\W_](?:\s[\w@$!]){3,}(?!\S)")
_REPEATED = re.compile(r"(.)\1")
_HELD = re.compile(r"(.)\1{3,}")
#: Letters of a token that are decoded; the rest of a longer one is kept as it is.
DECODED = 60


def fold(text: str) -> str:
    """Lower case without accents."""
    return text.lower() if text.isascii() else "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def _letters() -> np.ndarray:
    """Class of every code point below 0x250: 1 to 26 for a letter and its accented forms, 0 for the rest."""
    table = np.zeros(0x251, np.int64)
    for c in range(0x250):
        base = fold(chr(c))[:1]
        if "a" <= base <= "z":
            table[c] = ord(base) - 96
    return table


def letter_trigrams(documents: DataFrame) -> np.ndarray:
    """Counts of letter trigrams over all documents, by the classes of their letters (27 x 27 x 27)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = _letters(), np.zeros(27**3, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                text = " ".join(t for t in batch["text"].slice(start, 1000).to_pylist() if t)
                x = letters[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 0x250)]
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3) if len(x) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = np.zeros(27**3)
    for gram, n in documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts.reshape(27, 27, 27)


class Restorer:
    """Restores disguised words under a letter trigram model."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()

    def restore(self, token: str) -> str:
        """The likeliest plain word behind a token, in lower case without accents."""
        token = self.plain(token)
        if token.isalpha() and not _REPEATED.search(token) or not any(c.isalpha() for c in token):
            return token
        # a letter held down says no more than three of it
        token = _HELD.sub(r"\1\1\1", token)
        token, rest = token[:DECODED], token[DECODED:]
        # state: the last two letters; value: log probability and the word so far
        states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for sign in token:
            found: dict[tuple[int, int], tuple[float, str]] = {}
            letters = sign if "a" <= sign <= "z" else LOOKALIKES.get(sign, "")
            for (a, b), (value, word) in states.items():
                options = [((b, k := ord(c) - 96), value + self.logs[a][b][k] - 0.1 * (c != sign), word + c) for c in letters]
                if not letters or word.endswith(sign):
                    options.append(((a, b), value - 2.5, word))
                for state, v, w in options:
                    if state not in found or v > found[state][0]:
                        found[state] = (v, w)
            states = found
        return max((v + self.logs[a][b][0], w) for (a, b), (v, w) in states.items())[1] + rest

    @staticmethod
    def plain(token: str) -> str:
        """A token as it is spelt, in lower case without accents and signs around it."""
        token = fold(token)
        return _EDGE.sub("", token) if token and not token.isalnum() else token

    def features(self, token: str) -> list[str]:
        """Features of the restored word, and of the plain spelling where that may be a word with a doubled letter."""
        word, plain = self.restore(token), self.plain(token)
        return features(word) if word == plain or not plain.isalpha() else [*{*features(word), *features(plain)}]

    def words(self, text: str) -> set[str]:
        """The distinct tokens of a text, and the letters that are written apart, joined."""
        tokens = set(text.split())
        if sum(len(t) == 1 for t in tokens) >= 3:
            tokens.update("".join(m[0].split()) for m in _SPACED.finditer(text))
        return tokens


def features(word: str) -> list[str]:
    """A word and its beginnings; none for short words and signs."""
    return [] if len(word) < 3 else [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def learn_evidence(labelled: DataFrame, restorer: Restorer) -> tuple[dict[str, float], float, float]:
    """Weights of telling features, and slope and offset of the score.

    labelled: `text`, `toxic` (0 or 1).  A feature's weight is the smoothed log
    ratio of its document frequencies in toxic and other documents; only
    features that are at least ten times as frequent in toxic documents are
    kept, so the table that leaves Spark is a lexicon of insults.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(restorer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = shared.value, {}
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                own: set[str] = set()
                for token in restorer.words(text or ""):
                    if token not in known:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        known[token] = restorer.features(token)
                    own.update(known[token])
                for f in own:
                    seen.setdefault(f, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array([v[0] for v in seen.values()], pa.int64()), pa.array([v[1] for v in seen.values()], pa.int64())], names=["feature", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1.0, sizes.get(1, 0) + 1.0
    ratio = ((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean)
    # how far the counts are from those of a feature that toxic documents hold no more often
    both, share = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    against = F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (both * (1 - share)))).otherwise(0.0)
    likelihood = 2 * (F.col("toxic") * F.ln(F.col("toxic") / (both * share)) + against)
    counted = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "feature string, clean long, toxic long")
    telling = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0").where(likelihood >= LEAST_EVIDENCE).where(ratio >= 10)
    weights = {r["feature"]: math.log(r["ratio"]) for r in telling.select("feature", ratio.alias("ratio")).collect()}
    slope, offset = 1.0, 0.0
    if weights:
        # counts of labelled documents by their strongest evidence, in steps of a tenth
        strongest = labelled.select("toxic", _strongest(restorer, weights)(F.col("text")).alias("evidence"))
        rows = strongest.groupBy(F.round("evidence", 1).alias("x"), F.col("toxic").cast("double").alias("y")).count().collect()
        x, y, n = (np.array([r[i] for r in rows], float) for i in range(3))
        slope, offset = _fit(x, y, n)
    return weights, slope, offset


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a weak L2 penalty, by damped Newton steps."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 0.1 * beta
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def _strongest(restorer: Restorer, weights: dict[str, float]) -> Callable[[Column], Column]:
    """The largest weight of a text's features (0 without any)."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast((restorer, weights))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        (restorer, weights), known = shared.value, {}
        for texts in batches:
            out = []
            for text in texts:
                best = 0.0
                for token in restorer.words(text or ""):
                    if (value := known.get(token)) is None:
                        if len(known) >= KEPT_WORDS:
                            known.clear()
                        value = known[token] = max((weights.get(f, 0.0) for f in restorer.features(token)), default=0.0)
                    if value > best:
                        best = value
                out.append(best)
            yield pd.Series(out, dtype=float)

    return F.pandas_udf(score, "double")


def toxicity_scorer(documents: DataFrame, labelled: DataFrame) -> Callable[[Column], Column]:
    """A function that gives the toxicity (0 to 1) of a text column.

    documents: `text` of the whole corpus, for its letter statistics; labelled:
    `text`, `toxic` (0 or 1; other rows are left out).
    """
    restorer = Restorer(letter_trigrams(documents))
    weights, slope, offset = learn_evidence(labelled.where("toxic IN (0, 1)"), restorer)
    if not weights:
        slope, offset = 0.0, -1.0
    evidence = _strongest(restorer, weights)
    return lambda text: 1 / (1 + F.exp(-(evidence(text) * slope + offset)))


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 from a score of 0.5) for every document.

    documents: `doc_id`, `text`; labelled: `text`, `toxic`; other columns are
    ignored.  Null and empty texts get the score of a text without evidence.
    Without labelled rows of both kinds every score is below 0.5.
    """
    scored = documents.select("doc_id", toxicity_scorer(documents, labelled)(F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out() -> Column:
    """Whether a document is kept out of the training labels: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with labels, without the held-out ones: all of them, or `MOST_LABELLED` chosen by a hash."""
    checkpoint_dir(documents.sparkSession)
    usable = labels.where("toxic IN (0, 1)").where(~held_out()).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = read_table(spark, root, "documents")
    scored = score_toxicity(documents, training_rows(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
