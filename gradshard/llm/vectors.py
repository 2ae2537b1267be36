"""Link near-duplicate vectors by comparing every pair that can be close enough.

Vectors of one label are dealt to the cell of their nearest centre.  Each vector
then asks every cell that can hold a vector in range of it.  A vector of cell s
is at least as close to the centre of s as to any other, so by the triangle
inequality a cell is left out only if it holds no link of the asking vector: no
link is lost, however the centres lie.  Cells and their askers are cut into blocks,
and a task compares one block of askers with one block of vectors, in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.llm.components import connected_components
from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table

#: Least and largest number of vectors of a block; larger ones make fewer copies of the vectors move.
BLOCK, LARGEST_BLOCK = 2000, 16_000
#: Centres that are drawn at most; beyond, cells have more blocks.
MOST_CENTRES = 4096
#: Cosines that a task holds at a time.
HELD_COSINES = 4_000_000


def _unit(rows: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _deal(vectors: DataFrame, least: float, n_centres: int) -> DataFrame:
    """Add `home`, the cell of a vector, and `asked`, the cells that can hold vectors in range of it."""
    by_kind: dict[tuple[int, int], list[list[float]]] = {}
    for row in vectors.select("label", "vec").orderBy(F.xxhash64("vec_id")).limit(n_centres).collect():
        by_kind.setdefault((row["label"], len(row["vec"])), []).append(row["vec"])
    units = {k: (lambda c: c / np.linalg.norm(c, axis=1, keepdims=True))(np.array(v, float)) for k, v in by_kind.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(units)
    reach = np.sqrt(2 - 2 * least)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                labels, lengths = batch["label"].to_numpy(), np.array([len(v) for v in batch["vec"]])
                homes, asked = np.zeros(len(batch), np.int32), [[0]] * len(batch)
                for label, length in set(zip(labels.tolist(), lengths.tolist())):
                    if (label, length) not in shared.value:
                        continue
                    own, centres = np.flatnonzero((labels == label) & (lengths == length)), shared.value[label, length]
                    close = _unit(batch["vec"].take(pa.array(own))) @ centres.T
                    home = close.argmax(1)
                    apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                    near = close.max(1, keepdims=True) - close <= reach * apart + 1e-6
                    homes[own] = home
                    for i, n in zip(own.tolist(), near):
                        asked[i] = np.flatnonzero(n).tolist()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes), pa.array(asked, pa.list_(pa.int32()))], names=[*batch.schema.names, "home", "asked"])

    return vectors.mapInArrow(deal, "vec_id long, label long, vec array<double>, home int, asked array<int>")


def _links(ids: np.ndarray, q: np.ndarray, held: np.ndarray, x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, number of its links, another id of its group) for the vectors q asking the vectors x."""
    counts, ends = np.zeros(len(ids), np.int64), []
    step = max(1, HELD_COSINES // len(x))
    for start in range(0, len(q), step):
        own = ids[start : start + step]
        hit = (q[start : start + step] @ x.T >= least) & (own[:, None] != held)
        counts[start : start + step] = hit.sum(1)
        rows, columns = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
        if len(rows):
            # everyone's first partner joins most of a group; only links between what is still apart are listed one by one
            a, b = np.r_[own[rows], own[hit[:, columns].argmax(0)]], np.r_[held[hit[rows].argmax(1)], held[columns]]
            names, roots = _spanning(a, b)
            root = lambda of: roots[np.minimum(np.searchsorted(names, of), len(names) - 1)]
            i, j = np.nonzero(hit & (root(own)[:, None] != root(held)))
            ends.append(_spanning(np.r_[a, own[i]], np.r_[b, held[j]]))
    if not ends:
        return (np.zeros(0, np.int64),) * 3
    names, roots = _spanning(*(np.concatenate(e) for e in zip(*ends)))
    n, asking = np.zeros(len(names), np.int64), counts > 0
    n[np.searchsorted(names, ids[asking])] = counts[asking]
    return names, n, roots


def link_near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vector.

    vectors: `vec_id`, `embedding`, `label`; other columns are ignored.  Two
    vectors of one label are linked if their cosine is at least `least`.
    Vectors that are null, zero, or hold null or non-finite numbers, and those
    without a label or id, are linked with nothing; so are vectors of different
    lengths.  Rows that repeat a vec_id are returned once, with the first
    vector in the order of its numbers.
    """
    checkpoint_dir(vectors.sparkSession)
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vec"))
    unique = clean.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("vec", "label")).alias("v")).select("vec_id", "v.label", "v.vec").unionByName(clean.where("vec_id IS NULL")).checkpoint()
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vec", lambda v: v != 0)
    usable = unique.where("vec_id IS NOT NULL AND label IS NOT NULL AND vec IS NOT NULL").where(finite)
    total = usable.count()
    size = max(BLOCK, min(LARGEST_BLOCK, total // 64))
    kind = ["label", "length", "cell"]
    dealt = _deal(usable, least, min(MOST_CENTRES, total // size + 1)).withColumn("length", F.size("vec")).checkpoint()
    sides = [dealt.select("label", "length", cell.alias("cell"), "vec_id", "vec") for cell in (F.explode("asked"), F.col("home"))]
    parts = [side.groupBy(kind).agg(F.ceil(F.count("*") / size).cast("int").alias(name)) for side, name in zip(sides, ("asks", "holds"))]
    sizes = parts[0].join(parts[1], kind).checkpoint()

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        """Every vector once for each block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own)
        return side.join(sizes, kind).select(*kind, "vec_id", "vec", F.lit(own == "asks").alias("asking"), block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        asking, holding = table.filter(table["asking"]), table.filter(pc.invert(table["asking"]))
        found = (np.zeros(0, np.int64),) * 3
        if len(asking) and len(holding):
            q, x = (_unit(t["vec"].combine_chunks()) for t in (asking, holding))
            found = _links(asking["vec_id"].to_numpy(), q, holding["vec_id"].to_numpy(), x, least)
        return pa.table(dict(zip(("vec_id", "n", "other"), found)))

    tasks = blocks(sides[0], "asks", "holds").unionByName(blocks(sides[1], "holds", "asks"))
    linked = tasks.groupBy(*kind, "asks", "holds").applyInArrow(link, "vec_id long, n long, other long").checkpoint()
    counts = linked.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    result = unique.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, least id reachable) that join the same groups as the links given."""
    ids, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b, root = ends[: len(a)], ends[len(a) :], np.arange(len(ids))
    while True:
        low = root.copy()
        np.minimum.at(low, a, root[b])
        np.minimum.at(low, b, root[a])
        low = low[low]
        if (low == root).all():
            return ids, ids[root]
        root = low


def recall(vectors: DataFrame, linked: DataFrame, least: float = 0.93, every: int = 50) -> float:
    """Share of the true links that were found, for the vectors whose id is divisible by `every`.

    The truth comes from comparing those with all vectors of their label.
    """
    unit = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    asked = unit.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("q"), "label", F.col("v").alias("w"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("v", "w") / F.sqrt(dot("v", "v") * dot("w", "w"))
    truth = unit.join(asked, "label").where("vec_id <> q").where(cosine >= least).groupBy("q").agg(F.count("*").alias("n"))
    both = truth.join(linked.select(F.col("vec_id").alias("q"), "n_links"), "q").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return both[1] / both[0] if both[0] else 1.0


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings."""
    return link_near_duplicates(read_table(spark, root, "embeddings"))
