"""Training rows packed into blocks, and sums of vectors over them.

A block holds up to `BLOCK_ROWS` rows of one dataset and part as NumPy arrays.
Blocks are checkpointed and cached once; every pass over them is one Spark job
that carries the current models in its function, takes in one block at a time, and
returns sums.  Rows stay on the executors, however many runs train on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradshard.session import checkpoint_dir

BLOCK_ROWS = 4096
#: Rows that are packed at a time.
PACK_BYTES = 16 * 1024 * 1024
#: Sums of all tasks that the driver adds up itself; larger ones are added up by Spark first.
PARTIAL_BYTES = 64 * 1024 * 1024

PACKED = "dataset_id long, part long, bad long, ids binary, labels binary, x binary, columns binary, entries binary, starts binary"

#: Numbers of a vector that travel in one row; only those other than 0 do, with their places.
SLICE = 1 << 14
SLICES = "run long, shard long, start long, length long, at binary, values binary"

Key = tuple[int, int]
Work = Callable[["Block"], Iterable[tuple[int, int, np.ndarray]]]


class SparseRows:
    """Rows of mostly zeros: entry e is `values[e]` in column `columns[e]` of row `rows[e]`.

    Stands for a matrix in ``x @ w``, ``r @ x`` and ``x[rows]``.
    """

    __array_ufunc__ = None

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> None:
        self.rows, self.columns, self.values, self.shape = rows, columns, values, shape

    def __matmul__(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * w[self.columns], self.shape[0])

    def __rmatmul__(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * r[self.rows], self.shape[1])

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        chosen = np.arange(self.shape[0])[rows]
        place = np.full(self.shape[0], -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.rows] >= 0
        return SparseRows(place[self.rows[kept]], self.columns[kept], self.values[kept], (len(chosen), self.shape[1]))


@dataclass(frozen=True)
class Block:
    """Rows of one dataset and part; `starts` are the first rows of its tiny batches, if it holds such."""

    dataset_id: int
    part: int
    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray | SparseRows
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        return Block(self.dataset_id, self.part, self.ids[rows], self.labels[rows], self.x[rows], self.starts)


@dataclass(frozen=True)
class Shape:
    """Width of a dataset's rows and whether its labels must be 0 or 1; sparse rows name the indices that its columns stand for."""

    width: int
    binary: bool
    indices: np.ndarray | None = None


class RowBlocks:
    """Blocks of the datasets that `shapes` names.

    rows: id, dataset_id, label, features (or indices and values of sparse rows)
    and, if the rows are dealt to parts, part.  Rows that are null, ragged, not
    finite or badly coded are left out and counted in `bad`.
    """

    def __init__(self, rows: DataFrame, shapes: Mapping[int, Shape]) -> None:
        part = F.col("part").cast("long") if "part" in rows.columns else F.lit(0).cast("long")
        plain = rows.where(F.col("dataset_id").isin(list(shapes))).select("dataset_id", part.alias("part"), row_struct(rows).alias("row"))
        self._keep(plain, shapes, in_batches=False)

    @classmethod
    def of_batches(cls, batches: DataFrame, shapes: Mapping[int, Shape]) -> RowBlocks:
        """Blocks of whole tiny batches: dataset_id, part and an array `row` of rows as `row_struct` makes them."""
        blocks = cls.__new__(cls)
        blocks._keep(batches.select("dataset_id", F.col("part").cast("long").alias("part"), "row"), shapes, in_batches=True)
        return blocks

    def _keep(self, rows: DataFrame, shapes: Mapping[int, Shape], in_batches: bool) -> None:
        checkpoint_dir(rows.sparkSession)
        self.session = rows.sparkSession
        self.width = {k: s.width for k, s in shapes.items()}
        self.sparse = any(s.indices is not None for s in shapes.values())
        packed = rows.mapInArrow(_packing(dict(shapes), in_batches), PACKED).checkpoint()
        # starting a task takes longer than passing over a small share of the blocks
        parts = packed.rdd.getNumPartitions()
        self.tasks = max(1, min(parts, max(self.session.sparkContext.defaultParallelism, parts // 8)))
        # as plain objects in memory, blocks reach Python in every pass without being written anew
        self.blocks = packed.rdd.map(tuple).coalesce(self.tasks).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        counts = self.blocks.map(lambda b: ((b[0], b[1]), np.array([b[2], len(b[-1]) // 8]))).reduceByKey(np.add).collect()
        self.counts = {key: (int(bad), int(batches)) for key, (bad, batches) in counts}
        self.cuts: dict[tuple, RowBlocks] = {}

    def bad_rows(self) -> dict[int, int]:
        bad: dict[int, int] = {}
        for (dataset, _), (n, _) in sorted(self.counts.items()):
            if n:
                bad[dataset] = bad.get(dataset, 0) + n
        return bad

    def batch_counts(self) -> dict[Key, int]:
        """Number of tiny batches by dataset and part."""
        return {key: batches for key, (_, batches) in self.counts.items() if batches}

    def sums(self, work: Work, numbers: int) -> dict[Key, np.ndarray]:
        """Total of the vectors that `work` gives for every (run, shard), about `numbers` numbers in all."""
        width, sparse = self.width, self.sparse
        # the models in `work` may be large; as a broadcast they can be removed after the pass
        sent = self.session.sparkContext.broadcast(cloudpickle.dumps(work))

        def add(blocks: Iterator[tuple]) -> Iterator[tuple]:
            own_work, totals = cloudpickle.loads(sent.value), {}
            for packed in blocks:
                for run, shard, vector in own_work(_block(packed, width, sparse)) if packed[4] else ():
                    held = totals.get((run, shard))
                    totals[run, shard] = vector if held is None else np.add(held, vector, out=held)
            for (run, shard), vector in totals.items():
                yield from zip(*_slices(run, shard, vector).to_pydict().values())

        partial = self.blocks.mapPartitions(add)
        if 8 * numbers * self.tasks > PARTIAL_BYTES:
            partial = self.session.createDataFrame(partial, SLICES, verifySchema=False).groupBy("run", "shard", "start").applyInArrow(_add_slices, SLICES)
        totals: dict[Key, np.ndarray] = {}
        for run, shard, start, length, at, values in partial.collect():
            total = totals.setdefault((run, shard), np.zeros(length))
            total[start : start + SLICE][np.frombuffer(at, np.uint16)] += np.frombuffer(values)
        sent.destroy()
        return totals

    def cut_once(self, cuts: tuple, cut: Callable[[], RowBlocks]) -> RowBlocks:
        """The tiny batches that `cut` makes of these rows; kept for further fits with the same cuts."""
        if cuts not in self.cuts:
            self.cuts[cuts] = cut()
        return self.cuts[cuts]

    def release(self) -> None:
        for batches in self.cuts.values():
            batches.release()
        self.blocks.unpersist()


def _slices(run: int, shard: int, vector: np.ndarray) -> pa.RecordBatch:
    """The numbers of a vector that are not 0, by slices; the first slice always comes, so that no vector is lost."""
    places = np.flatnonzero(vector)
    starts = np.unique(np.r_[0, places // SLICE * SLICE])
    cuts = np.searchsorted(places, np.r_[starts, len(vector)])
    rows = [(run, shard, start, len(vector), (places[a:b] - start).astype(np.uint16).tobytes(), vector[places[a:b]].tobytes()) for start, a, b in zip(starts.tolist(), cuts, cuts[1:])]
    return _slice_batch(rows)


def _slice_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 4 + [pa.binary()] * 2
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["run", "shard", "start", "length", "at", "values"])


def _add_slices(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of one slice over all tasks."""
    total, length = np.zeros(SLICE), 0
    for batch in batches:
        for size, at, values in zip(batch["length"].to_pylist(), batch["at"], batch["values"]):
            total[np.frombuffer(at.as_buffer(), np.uint16)] += np.frombuffer(values.as_buffer())
            length = size
    places = np.flatnonzero(total)
    yield _slice_batch([(*(k.as_py() for k in key), length, places.astype(np.uint16).tobytes(), total[places].tobytes())])


def row_struct(rows: DataFrame) -> Column:
    """(id, label, features), or (id, label, indices, values) for sparse rows."""
    features = [F.col(c).cast(f"array<{t}>").alias(c) for c, t in (("indices", "long"), ("values", "double"), ("features", "double")) if c in rows.columns]
    return F.struct(F.col("id").cast("long").alias("id"), F.col("label").cast("double").alias("label"), *features)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `PACK_BYTES`: blocks are full although datasets are mixed, and wide rows take no more memory."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, batch.num_rows * PACK_BYTES // max(batch.nbytes, 1))
        for piece in (batch.slice(start, rows) for start in range(0, batch.num_rows, rows)):
            if held and size + piece.nbytes > PACK_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
            held.append(piece)
            size += piece.nbytes
    if held:
        yield pa.concat_batches(held)


def _packing(shapes: dict[int, Shape], in_batches: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            packed = []
            kinds = np.c_[batch["dataset_id"].to_numpy(), batch["part"].fill_null(0).to_numpy()]
            for dataset, part in np.unique(kinds, axis=0).tolist():
                own = batch.filter(pa.array((kinds == (dataset, part)).all(1)))["row"]
                sizes = pc.list_value_length(own).to_numpy() if in_batches else np.ones(len(own), np.int64)
                # as many whole batches as fit into a block, one at least
                cuts = np.unique((np.cumsum(sizes) - 1) // BLOCK_ROWS, return_index=True)[1].tolist()
                for start, end in zip(cuts, [*cuts[1:], len(own)]):
                    rows = own.slice(start, end - start)
                    bad, *arrays = _arrays(rows.flatten() if in_batches else rows, shapes[dataset])
                    starts = np.r_[0, np.cumsum(sizes[start:end])[:-1]].astype(np.int64) if in_batches else np.zeros(0, np.int64)
                    packed.append((dataset, part, bad, *(a.tobytes() for a in arrays), starts.tobytes()))
            types = [pa.int64()] * 3 + [pa.binary()] * 6
            columns = [pa.array([r[i] for r in packed], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, names=["dataset_id", "part", "bad", "ids", "labels", "x", "columns", "entries", "starts"])

    return pack


def _arrays(rows: pa.StructArray, shape: Shape) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of unusable rows; ids, labels, values, columns and entries per row of the others."""
    ids, labels, *features = rows.flatten()
    y = labels.to_numpy(zero_copy_only=False).astype(float)
    lengths = [pc.list_value_length(f).fill_null(-1).to_numpy(zero_copy_only=False) for f in features]
    held = [f.flatten().to_numpy(zero_copy_only=False) for f in features]
    rows_of = [np.repeat(np.arange(len(y)), np.maximum(n, 0)) for n in lengths]
    good = np.isfinite(y) & ids.is_valid().to_numpy(zero_copy_only=False)
    good &= lengths[-1] == shape.width if shape.indices is None else (lengths[-1] >= 0) & (lengths[0] == lengths[-1])
    if shape.binary:
        good &= (y == 0) | (y == 1)
    values = held[-1].astype(float)
    good[rows_of[-1][~np.isfinite(values)]] = False
    columns = np.zeros(0, np.int64) if shape.indices is None else np.searchsorted(shape.indices, held[0][good[rows_of[0]]])
    whole = ids.filter(pa.array(good)).to_numpy().astype(np.int64)
    return int((~good).sum()), whole, y[good], values[good[rows_of[-1]]], columns.astype(np.int64), lengths[-1][good].astype(np.int64)


def _block(packed: tuple, width: dict[int, int], sparse: bool) -> Block:
    dataset, part, _, *arrays = packed
    ids, labels, x, columns, entries, starts = (np.frombuffer(a, t) for a, t in zip(arrays, (np.int64, float, float, np.int64, np.int64, np.int64)))
    shape = len(labels), width[dataset]
    return Block(dataset, part, ids, labels, SparseRows(np.repeat(np.arange(shape[0]), entries), columns, x, shape) if sparse else x.reshape(shape), starts)
