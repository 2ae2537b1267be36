"""Group near-duplicate documents by MinHash with odd sketches.

Every distinct shingle set gets 120 MinHash samples.  They are cut into bands
that must agree for two sets to be compared, and folded into an odd sketch, a
bitmap in which every sample flips one bit.  The number of bits in which two
sketches differ estimates high similarities precisely, so most chance pairs end
there; the others are confirmed on the full shingle sets.

Groups of copies may hold a third of the corpus.  Equal sets are one node, each
bucket compares its members with a few of them, and only members that this left
in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.llm.bytewords import mix, randoms, windows, words
from gradshard.llm.components import connected_components
from gradshard.session import checkpoint_dir
from gradshard.sources.tables import read_table

SHINGLE_WORDS = 5
SAMPLES, BAND_SAMPLES = 120, 5
SKETCH_LONGS = 8
#: Pairs go on to the exact check if their estimate is no more than this below the threshold (five standard errors).
MARGIN = 0.2


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    found = words(texts, lower=True)
    grams = windows(found.hashes, SHINGLE_WORDS)
    out = []
    for start, end in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            out.append(np.unique(grams[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            own = found.hashes[start:end]
            out.append(mix((own * randoms(end - start, 2)).sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors, salt = randoms(SAMPLES, 3), randoms(SAMPLES, 4)
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            sets = shingle_sets(part["text"])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sets), SAMPLES), np.uint64)
            if len(full):
                joined = np.concatenate([sets[i] for i in full])
                begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                for k in range(SAMPLES):
                    minima[full, k] = np.minimum.reduceat(joined * factors[k], begins)
            sampled = mix(minima ^ salt)
            bands = np.zeros((len(sets), SAMPLES // BAND_SAMPLES), np.uint64)
            for k in range(SAMPLES):
                bands[:, k // BAND_SAMPLES] = mix(bands[:, k // BAND_SAMPLES] + sampled[:, k])
            bits = (sampled >> np.uint64(20)) % np.uint64(64 * SKETCH_LONGS)
            odd = np.zeros((len(sets), SKETCH_LONGS), np.uint64)
            for k in range(SAMPLES):
                odd[np.arange(len(sets)), bits[:, k] >> np.uint64(6)] ^= np.uint64(1) << (bits[:, k] & np.uint64(63))
            digest = [[int(mix(s).sum(dtype=np.uint64).astype(np.int64)), int(np.bitwise_xor.reduce(s).astype(np.int64))] if len(s) else None for s in sets]
            longs = lambda rows: pa.array(list(rows.view(np.int64)), pa.list_(pa.int64()))
            columns = [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digest, pa.list_(pa.int64())), longs(bands), longs(odd)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "bands", "odd"])


#: Most document ids that are broadcast to find their texts.
BROADCAST_IDS = 1_000_000
#: Shingles in a block of a bucket's sets (8 bytes each).
BLOCK_SHINGLES = 1_000_000


def _differing_bits(threshold: float) -> float:
    """Bits in which the odd sketches of two sets of this similarity differ on average."""
    bits = 64 * SKETCH_LONGS
    return bits * (1 - (1 - 2 / bits) ** (2 * SAMPLES * (1 - threshold))) / 2


def _alike(x: str, y: str, threshold: float) -> Column:
    """Whether the sizes `n` and odd sketches of two columns allow the similarity."""
    differing = sum(F.bit_count(F.col(f"{x}.odd")[i].bitwiseXOR(F.col(f"{y}.odd")[i])) for i in range(SKETCH_LONGS))
    similar = F.least(f"{x}.n", f"{y}.n") >= F.greatest(f"{x}.n", f"{y}.n") * (threshold - 1e-9)
    return similar & (differing <= _differing_bits(threshold - MARGIN))


def _full_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles (packed hashes) of the documents that `ids` names in doc_id.

    Texts are only exchanged if the ids are too many to be sent to them.
    """

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())], names=["doc_id", "shingles"])

    wanted = ids.distinct().checkpoint()
    few = wanted.count() <= BROADCAST_IDS
    chosen = documents.join(F.broadcast(wanted) if few else wanted, "doc_id")
    return chosen.mapInArrow(to_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).checkpoint()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    pairs: `a`, `b`, the `bucket` that named them and its `weight` in shingles.
    The sets of a bucket travel once, not once for every pair.  A heavy bucket is
    cut into blocks, and two blocks at a time are held in a task.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}
        for batch in batches:
            found = []
            for *place, a, b, shingles in zip(*(batch[c].to_pylist() for c in ("bucket", "row", "column", "a", "b")), batch["shingles"]):
                if place != key:
                    key, held = place, {}
                if b is None:
                    held[a] = np.frombuffer(shingles.as_py(), np.uint64)
                    continue
                x, y = held[a], held[b]
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared >= percent * (len(both) - shared):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES)
    cell = ["bucket", "row", "column"]
    placed = pairs.select("bucket", F.pmod(F.xxhash64("a"), blocks).alias("row"), F.pmod(F.xxhash64("b"), blocks).alias("column"), "a", "b")
    needed = placed.select(*cell, F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    rows = needed.join(sets, "doc_id").select(*cell, F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "shingles")
    both = rows.unionByName(placed.withColumn("shingles", F.lit(None).cast("binary")))
    # a cell's sets come before its pairs, as nulls sort first
    return both.repartition(*cell).sortWithinPartitions(*cell, "b").mapInArrow(compare, "a long, b long")


def _links_within(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups of each bucket's members, found on full shingle sets.

    members: `bucket`, `id`, the group `own` that each is in and the bucket's
    `weight` in shingles.  Every member is compared with those of other groups, but
    no pair is ever a row: a task holds two blocks of a bucket, counts what a member
    shares with all others at once, and returns only links between groups that
    it has not joined yet.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []
        for batch in batches:
            for *cell, side, doc, own, shingles in zip(*(batch[c].to_pylist() for c in ("bucket", "row", "column", "side", "id", "own", "shingles"))):
                if cell != place:
                    yield _joining_links(held, percent)
                    place, held = cell, []
                held.append((side, doc, own, np.frombuffer(shingles, np.uint64)))
        yield _joining_links(held, percent)

    sets = _full_sets(documents, members.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    placed = members.select("bucket", "id", "own", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
    # a block meets itself and every other block once: it is the row of later columns and the column of earlier rows
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = other.select("bucket", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "own")
    cell = ["bucket", "row", "column"]
    return cells.join(sets, "id").repartition(*cell).sortWithinPartitions(*cell, "side", "id").mapInArrow(compare, "a long, b long")


def _joining_links(members: list[tuple[int, int, int, np.ndarray]], percent: int) -> pa.RecordBatch:
    """Links between the groups of (side, id, group, shingles); with two sides, between members of different sides."""
    found = []
    if len({own for _, _, own, _ in members}) > 1:
        sides, ids, groups = (np.array([m[i] for m in members]) for i in range(3))
        sizes = np.array([len(m[3]) for m in members])
        starts = np.cumsum(sizes) - sizes
        names, codes = np.unique(np.concatenate([m[3] for m in members]), return_inverse=True)
        two_sided, marked = sides.min() != sides.max(), np.zeros(len(names), bool)
        for i in range(len(members)):
            # on one side, later members suffice; on two, those of the second side
            first = np.searchsorted(sides, 1) if two_sided else i + 1
            if (two_sided and sides[i]) or first == len(members):
                break
            others = groups[first:] != groups[i]
            if not others.any():
                continue
            own = codes[starts[i] : starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes[starts[first] :]], starts[first:] - starts[first], dtype=np.int64)
            marked[own] = False
            for j in first + np.flatnonzero(others & (100 * shared >= percent * (sizes[i] + sizes[first:] - shared))):
                if groups[j] != groups[i]:
                    found.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def group_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    documents: `doc_id` (long), `text`; other columns are ignored.  Two
    documents are linked if 100 * shared >= percent * united shingles;
    component_id is the smallest doc_id reachable over links, and `kept` marks
    that document.  A text without words, or a null one, has no shingles and is
    linked with nothing.  Rows that repeat a doc_id are returned as often as
    they come, in one component if their texts are equal; a null doc_id is
    linked with nothing and kept.
    """
    checkpoint_dir(documents.sparkSession)
    threshold = percent / 100
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = documents.mapInArrow(_signatures, "doc_id long, n_shingles long, digest array<long>, bands array<long>, odd array<long>").checkpoint()
    sets = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "odd", "bands"), "doc_id").alias("s")
    )
    sketches = sets.select(F.col("s.doc_id").alias("id"), F.struct(F.col("s.n_shingles").alias("n"), F.col("s.odd").alias("odd")).alias("sketch"))
    rows = sets.select(F.col("s.doc_id").alias("id"), F.col("s.n_shingles").alias("n"), F.explode("s.bands").alias("bucket"))
    pivots = rows.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("size"), F.sum("n").alias("weight")).where("size > 1")
    members = rows.drop("n").join(pivots, "bucket").checkpoint()

    def once(pairs: DataFrame) -> DataFrame:
        # a pair stays with its heaviest bucket, so that few buckets need the same sets
        ordered = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.struct("weight", "bucket").alias("at"))
        return ordered.groupBy("a", "b").agg(F.max("at").alias("at")).select("a", "b", "at.*")

    def with_pivots(pairs: DataFrame) -> DataFrame:
        sides = [sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"of_{c}")) for c in ("a", "b")]
        return once(pairs).join(sides[0], "a").join(sides[1], "b").where(_alike("of_a", "of_b", threshold)).drop("of_a", "of_b")

    def links_of(likely: DataFrame) -> DataFrame:
        likely = likely.checkpoint()
        return _confirm(likely, _full_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("doc_id"))), percent).checkpoint()

    links = links_of(with_pivots(members.select(F.col("pivot").alias("a"), F.col("id").alias("b"), "bucket", "weight")))
    # members that are not in one group yet are compared with a second and a third one of their bucket, then with each other
    groups, pivoting = connected_components(links), 2
    while pivoting >= 0:
        named = members.drop("pivot").join(groups, "id", "left").select("bucket", "size", "weight", "id", F.coalesce("component", "id").alias("own"))
        split = named.groupBy("bucket").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.max(F.struct("own", "id"))["id"].alias("pivot")).where("low < high")
        apart = named.join(split, "bucket")
        if pivoting:
            new = links_of(with_pivots(apart.where("own <> high").select(F.col("pivot").alias("a"), F.col("id").alias("b"), "bucket", "weight")))
        else:
            # two members have been compared already
            new = _links_within(apart.where("size > 2"), documents, percent).checkpoint()
        if new.isEmpty():
            # the same groups would give the same pivots again
            pivoting = min(pivoting, 1)
        else:
            groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(new))
        pivoting -= 1

    grouped = sets.select("digest", F.col("s.doc_id").alias("id")).join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "digest").join(grouped, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the corpus."""
    return group_near_duplicates(read_table(spark, root, "documents"))
