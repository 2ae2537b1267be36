"""Versioned parquet tables for job outputs, merges and idempotent re-runs.

A table is a folder of versions ``v=000001``, ``v=000002``, ...; a version
counts once Spark's commit marker ``_SUCCESS`` is in it, and readers take
the highest committed one.  A write never touches existing files: it goes to a
fresh version folder, so re-running a job leaves a table with the same rows.
Old versions stay for readers that still use them; removing them is the
owner's choice.

Rows that come in many small batches are kept beside the table and merged into
it together, so that the table is not written again for every batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> str:
    """Order-independent content hash of a DataFrame: ``rows:sum(xxhash64(row))``.

    Nulls count by their place, as a hash of the values alone skips them.
    """
    cols = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    row = df.select(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(20,0)")), F.lit(0)).cast("string").alias("h"),
    ).collect()[0]
    return f"{row['n']}:{row['h']}"


class TableStore:
    """Versioned tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_dirs(self, name: str) -> list[tuple[int, str, bool]]:
        p, fs = self._fs(self.path(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            base = st.getPath().getName()
            if st.isDirectory() and base.startswith("v="):
                try:
                    num = int(base[2:])
                except ValueError:
                    continue
                full = st.getPath().toString()
                done = fs.exists(self._Path(full + "/_SUCCESS"))
                out.append((num, full, done))
        return sorted(out)

    def latest(self, name: str) -> str | None:
        committed = [full for _, full, done in self._version_dirs(name) if done]
        return committed[-1] if committed else None

    def read(self, name: str) -> DataFrame | None:
        path = self.latest(name)
        return self.spark.read.parquet(path) if path else None

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next version of ``name`` and return the path of that version."""
        taken = [num for num, _, _ in self._version_dirs(name)]
        target = f"{self.path(name)}/v={(max(taken) + 1 if taken else 1):06d}"
        df.write.mode("errorifexists").parquet(target)
        return target

    # -- upserts -------------------------------------------------------------

    def _waiting(self, name: str) -> str:
        """The folder of rows to be merged into the present version of `name`."""
        latest = self.latest(name)
        return f"{self.path(name)}-arrived/after-{latest.rsplit('/', 1)[1] if latest else 'none'}"

    def arrive(self, name: str, df: DataFrame) -> None:
        """Keep rows until the next `merge_arrived`; this costs no more the larger the table is."""
        df.write.parquet(f"{self._waiting(name)}/{uuid.uuid4()}")

    def merge_arrived(self, name: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Write `merge(table, arrived rows)` as the next version of `name`, if rows arrived since the last one.

        `merge` must bear rows that arrive twice.  If it stops midway, the rows still wait for the next call.
        """
        folder, fs = self._fs(self._waiting(name))
        done = fs.globStatus(self._Path(f"{folder}/*/_SUCCESS")) if fs.exists(folder) else []
        if done:
            arrived = self.spark.read.parquet(*sorted(s.getPath().getParent().toString() for s in done))
            self.write(name, merge(self.read(name), arrived))
