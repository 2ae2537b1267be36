"""Reproducible per-row uniform draws.

``u(salt, id) = (first 8 hex digits of md5(salt + ':' + id) read as an
unsigned 32-bit integer + 0.5) / 2^32`` lies strictly inside (0, 1).  It
depends only on the salt and the row id, never on partitioning, file layout or
core count, so a sample drawn with it is the same on any cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(salt: Column | str, row_id: Column | str) -> Column:
    """The draw ``u(salt, id)`` as a double Column."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    id_col = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(salt_col.cast("string"), F.lit(":"), id_col.cast("string")))
    unsigned = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (unsigned.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def uniform_py(salt: str, row_id: int) -> float:
    """Pure-Python form of :func:`uniform`, for checks on small inputs."""
    digest = hashlib.md5(f"{salt}:{row_id}".encode()).hexdigest()
    return (int(digest[:8], 16) + 0.5) / TWO_POW_32


def round_salt(base: Column | str, round_no: int, step: int | None = None) -> Column:
    """Salt of one round (and local step): ``base:round`` or ``base:round:step``."""
    base_col = F.lit(base) if isinstance(base, str) else base
    parts = [base_col.cast("string"), F.lit(f":{round_no}")]
    if step is not None:
        parts.append(F.lit(f":{step}"))
    return F.concat(*parts)


def content_hash(columns: list[str], array: str) -> Column:
    """Hash of a row's columns that tells nulls apart by their place, also inside the column ``array``.

    The plain hash skips nulls, so (null, 1) and (1, null) would look equal.
    """
    flags = [F.col(c).isNull() for c in columns]
    return F.xxhash64(*columns, *flags, F.transform(array, lambda v: v.isNull()))
