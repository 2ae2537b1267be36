"""Hard negatives on made-up vectors, against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from gradshard.llm.negatives import mine_negatives

TABLE = "vec_id long, embedding array<double>, label int, score string, rank string"


def compared(rows, every):
    """All pairs, in plain order."""
    first = {}
    for i, vector, label in sorted((r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[2])):
        first.setdefault(i, (label, np.floor(256 * np.array(vector))))
    found = set()
    for i, (label, vector) in first.items():
        if i % every:
            continue
        scores = sorted((-int(v @ vector), j, other == label) for j, (other, v) in first.items() if j != i and len(v) == len(vector))
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            fits = [s for s in scores if not s[2] and -30 * positive <= -100 * s[0] <= -90 * positive][:10]
            found |= {(i, p, rank + 1, n, -positive, -negative) for rank, (negative, n, _) in enumerate(fits)}
    return found


def test_equals_comparing_all(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] * r.uniform(0.2, 2) + r.normal(size=12) * 0.2).tolist(), int(r.integers(3))) for i in range(5000)]
    # one vector comes 900 times, under different ids and labels
    rows += [(i, rows[7][1], i % 3) for i in range(6000, 6900)]
    rows += [(7000, None, 1), (7020, [0.1] * 12, None), (7040, [math.nan] + [0.1] * 11, 1), (7060, [None] * 12, 2), (7080, [math.inf] * 12, 2), (None, [1.0] * 12, 1)]
    rows += [(7100, [], 1), (7101, [], 1), (7200, [1.0, 2.0], 1), (7201, [1.0, 2.0], 1), (7202, [1.0, 1.0], 2), (7220, [0.0] * 12, 1), (7240, [-50.0] * 12, 2), rows[0], rows[100]]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], TABLE).repartition(3)
    found = [tuple(x) for x in mine_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == compared(rows, 20)


def test_empty_table(spark):
    assert mine_negatives(spark.createDataFrame([], TABLE), F.col("vec_id") % 20 == 0).count() == 0
