"""Run reference SQL in DuckDB over a data folder and compare it with a Spark result."""

import datetime as dt
import math
import os

import duckdb


def duck(root: str, sql: str, tables=("examples", "datasets", "models", "score_requests", "round_log", "fit_settings", "sparse_examples", "libsvm_lines", "embeddings", "lineitem")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-9 else float(f"{v + 0.0:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, duck_rows, columns):
    a = sorted(tuple(_norm(r[c]) for c in columns) for r in spark_rows)
    b = sorted(tuple(_norm(x) for x in r) for r in duck_rows)
    return a, b


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(x, y):
    x, y = _naive_utc(x), _naive_utc(y)
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_rows, duck_rows, columns, key_count):
    """Rows match on the first ``key_count`` columns exactly and on the rest within 1e-9."""
    a = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=lambda t: tuple(map(str, t[:key_count])))
    b = sorted((tuple(r) for r in duck_rows), key=lambda t: tuple(map(str, t[:key_count])))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
