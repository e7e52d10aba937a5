"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("event_lines", "repo_langs", "post_lines", "tag_catalog", "hub_events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def _key(row):
    return tuple(("" if isinstance(v, float) else repr(_norm(v))) for v in row)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; floats compare with a relative tolerance."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}")
    a = sorted(spark_rows, key=lambda r: (_key(r), repr(_norm(r))))
    b = sorted(sql_rows, key=lambda r: (_key(r), repr(_norm(r))))
    ca, cb = Counter(map(_key, a)), Counter(map(_key, b))
    only_a = list((ca - cb).items())[:limit]
    only_b = list((cb - ca).items())[:limit]
    if only_a or only_b:
        problems.append(f"keys only in spark: {only_a}; only in sql: {only_b}")
        return problems
    for x, y in zip(a, b):
        if not _close(tuple(x), tuple(y)):
            problems.append(f"values differ: spark {x} vs sql {y}")
            if len(problems) > limit:
                break
    return problems
