"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ["members", "films", "film_ratings", "page_lines", "genres", "occupations"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, places=6):
    cols = df.columns
    return cols, sorted(
        (tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr
    )


def rows_of_duck(con, sql, places=6):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(_norm(v, places) for v in r) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, places=6):
    scols, srows = rows_of_spark(df, places)
    dcols, drows = rows_of_duck(con, sql, places)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    for a, b in zip(srows, drows):
        assert a == b, f"first differing row:\n spark {a}\n duck  {b}"
