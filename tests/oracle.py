"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("films", "film_ratings", "listing_pages", "counties", "artists", "artist_plays",
          "artist_pages", "preferences", "glucose_log", "food_log", "sensor_summary", "waveforms")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, dt.date)):
        try:
            return int(v)
        except Exception:
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(g, w, digits):
    """Equal, or floats less than half a unit of the last digit apart, wherever they would be rounded."""
    if isinstance(g, tuple) and isinstance(w, tuple):
        return len(g) == len(w) and all(_close(a, b, digits) for a, b in zip(g, w))
    if isinstance(g, float) and isinstance(w, float):
        return abs(g - w) <= 0.5 * 10.0 ** -digits or g == w
    return g == w


def assert_matches(df, con, sql, digits=6):
    def rows(found):
        exact = [tuple(_norm(v, 15) for v in r) for r in found]
        return sorted(exact, key=lambda r: _key(_norm(r, digits)))

    got, want = rows(df.collect()), rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, digits), f"{g} != {w}"
