"""Row comparison of a Spark result with DuckDB over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["leagues", "league_entries", "event_status", "player_pool", "entry_history",
          "live_stats", "lineup_docs", "swap_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def diff(spark_df, sf_dir: str, sql: str) -> str | None:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(sf_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} duckdb {dcols}"
    if srows != drows:
        only_s = list((srows - drows).items())[:5]
        only_d = list((drows - srows).items())[:5]
        return (f"rows differ: spark {sum(srows.values())} duckdb {sum(drows.values())}; "
                f"only spark {only_s}; only duckdb {only_d}")
    return None
