"""Small landed tables built row by row for the tests.

All names, ids and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from leaguelens import schemas
from leaguelens.sources.snapshot import Snapshot

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def stats(points: int, minutes: int = 90, bonus: int = 0) -> tuple:
    return (minutes, 0, 0, 0, 0, 0, 0, 0, bonus, 0, points, False)


def pick(element: int, slot: int) -> tuple:
    return (element, slot, slot == 1, slot == 2, 2 if slot == 1 else 1)


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.RAW_TABLES[table]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def league(id, name="Made-up League", fetched=0, **kw):
    return {"id": id, "name": name, "scoring": "h", "draft_status": "post", "start_event": 1,
            "stop_event": 38, "created": T0, "fetched_at": at(fetched), **kw}


def entry(league_id, entry_id, team, first, last="Doe", short="TM", fetched=0):
    return {"entry_id": entry_id, "league_id": league_id, "entry_name": team,
            "player_first_name": first, "player_last_name": last, "short_name": short,
            "joined_time": T0, "fetched_at": at(fetched)}


def player(id, web_name, element_type):
    return {"id": id, "web_name": web_name, "first_name": "F", "second_name": "S",
            "element_type": element_type, "club": 1, "status": "a"}


def history(id, team, gw, points, total, fetched=0):
    return {"id": id, "entry": team, "event": gw, "points": points, "total_points": total,
            "rank": None, "rank_sort": None, "event_transfers": 0, "points_on_bench": 0,
            "fetched_at": at(fetched)}


def live(player_id, gw, points, fetched=0, key=None, bonus=0):
    return {"source_file": f"gw/{gw}_live.json",
            "element_key": str(player_id) if key is None else key,
            "stats": stats(points, bonus=bonus), "fetched_at": at(fetched)}


def lineup(league_id, team, gw, picks, fetched=0, path=None):
    return {"source_file": path or f"landing/league_{league_id}/team_{team}/{gw}_event.json",
            "fetched_at": at(fetched), "picks": picks}


def swap(id, league_id, team, gw, pin, pout, result="a", kind="w", fetched=0):
    return {"id": id, "league_id": league_id, "entry": team, "event": gw, "element_in": pin,
            "element_out": pout, "kind": kind, "result": result,
            "priority": 1 if kind == "w" else None, "added": at(-1), "fetched_at": at(fetched)}


def status(gw, fetched=0):
    return {"event": gw, "status_date": "2024-05-01", "bonus_added": True, "points": "r",
            "fetched_at": at(fetched)}


def snapshot(spark, **tables) -> Snapshot:
    raw = {t: frame(spark, t, tables.get(t, [])) for t in schemas.RAW_TABLES}
    return Snapshot(spark, raw)


def rows(df, *cols):
    """The rows of ``df`` as sorted tuples of ``cols`` (all columns if none)."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, x) for x in t))
