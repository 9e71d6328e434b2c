"""Declared schemas of the landed snapshot tables.

Every scan reads with one of these schemas instead of inferring one, so a
malformed file cannot change a column's type and no inference pass over the
data is needed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


LEAGUES = _fields(
    ("id", LongType()),
    ("name", StringType()),
    ("admin_entry", LongType()),
    ("scoring", StringType()),
    ("draft_status", StringType()),
    ("start_event", LongType()),
    ("stop_event", LongType()),
    ("max_entries", LongType()),
    ("created", TimestampType()),
    ("fetched_at", TimestampType()),
)

LEAGUE_ENTRIES = _fields(
    ("entry_id", LongType()),
    ("league_id", LongType()),
    ("entry_name", StringType()),
    ("player_first_name", StringType()),
    ("player_last_name", StringType()),
    ("short_name", StringType()),
    ("joined_time", TimestampType()),
    ("fetched_at", TimestampType()),
)

EVENT_STATUS = _fields(
    ("event", LongType()),
    ("status_date", StringType()),
    ("bonus_added", BooleanType()),
    ("points", StringType()),
    ("fetched_at", TimestampType()),
)

PLAYER_POOL = _fields(
    ("id", LongType()),
    ("web_name", StringType()),
    ("first_name", StringType()),
    ("second_name", StringType()),
    ("element_type", LongType()),
    ("club", LongType()),
    ("status", StringType()),
)

ENTRY_HISTORY = _fields(
    ("id", LongType()),
    ("entry", LongType()),
    ("event", LongType()),
    ("points", LongType()),
    ("total_points", LongType()),
    ("rank", LongType()),
    ("rank_sort", LongType()),
    ("event_transfers", LongType()),
    ("points_on_bench", LongType()),
    ("fetched_at", TimestampType()),
)

LIVE_STATS_STATS = _fields(
    ("minutes", LongType()),
    ("goals_scored", LongType()),
    ("assists", LongType()),
    ("clean_sheets", LongType()),
    ("goals_conceded", LongType()),
    ("own_goals", LongType()),
    ("yellow_cards", LongType()),
    ("saves", LongType()),
    ("bonus", LongType()),
    ("bps", LongType()),
    ("total_points", LongType()),
    ("in_dreamteam", BooleanType()),
)

LIVE_STATS = _fields(
    ("source_file", StringType()),
    ("element_key", StringType()),
    ("stats", LIVE_STATS_STATS),
    ("fetched_at", TimestampType()),
)

PICK = _fields(
    ("element", LongType()),
    ("position", LongType()),
    ("is_captain", BooleanType()),
    ("is_vice_captain", BooleanType()),
    ("multiplier", LongType()),
)

LINEUP_DOCS = _fields(
    ("source_file", StringType()),
    ("fetched_at", TimestampType()),
    ("picks", ArrayType(PICK, True)),
)

SWAP_REQUESTS = _fields(
    ("id", LongType()),
    ("league_id", LongType()),
    ("entry", LongType()),
    ("event", LongType()),
    ("element_in", LongType()),
    ("element_out", LongType()),
    ("kind", StringType()),
    ("result", StringType()),
    ("priority", LongType()),
    ("added", TimestampType()),
    ("fetched_at", TimestampType()),
)

# Landed table name -> declared schema.
RAW_TABLES: dict[str, StructType] = {
    "leagues": LEAGUES,
    "league_entries": LEAGUE_ENTRIES,
    "event_status": EVENT_STATUS,
    "player_pool": PLAYER_POOL,
    "entry_history": ENTRY_HISTORY,
    "live_stats": LIVE_STATS,
    "lineup_docs": LINEUP_DOCS,
    "swap_requests": SWAP_REQUESTS,
}
