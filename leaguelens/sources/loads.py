"""Canonical tables built from the landed snapshot tables.

Each ``load_*`` function takes the raw DataFrame(s) and returns the canonical
table: typed, renamed, one row per key (the latest landed version), with rows
whose keys are missing or unparseable set aside. ``rejected`` returns those
set-aside rows so that bad input stays visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import (
    lineup_path_key,
    live_file_gameweek,
    strict_long,
)
from leaguelens.operators.dedupe import latest_per_key


def load_leagues(leagues: DataFrame) -> DataFrame:
    """One row per league id, from its latest landed details document."""
    valid = leagues.where(F.col("id").isNotNull())
    latest = latest_per_key(valid, ["id"], ["fetched_at"])
    return latest.select(
        F.col("id").alias("league_id"), "name", "admin_entry", "scoring", "draft_status",
        "start_event", "stop_event", "max_entries", "created", "fetched_at")


def load_league_entries(league_entries: DataFrame) -> DataFrame:
    """The team dimension: one row per (league_id, team_id), from the latest
    listing of that league. A later snapshot that renames a team wins."""
    valid = league_entries.where(F.col("entry_id").isNotNull() & F.col("league_id").isNotNull())
    latest = latest_per_key(valid, ["league_id", "entry_id"], ["fetched_at"],
                            ["entry_name", "player_first_name", "player_last_name",
                             "short_name", "fetched_at"])
    return latest.select(
        "league_id", F.col("entry_id").alias("team_id"),
        F.col("entry_name").alias("team_name"),
        F.col("player_first_name").alias("first_name"),
        F.col("player_last_name").alias("last_name"),
        "short_name", "fetched_at")


def load_event_status(event_status: DataFrame) -> DataFrame:
    """Gameweek status items, copied unchanged."""
    return event_status.select(F.col("event").alias("gw"), "status_date", "bonus_added", "points")


def load_players(player_pool: DataFrame) -> DataFrame:
    """The player dimension: id, display name and position code."""
    return player_pool.select(F.col("id").alias("player_id"), "web_name", "element_type")


def load_team_history(entry_history: DataFrame) -> DataFrame:
    """One row per (team, gameweek): the latest landed history item, the later
    ``fetched_at`` and then the larger id winning. Rank fields are dropped;
    the upstream season score is kept as reported."""
    valid = entry_history.where(F.col("entry").isNotNull() & F.col("event").isNotNull())
    latest = latest_per_key(valid, ["entry", "event"], ["fetched_at", "id"],
                            ["id", "points", "total_points", "event_transfers",
                             "points_on_bench", "fetched_at"])
    return latest.select(
        F.col("entry").alias("team_id"), F.col("event").alias("gw"), "id", "points",
        "total_points", "event_transfers", "points_on_bench", "fetched_at")


def _live_keys(live_stats: DataFrame) -> DataFrame:
    return live_stats.select(
        strict_long(F.col("element_key")).alias("player_id"),
        live_file_gameweek(F.col("source_file")).alias("gw"),
        F.col("stats.total_points").alias("points"),
        F.col("stats.minutes").alias("minutes"),
        F.col("stats.bonus").alias("bonus"),
        "fetched_at")


def player_points_candidates(live_stats: DataFrame) -> DataFrame:
    """Live score rows with parsed keys, before deduplication."""
    return _live_keys(live_stats).where(F.col("player_id").isNotNull() & F.col("gw").isNotNull())


def load_player_points(live_stats: DataFrame) -> DataFrame:
    """One score row per (footballer, gameweek). The footballer id comes from
    the map key and the gameweek from the file path; the latest landed file
    wins (a bonus revision replaces the earlier score), then the larger score."""
    return latest_per_key(player_points_candidates(live_stats), ["player_id", "gw"],
                          ["fetched_at", "points"], ["points", "minutes", "bonus", "fetched_at"])


# A document is one path; the keys parsed from it come first so that the
# deduplication sorts on integers and compares paths only between copies.
TEAM = ("league_id", "team_id")
DOCUMENT_KEY = (*TEAM, "gw", "source_file")


def lineup_documents(lineup_docs: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Lineup documents with league, team and gameweek parsed from the path
    (rows whose path is not a lineup document are dropped), one per path:
    the one landed last. Of a pick, only its slot and footballer are read; as two
    plain arrays they are a third of the picks' size where documents are sorted.
    Documents that are equal in ``together`` are brought to one task."""
    keyed = lineup_docs.select(
        "source_file", "fetched_at", F.col("picks.position").alias("slots"), F.col("picks.element").alias("elements"),
        lineup_path_key(F.col("source_file"), 1).alias("league_id"),
        lineup_path_key(F.col("source_file"), 2).alias("team_id"),
        lineup_path_key(F.col("source_file"), 3).alias("gw"),
    ).where(F.col("league_id").isNotNull())
    keyed = keyed.repartition(*together) if together else keyed
    latest = latest_per_key(keyed, DOCUMENT_KEY, ["fetched_at"], ["slots", "elements", "fetched_at"])
    picks = F.arrays_zip("slots", "elements").cast("array<struct<position: bigint, element: bigint>>")
    return latest.select(*DOCUMENT_KEY, picks.alias("picks"), "fetched_at")


def lineup_picks(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per pick of the lineup documents (one per path, keys parsed)
    of listed teams. Captaincy and multiplier fields are dropped."""
    listed = entries.select("league_id", "team_id")
    return document_picks(documents.join(listed, ["league_id", "team_id"], "left_semi"))


def document_picks(documents: DataFrame) -> DataFrame:
    """One row per pick of the lineup documents, of listed teams or not."""
    return (documents.select("league_id", "team_id", "gw", F.inline("picks"))
            .select("league_id", "team_id", "gw",
                    F.col("position").alias("slot"), F.col("element").alias("player_id")))


def load_lineups(lineup_docs: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per pick of the latest lineup document of each listed team and
    gameweek. Captaincy and multiplier fields are dropped.

    The documents are shuffled once, by team: finding the listed teams, the latest
    documents, and all sums over a team or its gameweeks then need no other shuffle."""
    return lineup_picks(lineup_documents(lineup_docs, TEAM), entries)


def load_swap_requests(swap_requests: DataFrame) -> DataFrame:
    """One row per swap request id, from its latest landed transactions
    document, whatever its result."""
    valid = swap_requests.where(F.col("id").isNotNull())
    latest = latest_per_key(valid, ["id"], ["fetched_at"])
    return latest.select(
        "league_id", F.col("id").alias("txn_id"), F.col("entry").alias("team_id"),
        F.col("event").alias("gw"), F.col("element_in").alias("player_in_id"),
        F.col("element_out").alias("player_out_id"), "kind", "result", "priority", "added")


# Why a load sets a landed row aside: per table, the reason and the test.
_REJECTIONS = {
    "leagues": ("null_key", lambda: F.col("id").isNull()),
    "league_entries": ("null_key", lambda: F.col("entry_id").isNull() | F.col("league_id").isNull()),
    "entry_history": ("null_key", lambda: F.col("entry").isNull() | F.col("event").isNull()),
    "swap_requests": ("null_key", lambda: F.col("id").isNull()),
    "live_stats": ("bad_key", lambda: strict_long(F.col("element_key")).isNull()
                   | live_file_gameweek(F.col("source_file")).isNull()),
    "lineup_docs": ("bad_path", lambda: lineup_path_key(F.col("source_file"), 1).isNull()),
}


def rejected_of(table: str, df: DataFrame) -> DataFrame | None:
    """The rows of landed table ``table`` that its load sets aside, as
    ``source_table, reason, row`` (the row as JSON text); None when the
    table's load sets nothing aside."""
    if table not in _REJECTIONS:
        return None
    reason, cond = _REJECTIONS[table]
    return df.where(cond()).select(
        F.lit(table).alias("source_table"), F.lit(reason).alias("reason"),
        F.to_json(F.struct(*df.columns)).alias("row"))


def rejected(raw: dict[str, DataFrame]) -> DataFrame:
    """Every landed row that a load sets aside, with its table and reason, as
    ``source_table, reason, row`` (the row as JSON text). A row with several
    faults is listed once, under its first reason."""
    parts = [rejected_of(t, raw[t]) for t in _REJECTIONS if t in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
