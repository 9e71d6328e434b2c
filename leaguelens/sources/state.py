"""Canonical tables kept as merged state.

Each state table has a key and an order: merging new landed rows keeps, per
key, the row largest in that order, over the union of the current table and
the new rows. The result does not depend on how rows are split into batches
or in which order batches come, and merging the same rows again changes
nothing, so a merge can be retried after a failure without harm.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import lineup_path_key
from leaguelens.operators.dedupe import latest_per_key
from leaguelens.sources import loads

@dataclass(frozen=True)
class StateTable:
    """A canonical table kept as merged state: one row per ``keys``, the row
    largest in ``order`` winning. ``candidates`` turns landed rows into rows
    of the table's shape before the merge."""
    name: str
    source: str
    keys: tuple[str, ...] | None
    order: tuple[str, ...]
    candidates: Callable[[DataFrame], DataFrame]


def _league_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull()).select(
        F.col("id").alias("league_id"), "name", "admin_entry", "scoring", "draft_status",
        "start_event", "stop_event", "max_entries", "created", "fetched_at")


def _entry_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("entry_id").isNotNull() & F.col("league_id").isNotNull()).select(
        "league_id", F.col("entry_id").alias("team_id"), F.col("entry_name").alias("team_name"),
        F.col("player_first_name").alias("first_name"),
        F.col("player_last_name").alias("last_name"), "short_name", "fetched_at")


def _status_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("event").alias("gw"), "status_date", "bonus_added", "points",
                     "fetched_at")


def _player_rows(df: DataFrame) -> DataFrame:
    return loads.load_players(df.where(F.col("id").isNotNull()))


def _history_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("entry").isNotNull() & F.col("event").isNotNull()).select(
        F.col("entry").alias("team_id"), F.col("event").alias("gw"), "id", "points",
        "total_points", "event_transfers", "points_on_bench", "fetched_at")


def _points_rows(df: DataFrame) -> DataFrame:
    return loads.player_points_candidates(df).select(
        "player_id", "gw", "points", "minutes", "bonus", "fetched_at")


def _doc_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "source_file",
        lineup_path_key(F.col("source_file"), 1).alias("league_id"),
        lineup_path_key(F.col("source_file"), 2).alias("team_id"),
        lineup_path_key(F.col("source_file"), 3).alias("gw"),
        "picks", "fetched_at").where(F.col("league_id").isNotNull())


def _swap_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull()).select(
        "league_id", F.col("id").alias("txn_id"), F.col("entry").alias("team_id"),
        F.col("event").alias("gw"), F.col("element_in").alias("player_in_id"),
        F.col("element_out").alias("player_out_id"), "kind", "result", "priority", "added",
        "fetched_at")


STATE_TABLES: dict[str, StateTable] = {s.name: s for s in (
    StateTable("load_leagues", "leagues", ("league_id",), ("fetched_at",), _league_rows),
    StateTable("load_league_entries", "league_entries", ("league_id", "team_id"),
               ("fetched_at",), _entry_rows),
    # Status items are kept as landed, every item once: no key.
    StateTable("event_status_state", "event_status", None, (), _status_rows),
    StateTable("load_team_history", "entry_history", ("team_id", "gw"), ("fetched_at", "id"),
               _history_rows),
    StateTable("load_player_points", "live_stats", ("player_id", "gw"),
               ("fetched_at", "points"), _points_rows),
    StateTable("lineup_docs_state", "lineup_docs", loads.DOCUMENT_KEY, ("fetched_at",),
               _doc_rows),
    StateTable("swap_state", "swap_requests", ("txn_id",), ("fetched_at",), _swap_rows),
)}

# All tables that batches can be merged into. A refresh reads the footballers whole,
# a stream merges them as well. They carry no time of landing, so a known position
# wins over none.
MERGED_TABLES = STATE_TABLES | {"load_players": StateTable(
    "load_players", "player_pool", ("player_id",), ("element_type", "web_name"), _player_rows)}


def merge_rows(current: DataFrame | None, new_rows: DataFrame, state: StateTable) -> DataFrame:
    """The state after merging ``new_rows`` (already in the table's shape)
    into ``current``: per key, the row largest in the table's order."""
    if current is not None and state.keys is None:
        # Keyless items are added once, however often a run reads them again.
        return current.unionByName(new_rows.exceptAll(current))
    both = new_rows if current is None else current.unionByName(new_rows)
    if state.keys is None:
        return both
    values = [c for c in both.columns if c not in state.keys]
    return latest_per_key(both, state.keys, state.order, values).select(*both.columns)


# Columns of the public swap table; the state keeps ``fetched_at`` as well.
SWAP_COLUMNS = ("league_id", "txn_id", "team_id", "gw", "player_in_id", "player_out_id",
                "kind", "result", "priority", "added")
