"""Checks of the landed data and the season summary built on every analysis.

The checks make bad or inconsistent input visible: totals that disagree,
incomplete lineups, ids with no dimension row, rows the scans set aside, and
how many landed rows were repeats or superseded versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import FIRST_BENCH_SLOT, lineup_path_key, strict_long
from leaguelens.operators.dedupe import latest_per_key


def check_history_vs_lineups(picks: DataFrame, player_points: DataFrame,
                             team_history: DataFrame,
                             first_bench_slot: int = FIRST_BENCH_SLOT) -> DataFrame:
    """Team gameweeks whose reported points differ from the sum of their
    starters' live scores (a pick without a score counts 0)."""
    pts = player_points.select("player_id", "gw", "points")
    starters = (picks.join(pts, ["player_id", "gw"], "left")
                .groupBy("league_id", "team_id", "gw")
                .agg(F.coalesce(F.sum(F.when(F.col("slot") < first_bench_slot,
                                             F.coalesce(F.col("points"), F.lit(0)))),
                                F.lit(0)).cast("long").alias("lineup_points")))
    hist = team_history.select("team_id", "gw", F.col("points").alias("history_points"))
    return (starters.join(hist, ["team_id", "gw"], "inner")
            .where(~F.col("history_points").eqNullSafe(F.col("lineup_points")))
            .select("league_id", "team_id", "gw", "history_points", "lineup_points"))


def check_cumulative_totals(team_history: DataFrame) -> DataFrame:
    """History rows whose upstream season score differs from the running sum
    of the team's weekly points. A team's rows are one small window
    partition (one row per gameweek)."""
    w = (Window.partitionBy("team_id").orderBy("gw")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = team_history.select("team_id", "gw", "points", "total_points",
                                  F.sum("points").over(w).cast("long").alias("running_total"))
    return running.where(~F.col("total_points").eqNullSafe(F.col("running_total")))


def lineup_anomalies(lineup_docs: DataFrame, squad_size: int = 15) -> DataFrame:
    """Latest landed lineup documents that are not a full lineup of
    ``squad_size`` distinct slots and footballers."""
    latest = latest_per_key(lineup_docs, ["source_file"], ["fetched_at"], ["picks"])
    slots = F.filter(F.transform("picks", lambda p: p["position"]),
                     lambda s: s.between(1, squad_size))
    elements = F.filter(F.transform("picks", lambda p: p["element"]), lambda e: e.isNotNull())
    counted = latest.select(
        "source_file",
        F.size("picks").cast("long").alias("n_picks"),
        F.size(F.array_distinct(slots)).cast("long").alias("n_positions"),
        F.size(F.array_distinct(elements)).cast("long").alias("n_players"))
    full = ((F.col("n_picks") == squad_size) & (F.col("n_positions") == squad_size)
            & (F.col("n_players") == squad_size))
    return counted.where(~F.coalesce(full, F.lit(False)))


def _refs(df: DataFrame, ids, table: str, kind: str) -> DataFrame:
    return (df.select(ids.alias("ref_id")).where(F.col("ref_id").isNotNull())
            .groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(kind).alias("ref_kind"), "ref_id",
                    F.lit(table).alias("source_table"), "n_rows"))


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Team and footballer ids referred to by landed facts but listed in no
    dimension document, with the number of referring rows per table.
    References are counted per id first, so only one row per id meets the
    anti-join with the dimension."""
    history, swaps = raw["entry_history"], raw["swap_requests"]
    docs, live = raw["lineup_docs"], raw["live_stats"]
    teams = _refs(history, F.col("entry"), "entry_history", "team").unionByName(
        _refs(swaps, F.col("entry"), "swap_requests", "team")).unionByName(
        _refs(docs, lineup_path_key(F.col("source_file"), 2), "lineup_docs", "team"))
    players = _refs(
        swaps.select(F.explode(F.array_distinct(F.array("element_in", "element_out"))).alias("e")),
        F.col("e"), "swap_requests", "player").unionByName(
        _refs(docs.select(F.explode("picks").alias("p")), F.col("p.element"),
              "lineup_docs", "player")).unionByName(
        _refs(live, strict_long(F.col("element_key")), "live_stats", "player"))
    known_teams = raw["league_entries"].select(F.col("entry_id").alias("ref_id"))
    known_players = raw["player_pool"].select(F.col("id").alias("ref_id"))
    return (teams.join(known_teams, "ref_id", "left_anti")
            .unionByName(players.join(known_players, "ref_id", "left_anti"))
            .select("ref_kind", "ref_id", "source_table", "n_rows"))


def rejected_rows(rejected: DataFrame) -> DataFrame:
    """Number of set-aside landed rows per table and reason."""
    return (rejected.groupBy("source_table", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


# Landed table -> the key whose latest fetched version the loads keep.
SNAPSHOT_KEYS: dict[str, list[str]] = {
    "leagues": ["id"],
    "league_entries": ["league_id", "entry_id"],
    "event_status": ["event", "status_date"],
    "player_pool": [],
    "entry_history": ["entry", "event"],
    "live_stats": ["source_file", "element_key"],
    "lineup_docs": ["source_file"],
    "swap_requests": ["id"],
}


def _table_quality(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if keys and "fetched_at" in df.columns:
        w = Window.partitionBy(*keys)
        newest = F.max("fetched_at").over(w)
        keyed = F.lit(True)
        for k in keys:
            keyed = keyed & F.col(k).isNotNull()
        old = keyed & F.col("fetched_at").isNotNull() & (F.col("fetched_at") < newest)
        distinct = distinct.withColumn("_old", F.when(old, 1).otherwise(0))
    else:
        distinct = distinct.withColumn("_old", F.lit(0))
    return distinct.agg(
        F.lit(table).alias("source_table"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1))).cast("long")
        .alias("exact_repeats"),
        F.coalesce(F.sum("_old"), F.lit(0)).cast("long").alias("superseded"))


def snapshot_quality(raw: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, exact repeats, and superseded versions (distinct
    rows older than the newest landed version of their key)."""
    parts = [_table_quality(raw[t], t, keys) for t, keys in SNAPSHOT_KEYS.items() if t in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def team_season_summary(entries: DataFrame, team_history: DataFrame,
                        net_by_team: DataFrame, loss_by_team: DataFrame) -> DataFrame:
    """One row per listed team: latest season score, best and worst week,
    accepted swaps and their net effect, and bench points lost. Every input
    is aggregated per team before it is joined."""
    season = (team_history.groupBy("team_id")
              .agg(F.max_by("total_points", "gw").alias("total_points"),
                   F.max("points").alias("best_gw_points"),
                   F.min("points").alias("worst_gw_points")))
    swaps = net_by_team.select("league_id", "team_id", F.col("swaps").alias("_swaps"),
                               F.col("net_total").alias("swap_net"))
    bench = loss_by_team.select("league_id", "team_id", F.col("bench_pts").alias("_bench"))
    return (entries.select("league_id", "team_id", "team_name", F.col("first_name").alias("name"))
            .join(season, "team_id", "left")
            .join(swaps, ["league_id", "team_id"], "left")
            .join(bench, ["league_id", "team_id"], "left")
            .select("league_id", "team_id", "team_name", "name", "total_points",
                    "best_gw_points", "worst_gw_points",
                    F.coalesce(F.col("_swaps"), F.lit(0)).cast("long").alias("accepted_swaps"),
                    "swap_net",
                    F.coalesce(F.col("_bench"), F.lit(0)).cast("long").alias("bench_pts")))
