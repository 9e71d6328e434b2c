"""Entry points: each analysis run over a landed snapshot folder.

Every function takes a Spark session and the folder holding the landed
``<table>.parquet`` files and returns the analysis as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import refresh
from leaguelens.plans import hindsight, holdings, lineups, quality, reports, season, standings, transfers
from leaguelens.sources import reports_io
from leaguelens.sources.loads import rejected_of
from leaguelens.sources.snapshot import Snapshot
from leaguelens.sources.store import TableStore, materialize, shared_work_dir


# --- canonical loads -------------------------------------------------------

def _load(spark: SparkSession, root: str, out: str | None, name: str, source: str) -> DataFrame:
    """Writes canonical table ``name`` and the rows of its ``source`` that were set
    aside (``quarantine_<source>``) under ``out``, both replacing what was there,
    and returns the table."""
    snap, store = Snapshot.open(spark, root), TableStore(spark, out or shared_work_dir(spark, "loads"))
    store.write(name, snap.table(name))
    set_aside = rejected_of(source, snap.raw[source])
    if set_aside is not None:
        store.write(f"quarantine_{source}", set_aside)
    return store.read(name)


def load_leagues(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_leagues", "leagues")


def load_league_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_league_entries", "league_entries")


def load_event_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_event_status", "event_status")


def load_players(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_players", "player_pool")


def load_team_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_team_history", "entry_history")


def load_player_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_player_points", "live_stats")


def load_lineups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_lineups", "lineup_docs")


def load_swap_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load(spark, root, out, "load_swap_requests", "swap_requests")


# --- season ------------------------------------------------------------------

def current_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return season.current_gameweek(Snapshot.open(spark, root).event_status)


def distinct_teams(spark: SparkSession, root: str) -> DataFrame:
    return season.distinct_teams(Snapshot.open(spark, root).raw["league_entries"])


def gameweek_sequence(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return season.gameweek_sequence(season.current_gameweek(snap.event_status))


def missing_lineups(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return season.missing_lineups(snap.entries, snap.leagues,
                                  season.current_gameweek(snap.event_status),
                                  snap.raw["lineup_docs"])


def team_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return season.team_name_changes(Snapshot.open(spark, root).raw["league_entries"])


# --- standings -------------------------------------------------------------

def _team_points(snap: Snapshot) -> DataFrame:
    return standings.team_points(snap.team_history, snap.entries)


def team_points(spark: SparkSession, root: str) -> DataFrame:
    return _team_points(Snapshot.open(spark, root))


def _bracket_points(snap: Snapshot) -> DataFrame:
    return standings.bracket_points(_team_points(snap), snap.entries)


def bracket_points(spark: SparkSession, root: str) -> DataFrame:
    return _bracket_points(Snapshot.open(spark, root))


def bracket_points_for_bounds(spark: SparkSession, root: str,
                              brackets: Sequence[tuple[str, int, int]] = standings.SEASON_HALVES,
                              ) -> DataFrame:
    """Points per team within the caller's brackets: distinct names, each with
    its first and last gameweek. Brackets may overlap or leave gaps."""
    snap = Snapshot.open(spark, root)
    return standings.bracket_points(_team_points(snap), snap.entries, brackets)


def bracket_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return standings.bracket_leaderboard(_bracket_points(Snapshot.open(spark, root)))


def bracket_winners(spark: SparkSession, root: str) -> DataFrame:
    return standings.bracket_winners(_bracket_points(Snapshot.open(spark, root)))


def _running_standings(snap: Snapshot, ordered: bool = True) -> DataFrame:
    return standings.running_standings(_team_points(snap), snap.entries, ordered)


def running_standings(spark: SparkSession, root: str) -> DataFrame:
    return _running_standings(Snapshot.open(spark, root))


def standings_timeline(spark: SparkSession, root: str) -> DataFrame:
    return standings.standings_timeline(_running_standings(Snapshot.open(spark, root), False))


def cumulative_points(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return standings.cumulative_points(_team_points(snap), snap.entries)


def final_standings(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return standings.final_standings(_team_points(snap), snap.entries,
                                     season.current_gameweek(snap.event_status))


def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return standings.rank_changes(_running_standings(Snapshot.open(spark, root), False))


def weekly_top_scorers(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return standings.weekly_top_scorers(_team_points(snap), snap.entries)


# --- transfers ---------------------------------------------------------------

def _scored_swaps(snap: Snapshot) -> DataFrame:
    return transfers.score_swaps(snap.transactions, snap.player_points)


def _transfer_impact(snap: Snapshot) -> DataFrame:
    return transfers.transfer_impact(snap.transactions, snap.player_points, snap.players,
                                     snap.entries)


def transfer_impact(spark: SparkSession, root: str) -> DataFrame:
    return _transfer_impact(Snapshot.open(spark, root))


def best_transfers(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return transfers.name_swaps(transfers.best_transfers(_scored_swaps(snap)), snap.players,
                                snap.entries)


def worst_transfers(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return transfers.name_swaps(transfers.worst_transfers(_scored_swaps(snap)), snap.players,
                                snap.entries)


def dropped_player_points(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return transfers.dropped_player_points(snap.transactions, snap.player_points)


def transfer_net_by_team(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return transfers.transfer_net_by_team(_scored_swaps(snap), snap.entries)


def most_requested_players(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return transfers.most_requested_players(snap.transactions, snap.players)


def approx_most_requested_players(spark: SparkSession, root: str) -> DataFrame:
    return transfers.approx_most_requested_players(Snapshot.open(spark, root).transactions)


def swap_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return transfers.swap_request_outcomes(Snapshot.open(spark, root).transactions)


# --- bench -------------------------------------------------------------------

def _bench_gaps(snap: Snapshot) -> DataFrame:
    return lineups.bench_gaps(lineups.scored_picks(snap.picks, snap.player_points, snap.players))


def _bench_by_position(snap: Snapshot, ordered: bool = True) -> DataFrame:
    return lineups.bench_loss_by_position(_bench_gaps(snap), snap.entries, ordered)


def bench_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _bench_gaps(Snapshot.open(spark, root))


def bench_loss_by_position(spark: SparkSession, root: str) -> DataFrame:
    return _bench_by_position(Snapshot.open(spark, root))


def bench_loss_total(spark: SparkSession, root: str) -> DataFrame:
    return lineups.bench_loss_total(_bench_by_position(Snapshot.open(spark, root), False))


def bench_loss_by_team(spark: SparkSession, root: str) -> DataFrame:
    return lineups.bench_loss_by_team(_bench_by_position(Snapshot.open(spark, root), False))


def approx_distinct_players_used(spark: SparkSession, root: str) -> DataFrame:
    return lineups.approx_distinct_players_used(Snapshot.open(spark, root).picks)


# --- hindsight ---------------------------------------------------------------

def _lineup_positions(snap: Snapshot) -> DataFrame:
    return hindsight.lineup_positions(snap.picks, snap.player_points, snap.players)


def hindsight_lineups(spark: SparkSession, root: str) -> DataFrame:
    return hindsight.hindsight_lineups(_lineup_positions(Snapshot.open(spark, root)))


def season_without_swaps(spark: SparkSession, root: str) -> DataFrame:
    """The totals are written once, since each ranking reads them twice."""
    snap = Snapshot.open(spark, root)
    totals = hindsight.totals_without_swaps(_lineup_positions(snap), snap.player_points)
    return hindsight.season_without_swaps(materialize(spark, totals, "replay-totals"))


def missed_free_agents(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return hindsight.missed_free_agents(snap.picks, snap.player_points, snap.players)


def swap_value_while_held(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return holdings.swap_value_while_held(snap.transactions, snap.picks, snap.player_points)


def points_by_origin(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return holdings.points_by_origin(snap.picks, snap.player_points, snap.transactions)


# --- checks and summaries ---------------------------------------------------

def check_history_vs_lineups(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    return quality.check_history_vs_lineups(snap.picks, snap.player_points, snap.team_history)


def check_cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_cumulative_totals(Snapshot.open(spark, root).team_history)


def lineup_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.lineup_anomalies(Snapshot.open(spark, root).raw["lineup_docs"])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(Snapshot.open(spark, root).raw)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejected_rows(Snapshot.open(spark, root).rejected)


def snapshot_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_quality(Snapshot.open(spark, root).raw)


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot.open(spark, root)
    net = transfers.transfer_net_by_team(_scored_swaps(snap), snap.entries)
    bench = lineups.bench_loss_by_team(_bench_by_position(snap, False))
    return quality.team_season_summary(snap.entries, snap.team_history, net, bench)


# --- report files and stored tables -------------------------------------------

def write_report_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the swap impact report as CSV to ``target`` (replacing it) and
    returns the file read back with the report's column types."""
    impact = _transfer_impact(Snapshot.open(spark, root))
    target = target or shared_work_dir(spark, "transfer-impact-csv")
    reports_io.write_csv(impact, target)
    return reports_io.read_csv(spark, target, impact.schema)


def write_partitioned_reports(spark: SparkSession, root: str,
                              target: str | None = None) -> DataFrame:
    """Writes the swap impact report as one CSV folder per waiver gameweek
    (``waiver_gw=<G>``), replacing only the gameweeks written, and returns
    the rows per gameweek folder read back."""
    impact = _transfer_impact(Snapshot.open(spark, root))
    target = target or shared_work_dir(spark, "transfer-impact-by-gw")
    # Rows of a gameweek go to few tasks, so that its folder holds few files.
    reports_io.write_csv_by(impact.hint("rebalance", "waiver_gw"), target, "waiver_gw")
    back = reports_io.read_csv(spark, target, impact.schema, base_path=target)
    return back.groupBy("waiver_gw").agg(F.count(F.lit(1)).alias("row_count"))


def create_table_if_absent(spark: SparkSession, root: str, store_root: str | None = None,
                           name: str = "season_points") -> DataFrame:
    """Stores the weekly team series as table ``name`` unless that table
    exists; a second store under the same name (the bracket totals) leaves it
    unchanged. Returns the table's rows."""
    snap = Snapshot.open(spark, root)
    store = TableStore(spark, store_root or shared_work_dir(spark, "tables"))
    store.write_if_absent(name, _team_points(snap))
    store.write_if_absent(name, _bracket_points(snap))
    return store.read(name)


def export_dashboard_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes every league's dashboard files under ``out`` and returns one row per
    file: league, file name, rows. ``reports.dashboard_folder`` finds the files.

    The tables that several reports share (the team dimension, the weekly team
    series, the swap impact and the bench losses) are written once to the shared
    checkpoint folder first."""
    snap = Snapshot.open(spark, root)
    entries = materialize(spark, snap.entries, "dashboard-entries")
    points = materialize(spark, standings.team_points(snap.team_history, entries),
                         "dashboard-points")
    impact = materialize(spark, transfers.transfer_impact(
        snap.transactions, snap.player_points, snap.players, entries), "dashboard-impact")
    gaps = lineups.bench_gaps(lineups.scored_picks(snap.picks, snap.player_points, snap.players))
    bench = materialize(spark, lineups.bench_loss_by_position(gaps, entries, ordered=False),
                        "dashboard-bench")
    up, down = F.asc_nulls_last, F.desc_nulls_last
    lines = [
        reports.dashboard_lines(standings.bracket_points(points, entries), "results_",
                                [down("points"), up("full_name"), up("team_id")], F.col("bracket")),
        reports.dashboard_lines(standings.running_standings(points, entries, ordered=False),
                                "standings_ts", [up("gw"), up("pos"), up("team_id")]),
        reports.dashboard_lines(standings.cumulative_points(points, entries, ordered=False),
                                "cumm_points", [up("gw"), down("points"), up("team_id")]),
        reports.dashboard_lines(impact, "blunders_", [up("net_pts"), up("txn_id")], F.col("waiver_gw")),
        reports.dashboard_lines(transfers.best_transfers(impact), "top_df", [up("place")]),
        reports.dashboard_lines(transfers.worst_transfers(impact), "bottom_df", [up("place")]),
        reports.dashboard_lines(bench, "bench_pts", [up("name"), up("pts_lost"), up("team_id"), up("player_type")]),
        reports.dashboard_lines(lineups.bench_loss_total(bench, ordered=False), "total_bench_pts",
                                [up("bench_pts"), up("name")]),
    ]
    return reports.write_dashboard_files(
        spark, lines, snap.leagues, season.current_gameweek(snap.event_status),
        [name for name, _, _ in standings.DEFAULT_BRACKETS], out or shared_work_dir(spark, "dashboard"))


# --- batch refresh -------------------------------------------------------------

def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every canonical table and report of the snapshot, written as tables
    (and the reports as CSV) into a new output folder; returns the manifest."""
    return refresh.refresh_reports(spark, root)


def transfer_report(spark: SparkSession, root: str) -> DataFrame:
    """The swap impact report under the dashboard's headings, with the league
    and request id in front; unscored swaps keep null scores."""
    impact = _transfer_impact(Snapshot.open(spark, root))
    return reports.transfer_report(impact.select("league_id", "txn_id", *reports.TRANSFER_COLUMNS))


def gameweek_transfer_report(spark: SparkSession, root: str, gw: int | None = None) -> DataFrame:
    """The swap report of one gameweek, worst swap first and unscored swaps
    last. Without ``gw`` it is the last gameweek whose swaps are scored."""
    impact = _transfer_impact(Snapshot.open(spark, root))
    return reports.gameweek_transfer_report(
        impact.select("league_id", "txn_id", *reports.TRANSFER_COLUMNS), gw)
