"""The season summary of every team, kept current while all documents stream in.

No table is read whole at the start: team listings and footballers are streams
like the scores, so a new name or position reaches results that exist already.
Two tables by gameweek lie between the landed documents and the summary, the
scored swaps and the bench gaps. A batch works out only the gameweeks it touches.
Both are kept for unlisted teams too, so that a team whose listing lands last has
its full totals at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.plans import lineups, quality, transfers
from leaguelens.sources import loads
from leaguelens.sources.merge import MergeTarget
from leaguelens.sources.state import MERGED_TABLES
from leaguelens.streaming.live import (
    _empty_state,
    _gws,
    _out,
    _read_or_empty,
    reported_gameweeks,
    run_stream,
    tagged_streams,
    untag,
)

STATES = ("load_league_entries", "load_players", "load_team_history", "load_player_points",
          "lineup_docs_state", "swap_state")


def _weeks(target: MergeTarget, gameweeks: list[int | None]) -> DataFrame:
    """The merged rows of some gameweeks; files of others are not read where the
    table is kept by gameweek."""
    if target.store.exists(target.state.name):
        return target.store.read_gameweeks(target.state.name, gameweeks)
    return _empty_state(target.spark, target.state.name)


def _gameweeks(*parts: DataFrame | None) -> list[int | None]:
    """The distinct gameweeks of some tables, a season at most."""
    return list({r.gw for part in parts if part is not None for r in part.distinct().collect()})


def stream_season_summary(spark: SparkSession, landing: str, out: str | None = None,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps one row per listed team current: names, season score, best and worst
    gameweek, accepted swaps with their net effect, and bench points lost.

    Rows may land in any order and more than once; after all of them the table
    equals the season summary of one load. Each batch merges its rows first and
    writes the summary last, so a batch repeated after a failure mends whatever
    was left undone.
    """
    out = _out(spark, out, "season-summary")
    state = {name: MergeTarget(spark, f"{out}/tables", name) for name in STATES}
    entries, players, history, points, docs, swaps = state.values()
    store = entries.store

    def summary() -> DataFrame:
        scored = (store.read("scored_swaps") if store.exists("scored_swaps")
                  else transfers.score_swaps(_read_or_empty(swaps), _read_or_empty(points)))
        gaps = store.read("bench_gaps") if store.exists("bench_gaps") else gaps_of([])
        listed = _read_or_empty(entries)
        by_position = lineups.bench_loss_by_position(gaps, listed, ordered=False)
        return quality.team_season_summary(
            listed, _read_or_empty(history), transfers.transfer_net_by_team(scored, listed),
            lineups.bench_loss_by_team(by_position))

    def gaps_of(gameweeks: list[int | None]) -> DataFrame:
        picks = loads.document_picks(_weeks(docs, gameweeks))
        return lineups.bench_gaps(lineups.scored_picks(picks, _weeks(points, gameweeks),
                                                       _read_or_empty(players)))

    def weeks_of_players(landed: DataFrame) -> DataFrame:
        """Gameweeks with a lineup that has one of the landed footballers."""
        ids = MERGED_TABLES["load_players"].candidates(landed).select("player_id").distinct()
        picks = loads.document_picks(_read_or_empty(docs)).select("gw", "player_id").distinct()
        return picks.join(ids, "player_id", "left_semi").select("gw")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        landed = {name: untag(batch, target.state.source) for name, target in state.items()}
        moved = reported_gameweeks(store, "scored_swaps", landed["swap_state"])
        swap_weeks = _gameweeks(_gws(landed["swap_state"], "swap_state"), moved,
                                _gws(landed["load_player_points"], "load_player_points", -1))
        for name, target in state.items():
            target.merge(landed[name])
        if swap_weeks:
            week_swaps = _weeks(swaps, swap_weeks)
            scores = _weeks(points, [gw + 1 for gw in swap_weeks if gw is not None])
            store.write_gameweeks("scored_swaps", transfers.score_swaps(week_swaps, scores),
                                  swap_weeks, "waiver_gw")
        new_players = None if landed["load_players"].isEmpty() else weeks_of_players(landed["load_players"])
        bench_weeks = _gameweeks(_gws(landed["lineup_docs_state"], "lineup_docs_state"),
                                 _gws(landed["load_player_points"], "load_player_points"), new_players)
        if bench_weeks:
            store.write_gameweeks("bench_gaps", gaps_of(bench_weeks), bench_weeks)
        store.write("season_summary", summary())
        batch.unpersist()

    sources = tuple(target.state.source for target in state.values())
    run_stream(tagged_streams(spark, landing, sources, max_files_per_trigger), handle,
               f"{out}/checkpoints/season-summary", available_now)
    return store.read("season_summary") if store.exists("season_summary") else summary()
