"""Properties over the given tables: report order, brackets that cover the
season, independence of leagues and of the input's partitioning."""

import pytest
from pyspark.sql import functions as F

from builders import rows
from leaguelens import jobs
from leaguelens.functions.columns import lineup_path_key
from leaguelens.plans import lineups, standings, transfers
from leaguelens.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def _nulls_last_sorted(values, reverse=False):
    present = [v for v in values if v is not None]
    nulls = [v for v in values if v is None]
    return sorted(present, reverse=reverse) + nulls


def test_reports_come_in_report_order(spark, small):
    gws = [r.gw for r in jobs.running_standings(spark, small).collect()]
    assert gws == _nulls_last_sorted(gws)
    board = jobs.bracket_leaderboard(spark, small).collect()
    keys = [(r.league_id, r.bracket) for r in board]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or 0, k[1]))
    for key in set(keys):
        pts = [r.points for r in board if (r.league_id, r.bracket) == key]
        assert pts == _nulls_last_sorted(pts, reverse=True)
    totals = jobs.bench_loss_total(spark, small).collect()
    for league in {r.league_id for r in totals}:
        pts = [r.bench_pts for r in totals if r.league_id == league]
        assert pts == _nulls_last_sorted(pts)


def test_brackets_covering_the_season_sum_to_the_weekly_points(spark, small):
    snap = Snapshot.open(spark, small)
    tp = standings.team_points(snap.team_history, snap.entries)
    halves = standings.bracket_points(tp, snap.entries, (("a", 1, 19), ("b", 20, 38)))
    by_team = halves.groupBy("league_id", "team_id").agg(F.sum("points").alias("p"))
    weekly = (tp.where(F.col("gw").between(1, 38)).groupBy("league_id", "team_id")
              .agg(F.sum("points").alias("p")))
    assert rows(by_team) == rows(weekly)


def _reports(snap: Snapshot):
    tp = standings.team_points(snap.team_history, snap.entries)
    impact = transfers.transfer_impact(snap.transactions, snap.player_points, snap.players,
                                       snap.entries)
    gaps = lineups.bench_gaps(lineups.scored_picks(snap.picks, snap.player_points, snap.players))
    return {
        "standings": standings.running_standings(tp, snap.entries, ordered=False),
        "impact": impact,
        "best": transfers.best_transfers(impact),
        "bench": lineups.bench_loss_by_position(gaps, snap.entries, ordered=False),
    }


def test_removing_a_league_changes_no_other_league(spark, small):
    snap = Snapshot.open(spark, small)
    league = snap.entries.groupBy("league_id").count().orderBy("league_id").first()["league_id"]
    raw = snap.raw
    without = snap.restrict(
        leagues=raw["leagues"].where(F.col("id") != league),
        league_entries=raw["league_entries"].where(F.col("league_id") != league),
        swap_requests=raw["swap_requests"].where(F.col("league_id") != league),
        lineup_docs=raw["lineup_docs"].where(
            ~lineup_path_key(F.col("source_file"), 1).eqNullSafe(F.lit(league))))
    full, rest = _reports(snap), _reports(without)
    for name in full:
        others = full[name].where(F.col("league_id").isNotNull() & (F.col("league_id") != league))
        kept = rest[name].where(F.col("league_id").isNotNull())
        assert rows(others) == rows(kept), name


def test_repartitioning_the_input_changes_nothing(spark, small):
    snap = Snapshot.open(spark, small)
    shuffled = snap.restrict(**{t: df.repartition(7) for t, df in snap.raw.items()})
    full, again = _reports(snap), _reports(shuffled)
    for name in full:
        assert rows(full[name]) == rows(again[name]), name
