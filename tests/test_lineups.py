from builders import entry, lineup, live, pick, player, rows, snapshot
from leaguelens.plans import lineups
from leaguelens.sources import loads


def test_bench_gap_is_worst_starter_against_best_substitute(spark):
    snap = snapshot(
        spark,
        league_entries=[entry(1, 10, "Made-up FC", "Ann"), entry(1, 11, "Other FC", "Ann")],
        player_pool=[player(100, "A", 3), player(101, "B", 3), player(102, "C", 3),
                     player(103, "D", 2), player(104, "E", 2), player(105, "G", None)],
        lineup_docs=[
            lineup(1, 10, 1, [pick(100, 1), pick(101, 2), pick(102, 12),
                              pick(103, 3), pick(104, 13), pick(105, 14), pick(106, 4)]),
            lineup(1, 11, 1, [pick(100, 1), pick(102, 12)]),
        ],
        live_stats=[live(100, 1, 2), live(101, 1, 8), live(102, 1, 6), live(103, 1, 5),
                    live(104, 1, 1), live(105, 1, 9)])
    scored = lineups.scored_picks(snap.picks, snap.player_points, snap.players)
    gaps = lineups.bench_gaps(scored)
    assert rows(gaps, "team_id", "player_type", "min_start", "max_bench", "gap") == [
        (10, "DEF", 5, 1, 4), (10, "MID", 2, 6, -4), (11, "MID", 2, 6, -4)]
    by_pos = lineups.bench_loss_by_position(gaps, snap.entries, ordered=False)
    assert rows(by_pos, "team_id", "name", "player_type", "pts_lost") == [
        (10, "Ann", "MID", -4), (11, "Ann", "MID", -4)]
    # Managers sharing a first name merge in the total, not in the per-team view.
    assert rows(lineups.bench_loss_total(by_pos, ordered=False), "name", "bench_pts") == [
        ("Ann", -8)]
    assert rows(lineups.bench_loss_by_team(by_pos), "team_id", "bench_pts") == [
        (10, -4), (11, -4)]


def test_documents_are_sorted_without_captaincy(spark):
    snap = snapshot(spark, league_entries=[entry(1, 10, "Made-up FC", "Ann")],
                    lineup_docs=[lineup(1, 10, 1, [pick(100, 1)]), lineup(1, 10, 1, [pick(101, 1), pick(102, 12)], fetched=1)])
    documents = loads.lineup_documents(snap.raw["lineup_docs"])
    assert documents.schema["picks"].dataType.elementType.fieldNames() == ["position", "element"]
    assert rows(snap.picks, "slot", "player_id") == [(1, 101), (12, 102)]


def test_a_league_goes_to_few_tasks_before_it_is_sketched(spark):
    # Made-up picks of 500 leagues in 16 partitions, every league in all of them.
    picks = spark.range(0, 24_000, 1, 16).selectExpr("id % 500 as league_id", "id div 500 % 6 as player_id")
    used = lineups.approx_distinct_players_used(picks)
    assert {r.players_used for r in used.collect()} == {6}
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_sums_over_teams_need_no_other_shuffle_than_the_documents(spark):
    snap = snapshot(spark, lineup_docs=[lineup(1, 10, 1, [pick(5, 1)])])
    teams = spark.createDataFrame([(1, 10)], "league_id long, team_id long")
    picks = loads.load_lineups(snap.raw["lineup_docs"], teams)
    for keys in (["league_id", "team_id"], ["league_id", "team_id", "gw", "player_id"]):
        plan = picks.groupBy(*keys).count()._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the documents and the teams
