"""One small league with literal expected results: ties, nulls, an unlisted
team, a footballer with no dimension row and one with no score. All names
and numbers are made up for the test."""

import pytest

from builders import rows
from leaguelens.plans import lineups, standings, transfers

BRACKETS = (("1", 1, 2), ("2", 3, 4))


@pytest.fixture(scope="module")
def league(spark):
    def df(schema, data):
        return spark.createDataFrame([(1, *r) for r in data], "league_id long, " + schema)

    entries = df("team_id long, team_name string, first_name string, last_name string, "
                 "short_name string",
                 [(1, "Alpha", "Ada", "Ash", "AA"), (2, "Bravo", "Ben", None, "BB"),
                  (3, "Comète", "Ada", "Cole", "AC")])
    weekly = {1: [10, 20, 5], 2: [15, 15, 10], 3: [5, 10, 30], 9: [1, 1, 1]}
    points = []
    for team, pts in weekly.items():
        total = 0
        for gw, p in enumerate(pts, start=1):
            total += p
            points.append((team, gw, p, total))
    team_points = df("team_id long, gw long, points long, total_points long", points)
    players = spark.createDataFrame(
        [(101, "K1", 1), (102, "K2", 1), (103, "D1", 2), (104, "D2", 2), (105, "D3", 2),
         (106, "D4", 2), (107, "M1", 3), (108, "M2", 3), (109, "X1", 5), (111, "F1", 4),
         (112, "F2", 4)], "player_id long, web_name string, element_type long")
    scores = spark.createDataFrame(
        [(101, 1, 2), (102, 1, 6), (103, 1, -1), (104, 1, 1), (105, 1, 8), (106, 1, 7),
         (107, 1, 5), (108, 1, 5), (109, 1, 0), (110, 1, 3), (112, 1, 9), (101, 2, 1),
         (102, 2, 9), (103, 2, 4), (104, 2, 12), (105, 3, 20)],
        "player_id long, gw long, points long")
    picks = df("team_id long, gw long, slot long, player_id long",
               [(1, 1, 1, 101), (1, 1, 2, 107), (1, 1, 3, 104), (1, 1, 11, 103), (1, 1, 12, 102),
                (1, 1, 13, 105), (1, 1, 14, 106), (1, 1, 15, 108), (3, 1, 1, 109),
                (3, 1, 2, 111), (3, 1, 12, 110), (3, 1, 13, 112)])
    swaps = spark.createDataFrame(
        [(1, t, 1, tid, g, pin, pout, k, r) for t, tid, g, pin, pout, k, r in [
            (1, 1, 1, 102, 101, "w", "a"), (2, 2, 1, 104, 103, "f", "a"),
            (3, 3, 1, 101, 104, "w", "a"), (4, 1, 1, 105, 103, "w", "a"),
            (5, 2, 1, 103, 105, "f", "a"), (6, 1, 1, 104, 101, "w", "r"),
            (7, 9, 3, 110, 102, "f", "a")]],
        "league_id long, txn_id long, x long, team_id long, gw long, player_in_id long, "
        "player_out_id long, kind string, result string").drop("x")
    return dict(entries=entries, team_points=team_points, players=players, scores=scores,
                picks=picks, swaps=swaps)


def test_brackets_and_full_names(league):
    out = standings.bracket_points(league["team_points"], league["entries"], BRACKETS)
    assert rows(out, "bracket", "team_id", "points", "full_name") == [
        ("1", 1, 30, "Ada Ash"), ("1", 2, 30, "Ben "), ("1", 3, 15, "Ada Cole"), ("1", 9, 2, " "),
        ("2", 1, 5, "Ada Ash"), ("2", 2, 10, "Ben "), ("2", 3, 30, "Ada Cole"), ("2", 9, 1, " ")]


def test_ranks_per_week(league):
    out = standings.running_standings(league["team_points"], league["entries"], ordered=False)
    got = {(r.team_id, r.gw): r.pos for r in out.collect()}
    expected = {1: (2, 1, 3), 2: (1, 1, 2), 3: (3, 3, 1), 9: (4, 4, 4)}
    assert got == {(t, gw): p for t, ps in expected.items() for gw, p in enumerate(ps, start=1)}


def test_swaps_best_and_worst(league):
    impact = transfers.transfer_impact(league["swaps"], league["scores"], league["players"],
                                       league["entries"])
    assert rows(impact, "txn_id", "next_gw", "player_in_pts", "player_out_pts", "net_pts") == [
        (1, 2, 9, 1, 8), (2, 2, 12, 4, 8), (3, 2, 1, 12, -11), (4, 2, None, 4, None),
        (5, None, 4, None, None), (7, None, None, None, None)]
    seven = impact.where("txn_id = 7").first()
    assert (seven.team, seven.player_in, seven.player_out) == (None, None, "K2")
    assert [r.txn_id for r in transfers.best_transfers(impact, k=1).collect()] == [1]
    assert [r.txn_id for r in transfers.worst_transfers(impact, k=1).collect()] == [3]


def test_bench_losses(league):
    gaps = lineups.bench_gaps(lineups.scored_picks(league["picks"], league["scores"],
                                                   league["players"]))
    by_position = lineups.bench_loss_by_position(gaps, league["entries"], ordered=False)
    assert rows(by_position, "team_id", "player_type", "pts_lost") == [
        (1, "DEF", -9), (1, "GKP", -4), (3, "00", -3)]
    assert rows(lineups.bench_loss_total(by_position, ordered=False), "name", "bench_pts") == [
        ("Ada", -16)]
    assert rows(lineups.bench_loss_by_team(by_position), "team_id", "bench_pts") == [
        (1, -13), (3, -3)]
