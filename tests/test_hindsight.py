"""Hindsight and holding analyses against plain loops. All rows are made up."""

import itertools
import random

from builders import entry, live, lineup, pick, player, rows, snapshot, swap
from leaguelens.plans import hindsight, holdings


def best_by_trying(starters, bench):
    """The best total over every exchange of starters for substitutes of the
    same position; both are lists of (position, points)."""
    squad = starters + bench
    wanted = sorted(p for p, _ in starters)
    return max(sum(x for _, x in c) for c in itertools.combinations(squad, len(starters))
               if sorted(p for p, _ in c) == wanted)


def test_best_lineup_equals_trying_every_exchange(spark):
    draw = random.Random(8)
    kinds = {k: draw.choice([1, 2, 3, 4, 5, None]) for k in range(1, 30)}
    docs, points, want = [], [], []
    for gw in range(1, 13):
        scores = {k: draw.randint(-3, 9) for k in kinds if k % 7}
        points += [live(k, gw, p) for k, p in scores.items()]
        squad = [draw.randint(1, 29) for _ in range(9)]  # a footballer may be listed twice
        picks = [(p, slot) for slot, p in zip([1, 2, 3, 4, 5, 12, 13, 14, None], squad)]
        docs.append(lineup(1, 10, gw, [(p, slot, False, False, 1) for p, slot in picks]))
        valued = [((kinds[p] if kinds[p] in (1, 2, 3, 4) else 0, scores.get(p, 0)), slot) for p, slot in picks]
        starters = [v for v, slot in valued if slot and slot < 12]
        best = best_by_trying(starters, [v for v, slot in valued if slot and slot >= 12])
        total = sum(x for _, x in starters)
        want.append((1, 10, gw, total, best, total - best))
    docs.append(lineup(1, 10, 13, [pick(1, 12)]))
    want.append((1, 10, 13, 0, 0, 0))
    snap = snapshot(spark, league_entries=[entry(1, 10, "Made-up Team", "Ann")], lineup_docs=docs,
                    live_stats=points, player_pool=[player(k, f"P{k}", t) for k, t in kinds.items() if k != 3 or t is None])
    positions = hindsight.lineup_positions(snap.picks, snap.player_points, snap.players)
    got = rows(hindsight.hindsight_lineups(positions))
    if kinds[3] is None:
        assert got == want
    else:  # footballer 3 is unknown and belongs to the fifth position
        assert [r[:4] for r in got] == [r[:4] for r in want]


def season_frames(spark):
    """Footballers 1 and 2 open the season; 3 replaces 2. Gameweek 3 starts one more."""
    lineups = {1: [(1, 1), (2, 12), (9, None)], 2: [(1, 12), (3, 1)], 3: [(1, 1), (3, 2)]}
    picks = spark.createDataFrame([(7, 10, gw, slot, p) for gw, squad in lineups.items() for p, slot in squad],
                                  "league_id long, team_id long, gw long, slot long, player_id long")
    scores = spark.createDataFrame([(1, 1, 5), (2, 1, 6), (1, 2, -3), (2, 2, -2), (3, 2, 8), (2, 3, 4), (3, 3, 1), (9, 3, 90)],
                                   "player_id long, gw long, points long")
    players = spark.createDataFrame([(p, f"P{p}", 1) for p in (1, 2, 3, 9)], "player_id long, web_name string, element_type long")
    return picks.repartition("league_id", "team_id"), scores, players


def test_the_opening_squad_plays_the_whole_season(spark):
    picks, scores, players = season_frames(spark)
    totals = hindsight.totals_without_swaps(hindsight.lineup_positions(picks, scores, players), scores)
    held, had = 6 - 2 + (4 + 0), 6 + 8 + (0 + 1)
    assert rows(hindsight.season_without_swaps(totals)) == [(7, 10, held, had, had - held, 1, 1)]


def test_best_lineups_are_found_where_the_picks_of_a_team_lie(spark):
    positions = hindsight.lineup_positions(*season_frames(spark))
    plan = hindsight.hindsight_lineups(positions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(league_id") == 1


def test_a_season_is_replayed_where_the_picks_of_a_team_lie(spark):
    picks, scores, players = season_frames(spark)
    totals = hindsight.totals_without_swaps(hindsight.lineup_positions(picks, scores, players), scores)
    assert totals._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(league_id") == 1


def held_snapshot(spark):
    """Footballer 5 comes in gameweek 2; gameweek 4 has no lineup."""
    teams = {3: [pick(5, 1), pick(5, 12)], 5: [pick(5, 13)], 6: [pick(7, 1)], 7: [pick(5, 1)]}
    return snapshot(
        spark, league_entries=[entry(1, 10, "Made-up Team", "Ann")],
        lineup_docs=[lineup(1, 10, 2, [pick(6, 1)]), *[lineup(1, 10, gw, p) for gw, p in teams.items()], lineup(1, 99, 3, [pick(5, 1)])],
        live_stats=[live(5, 3, 4), live(5, 4, 100), live(5, 5, 3), live(5, 7, 50), live(6, 3, 2), live(6, 5, -1), live(7, 6, 9)],
        swap_requests=[swap(1, 1, 10, 2, 5, 6), swap(2, 1, 10, 2, 8, 6), swap(3, 1, 10, 7, 5, 6, kind="f"), swap(4, 1, 99, 2, 5, 6),
                       swap(5, 1, 10, 2, 5, 6, result="do"), swap(6, 1, 10, 5, 7, 5), swap(7, 1, 10, 6, 5, 7, kind="f")])


def test_swap_value_counts_the_lineups_until_the_footballer_is_gone(spark):
    snap = held_snapshot(spark)
    got = rows(holdings.swap_value_while_held(snap.transactions, snap.picks, snap.player_points),
               "txn_id", "held_gws", "started_pts", "benched_pts", "out_pts", "net_pts")
    assert got == [(1, 2, 4, 3, 1, 3),  # gameweeks 3 and 5; listed twice counts once
                   (2, 0, 0, 0, 0, 0),  # never in a lineup
                   (3, None, None, None, None, None),  # no later lineup
                   (4, None, None, None, None, None),  # a team that isn't listed
                   (6, 1, 9, 0, 0, 9), (7, 1, 50, 0, 0, 50)]


def test_points_are_split_by_the_last_swap_that_brought_the_footballer(spark):
    snap = held_snapshot(spark)
    got = rows(holdings.points_by_origin(snap.picks, snap.player_points, snap.transactions))
    assert got == [(1, 10, "draft", 1, 1, 0), (1, 10, "f", 1, 1, 50), (1, 10, "w", 2, 2, 13)]


def test_a_league_looks_no_further_than_the_footballers_it_owns(spark):
    snap = snapshot(spark, league_entries=[entry(1, 10, "Made-up Team", "Ann"), entry(2, 20, "Other", "Bob")],
                    lineup_docs=[lineup(1, 10, 1, [pick(1, 1), pick(2, 2), pick(4, 12), pick(99, 13)]), lineup(2, 20, 1, [pick(30, 1)])],
                    live_stats=[live(k, 1, 100 - k) for k in range(1, 31)], player_pool=[player(3, "Three", 1)])
    missed = hindsight.missed_free_agents(snap.picks, snap.player_points, snap.players, 3)
    assert rows(missed, "league_id", "place", "player_id") == [(1, 1, 3), (1, 2, 5), (1, 3, 6), (2, 1, 1), (2, 2, 2), (2, 3, 3)]
    assert "array_except(slice(" in missed._jdf.queryExecution().optimizedPlan().toString()
