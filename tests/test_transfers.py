from builders import entry, live, player, rows, snapshot, swap
from leaguelens.plans import transfers


def _impact(snap):
    return transfers.transfer_impact(snap.transactions, snap.player_points, snap.players,
                                     snap.entries)


def _snap(spark, swaps, scores):
    return snapshot(spark,
                    league_entries=[entry(1, 10, "Made-up FC", "Ann"),
                                    entry(1, 11, "Other FC", "Bob")],
                    player_pool=[player(p, f"P{p}", 3) for p in range(100, 110)],
                    swap_requests=swaps, live_stats=scores)


def test_swap_is_scored_in_exactly_the_next_week(spark):
    snap = _snap(spark,
                 [swap(1, 1, 10, 3, 100, 101), swap(2, 1, 10, 3, 102, 103, result="di")],
                 [live(100, 4, 6), live(101, 4, 2), live(100, 5, 9), live(101, 3, 7)])
    out = _impact(snap)
    assert rows(out, "txn_id", "waiver_gw", "next_gw", "player_in", "player_in_pts",
                "player_out", "player_out_pts", "net_pts") == [
        (1, 3, 4, "P100", 6, "P101", 2, 4)]


def test_a_missing_week_is_not_borrowed_and_next_week_follows_the_outgoing_row(spark):
    snap = _snap(spark,
                 [swap(1, 1, 10, 3, 100, 101), swap(2, 1, 10, 3, 102, 103)],
                 [live(100, 4, 6), live(101, 5, 2),     # outgoing has no week 4 score
                  live(103, 4, 1)])                     # incoming of swap 2 has none
    out = {r.txn_id: r for r in _impact(snap).collect()}
    assert (out[1].next_gw, out[1].player_in_pts, out[1].player_out_pts, out[1].net_pts) == (
        None, 6, None, None)
    assert (out[2].next_gw, out[2].player_in_pts, out[2].player_out_pts, out[2].net_pts) == (
        4, None, 1, None)


def test_top_and_bottom_lists_skip_unscored_swaps_and_break_ties(spark):
    swaps = [swap(i, 1, 10, 2 + i % 3, 100, 101) for i in range(1, 15)]
    swaps += [swap(99, 1, 11, 37, 100, 101)]          # current week: unscored
    scores = [live(100, gw, 5) for gw in (3, 4, 5)] + [live(101, gw, 1) for gw in (3, 4, 5)]
    snap = _snap(spark, swaps, scores)
    impact = _impact(snap)
    best = transfers.best_transfers(impact)
    worst = transfers.worst_transfers(impact)
    assert best.count() == 10 and worst.count() == 10
    assert 99 not in [r.txn_id for r in best.collect() + worst.collect()]
    order = [r.txn_id for r in best.orderBy("place").collect()]
    # All nets tie at +4, so the order is by gameweek, then request id.
    expected = sorted(range(1, 15), key=lambda i: (2 + i % 3, i))[:10]
    assert order == expected
    assert 99 in [r.txn_id for r in impact.collect()]


def test_net_by_team_sums_scored_swaps(spark):
    snap = _snap(spark, [swap(1, 1, 10, 3, 100, 101), swap(2, 1, 10, 4, 101, 100)],
                 [live(100, 4, 6), live(101, 4, 2), live(100, 5, 3), live(101, 5, 8)])
    out = transfers.transfer_net_by_team(_impact(snap), snap.entries)
    assert rows(out, "team_id", "swaps", "net_total") == [(10, 2, 9)]


def test_names_join_after_the_ranking(spark):
    snap = _snap(spark, [swap(1, 1, 10, 3, 100, 101), swap(2, 1, 11, 3, 101, 100)],
                 [live(100, 4, 6), live(101, 4, 2)])
    late = transfers.name_swaps(
        transfers.best_transfers(transfers.score_swaps(snap.transactions, snap.player_points)),
        snap.players, snap.entries)
    early = transfers.best_transfers(_impact(snap))
    assert late.columns == early.columns and rows(late) == rows(early)
