from builders import entry, history, rows, snapshot, status
from leaguelens.plans import standings


def _snap(spark):
    hist = []
    for team, weekly in {10: [5, 5, 9], 11: [7, 3, 2], 12: [6, 4, 1]}.items():
        total = 0
        for gw, pts in enumerate(weekly, start=1):
            total += pts
            hist.append(history(team * 100 + gw, team, gw, pts, total))
    hist.append(history(1003, 10, 3, 1, 11, fetched=-1))    # before bonus points
    return snapshot(
        spark,
        league_entries=[entry(1, 10, "Made-up FC", "Ann", short="MFC"),
                        entry(1, 11, "Other FC", "Bob", last=None, short=None),
                        entry(1, 12, "Third FC", "Cy")],
        entry_history=hist + [history(9001, 99, 1, 50, 50)],   # unlisted team
        event_status=[status(2), status(3), status(3)])


def test_running_standings_rank_the_upstream_score(spark):
    snap = _snap(spark)
    tp = standings.team_points(snap.team_history, snap.entries)
    out = standings.running_standings(tp, snap.entries, ordered=False)
    got = rows(out.where("league_id = 1"), "gw", "name", "pos")
    assert got == [(1, "Ann", 3), (1, "Bob", 1), (1, "Cy", 2),
                   (2, "Ann", 1), (2, "Bob", 1), (2, "Cy", 1),
                   (3, "Ann", 1), (3, "Bob", 2), (3, "Cy", 3)]


def test_brackets_sum_inclusive_ranges_and_concat_skips_nulls(spark):
    snap = _snap(spark)
    tp = standings.team_points(snap.team_history, snap.entries)
    out = standings.bracket_points(tp, snap.entries, brackets=(("a", 1, 2), ("b", 2, 3)))
    got = rows(out.where("league_id = 1"), "bracket", "team_id", "img", "full_name", "points")
    assert ("a", 10, "app/static/MFC.png", "Ann Doe", 10) in got
    assert ("a", 11, "app/static/.png", "Bob ", 10) in got
    assert ("b", 10, "app/static/MFC.png", "Ann Doe", 14) in got
    winners = standings.bracket_winners(out)
    assert rows(winners.where("league_id = 1"), "bracket", "team_id") == [
        ("a", 10), ("a", 11), ("a", 12), ("b", 10)]
