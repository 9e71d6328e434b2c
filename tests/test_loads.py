from builders import entry, league, lineup, live, pick, rows, snapshot, swap
from leaguelens.sources import loads


def test_live_scores_take_keys_from_map_key_and_path(spark):
    snap = snapshot(spark, live_stats=[
        live(7, 12, 3, fetched=0), live(7, 12, 5, fetched=2, bonus=2),   # bonus revision wins
        live(8, 3, -1), live(0, 3, 1, key="x9"),                          # bad key set aside
        {**live(9, 1, 4), "source_file": "gw/live.json"},                 # no gameweek
    ])
    assert rows(snap.player_points, "player_id", "gw", "points", "bonus") == [
        (7, 12, 5, 2), (8, 3, -1, 0)]
    reasons = rows(snap.rejected, "source_table", "reason")
    assert reasons == [("live_stats", "bad_key"), ("live_stats", "bad_key")]


def test_lineups_of_listed_teams_only_without_captaincy(spark):
    snap = snapshot(spark,
                    league_entries=[entry(1, 10, "Made-up FC", "Ann")],
                    lineup_docs=[
                        lineup(1, 10, 2, [pick(100, 1), pick(101, 12)]),
                        lineup(1, 10, 2, [pick(102, 1)], fetched=1),   # later copy of the doc
                        lineup(1, 99, 2, [pick(103, 1)]),              # unlisted team
                        lineup(1, 10, 3, []),                          # empty lineup
                        lineup(1, 10, 4, [pick(104, 1)], path="landing/notes/my_team.json"),
                    ])
    picks = snap.picks
    assert picks.columns == ["league_id", "team_id", "gw", "slot", "player_id"]
    assert rows(picks) == [(1, 10, 2, 1, 102)]
    assert rows(snap.rejected, "reason") == [("bad_path",)]


def test_second_listing_renames_a_team(spark):
    snap = snapshot(spark, league_entries=[
        entry(1, 10, "Old Name", "Ann", fetched=0), entry(1, 10, "New Name", "Ann", fetched=5),
        entry(1, 10, "Old Name", "Ann", fetched=0), entry(2, 10, "Other League", "Ann")])
    assert rows(snap.entries, "league_id", "team_id", "team_name") == [
        (1, 10, "New Name"), (2, 10, "Other League")]


def test_swaps_and_leagues_keep_the_latest_fetch(spark):
    snap = snapshot(spark,
                    leagues=[league(1, "First", fetched=0), league(1, "Renamed", fetched=1)],
                    swap_requests=[swap(5, 1, 10, 3, 100, 101, result="do", fetched=0),
                                   swap(5, 1, 10, 3, 100, 101, result="a", fetched=1),
                                   swap(5, 1, 10, 3, 100, 101, result="a", fetched=1)])
    assert rows(snap.leagues, "league_id", "name") == [(1, "Renamed")]
    assert rows(snap.transactions, "txn_id", "result") == [(5, "a")]
    assert loads.load_swap_requests(snap.raw["swap_requests"]).count() == 1
