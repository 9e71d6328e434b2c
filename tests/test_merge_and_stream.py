import itertools
import os

from builders import entry, frame, history, lineup, live, pick, player, rows, swap
from leaguelens.plans import lineups, quality, standings, transfers
from leaguelens.sources import loads
from leaguelens.sources.merge import MergeTarget
from leaguelens.streaming import live as streams
from leaguelens.streaming.summary import stream_season_summary

LIVE = [live(7, 12, 3, fetched=0), live(7, 12, 5, fetched=2, bonus=2), live(7, 12, 5, fetched=2, bonus=2),
        live(8, 12, 1, fetched=1), live(8, 11, 4, fetched=0), live(0, 12, 1, key="bad")]


def test_merge_is_independent_of_batch_order_and_repeats(spark, scratch):
    want = rows(loads.load_player_points(frame(spark, "live_stats", LIVE)))
    batches = [LIVE[:2], LIVE[2:4], LIVE[4:]]
    for n, order in enumerate(itertools.permutations(range(3))):
        target = MergeTarget(spark, f"{scratch}/t{n}", "load_player_points")
        for i in list(order) + [order[0]]:
            target.merge(frame(spark, "live_stats", batches[i]))
        assert rows(target.read()) == want
        assert target.quarantine().count() == 1


def test_swap_merge_shows_public_columns(spark, scratch):
    target = MergeTarget(spark, f"{scratch}/swaps", "swap_state")
    target.merge(frame(spark, "swap_requests", [swap(1, 1, 10, 3, 100, 101, "do", fetched=0)]))
    target.merge(frame(spark, "swap_requests", [swap(1, 1, 10, 3, 100, 101, "a", fetched=1)]))
    target.merge(frame(spark, "swap_requests", [swap(1, 1, 10, 3, 100, 101, "do", fetched=0)]))
    out = target.read()
    assert "fetched_at" not in out.columns
    assert rows(out, "txn_id", "result") == [(1, "a")]


def _land(spark, landing, name, table, rows_):
    # One Parquet file per landed delivery, named after its table.
    tmp = f"{landing}/_tmp_{name}"
    frame(spark, table, rows_).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.rename(f"{tmp}/{part}", f"{landing}/{name}.parquet")


def test_streams_survive_restart_and_late_revisions(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    entries = [entry(1, 10, "Made-up FC", "Ann"), entry(1, 11, "Other FC", "Bob")]
    players = [player(p, f"P{p}", 3) for p in range(100, 106)]
    _land(spark, landing, "league_entries", "league_entries", entries)
    _land(spark, landing, "player_pool", "player_pool", players)
    first = {
        "entry_history": [history(1, 10, 1, 5, 5), history(2, 11, 1, 7, 7)],
        "live_stats": [live(100, 2, 3), live(101, 2, 1), live(102, 1, 4)],
        "swap_requests": [swap(1, 1, 10, 1, 100, 101)],
        "lineup_docs": [lineup(1, 10, 1, [pick(100, 1), pick(102, 12)])],
    }
    later = {
        # A bonus revision, a late older copy and a repeated delivery.
        "entry_history": [history(1, 10, 1, 9, 9, fetched=3), history(1, 10, 1, 2, 2, fetched=-5),
                          history(2, 11, 1, 7, 7)],
        "live_stats": [live(101, 2, 8, fetched=3), live(100, 1, 0), live(100, 1, 0)],
        "swap_requests": [swap(2, 1, 11, 1, 101, 100), swap(1, 1, 10, 1, 100, 101)],
        "lineup_docs": [lineup(1, 11, 1, [pick(101, 1), pick(100, 12)])],
    }
    results = {}
    for step, batch in enumerate((first, later)):
        for table, rows_ in batch.items():
            _land(spark, landing, f"{table}-{step}", table, rows_)
        results = {
            "points": streams.stream_player_points(spark, landing, f"{out}/p"),
            "swaps": streams.stream_swap_requests(spark, landing, f"{out}/s"),
            "standings": streams.stream_running_standings(spark, landing, f"{out}/r"),
            "impact": streams.stream_transfer_impact(spark, landing, f"{out}/t"),
            "bench": streams.stream_bench_loss(spark, landing, f"{out}/b"),
        }
        if step == 0:
            assert rows(results["impact"], "txn_id", "net_pts") == [(1, 2)]
    every = {t: frame(spark, t, first[t] + later[t]) for t in first}
    ent = loads.load_league_entries(frame(spark, "league_entries", entries))
    pl = loads.load_players(frame(spark, "player_pool", players))
    pts = loads.load_player_points(every["live_stats"])
    hist = loads.load_team_history(every["entry_history"])
    want = {
        "points": pts,
        "swaps": loads.load_swap_requests(every["swap_requests"]),
        "standings": standings.running_standings(standings.team_points(hist, ent), ent,
                                                 ordered=False),
        "impact": transfers.transfer_impact(loads.load_swap_requests(every["swap_requests"]),
                                            pts, pl, ent),
        "bench": lineups.bench_loss_by_position(lineups.bench_gaps(lineups.scored_picks(
            loads.load_lineups(every["lineup_docs"], ent), pts, pl)), ent, ordered=False),
    }
    for name, df in want.items():
        assert rows(results[name].select(*df.columns)) == rows(df), name
    assert rows(results["impact"], "txn_id", "net_pts") == [(1, -5), (2, 5)]


def test_reports_wait_for_the_side_that_lands_last(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    _land(spark, landing, "league_entries", "league_entries", [entry(1, 10, "Made-up FC", "Ann")])
    _land(spark, landing, "player_pool", "player_pool", [player(p, f"P{p}", 3) for p in (100, 101)])
    _land(spark, landing, "live_stats-0", "live_stats", [live(100, 4, 3), live(101, 4, 1), live(100, 6, 9), live(101, 6, 2)])
    assert streams.stream_transfer_impact(spark, landing, f"{out}/t").count() == 0
    assert streams.stream_bench_loss(spark, landing, f"{out}/b").count() == 0
    _land(spark, landing, "swap_requests-0", "swap_requests", [swap(1, 1, 10, 3, 100, 101, fetched=0)])
    _land(spark, landing, "lineup_docs-0", "lineup_docs", [lineup(1, 10, 4, [pick(101, 1), pick(100, 12)])])
    assert rows(streams.stream_transfer_impact(spark, landing, f"{out}/t"), "waiver_gw", "net_pts") == [(3, 2)]
    assert rows(streams.stream_bench_loss(spark, landing, f"{out}/b"), "pts_lost") == [(-2,)]
    # The request moves to another gameweek and leaves its old one.
    _land(spark, landing, "swap_requests-1", "swap_requests", [swap(1, 1, 10, 5, 100, 101, fetched=1)])
    assert rows(streams.stream_transfer_impact(spark, landing, f"{out}/t"), "waiver_gw", "net_pts") == [(5, 7)]


def test_swaps_and_lineups_may_land_before_scores(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    _land(spark, landing, "league_entries", "league_entries", [entry(1, 10, "Made-up FC", "Ann")])
    _land(spark, landing, "player_pool", "player_pool", [player(p, f"P{p}", 3) for p in (100, 101)])
    _land(spark, landing, "swap_requests-0", "swap_requests", [swap(1, 1, 10, 3, 100, 101)])
    _land(spark, landing, "lineup_docs-0", "lineup_docs", [lineup(1, 10, 4, [pick(101, 1), pick(100, 12)])])
    assert rows(streams.stream_transfer_impact(spark, landing, f"{out}/t"), "txn_id", "net_pts") == [(1, None)]
    assert streams.stream_bench_loss(spark, landing, f"{out}/b").count() == 0


def test_season_summary_follows_names_and_positions_that_land_late(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    shown = ("team_id", "team_name", "total_points", "accepted_swaps", "swap_net", "bench_pts")
    landed = {}

    def after(**tables):
        for table, rows_ in tables.items():
            landed.setdefault(table, []).extend(rows_)
            _land(spark, landing, f"{table}-{len(landed[table])}", table, rows_)
        return stream_season_summary(spark, landing, out)

    # Positions aren't known yet, so all footballers are alike; team 11 isn't listed.
    first = after(entry_history=[history(1, 10, 4, 5, 30), history(2, 10, 3, 9, 25), history(3, 11, 4, 7, 7)],
                  live_stats=[live(100, 4, 3), live(101, 4, 1), live(100, 5, 2), live(101, 5, 6)],
                  swap_requests=[swap(1, 1, 10, 3, 100, 101, fetched=0), swap(2, 1, 11, 3, 100, 101, fetched=0)],
                  lineup_docs=[lineup(1, 10, 4, [pick(101, 1), pick(100, 12)])],
                  league_entries=[entry(1, 10, "Made-up FC", "Ann", fetched=2)])
    assert rows(first, *shown) == [(10, "Made-up FC", 30, 1, 2, -2)]
    # A later listing renames the team, an older one doesn't; a request moves.
    last = after(player_pool=[player(100, "P", 3), player(101, "Q", 4)],
                 league_entries=[entry(1, 10, "New FC", "Ann", fetched=3), entry(1, 10, "Old FC", "Ann", fetched=1),
                                 entry(1, 11, "Late FC", "Bob", fetched=1)],
                 swap_requests=[swap(1, 1, 10, 4, 100, 101, fetched=1)] * 2)
    assert rows(last, *shown) == [(10, "New FC", 30, 1, -4, 0), (11, "Late FC", 7, 1, 2, 0)]
    every = {t: frame(spark, t, r) for t, r in landed.items()}
    ent, pl = loads.load_league_entries(every["league_entries"]), loads.load_players(every["player_pool"])
    pts = loads.load_player_points(every["live_stats"])
    picks = loads.load_lineups(every["lineup_docs"], ent)
    by_position = lineups.bench_loss_by_position(lineups.bench_gaps(lineups.scored_picks(picks, pts, pl)), ent, ordered=False)
    scored = transfers.score_swaps(loads.load_swap_requests(every["swap_requests"]), pts)
    want = quality.team_season_summary(ent, loads.load_team_history(every["entry_history"]),
                                       transfers.transfer_net_by_team(scored, ent), lineups.bench_loss_by_team(by_position))
    assert rows(last) == rows(want)


def test_bench_loss_holds_no_landed_batch_in_memory(spark, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, landing, "league_entries", "league_entries", [entry(1, 10, "Made-up FC", "Ann")])
    _land(spark, landing, "player_pool", "player_pool", [player(p, f"P{p}", 3) for p in (100, 101)])
    _land(spark, landing, "live_stats-0", "live_stats", [live(100, 4, 3), live(101, 4, 1)])
    _land(spark, landing, "lineup_docs-0", "lineup_docs", [lineup(1, 10, 4, [pick(101, 1), pick(100, 12)])])
    held = []
    keep = type(spark.range(1)).persist
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df) or keep(df, *level))
    assert rows(streams.stream_bench_loss(spark, landing, f"{scratch}/out"), "pts_lost") == [(-2,)]
    assert not held
