import pytest
from pyspark.sql import functions as F

from builders import rows
from leaguelens import jobs, refresh


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def _manifest(df):
    return dict((r.output, r.row_count) for r in df.collect())


def _tables(spark, out):
    store = refresh.Refresh(spark, out).store
    return {n: rows(store.read(n)) for n in refresh.OUTPUTS}


def test_refresh_writes_every_output_and_a_rerun_replaces_them(spark, small, scratch):
    first = _manifest(refresh.refresh_reports(spark, small, scratch))
    assert set(first) == set(refresh.OUTPUTS)
    for name in ("load_lineups", "transfer_impact", "bench_loss_total"):
        assert first[name] == getattr(jobs, name)(spark, small).count()
    before = _tables(spark, scratch)
    assert _manifest(refresh.refresh_reports(spark, small, scratch)) == first
    assert _tables(spark, scratch) == before
    csv = spark.read.option("header", "true").csv(f"{scratch}/csv/transfer_impact")
    assert csv.count() == first["transfer_impact"]


class _Stop(Exception):
    pass


class _StopAfter(refresh.Refresh):
    def __init__(self, spark, out, n):
        super().__init__(spark, out)
        self.n = n

    def _record(self, run_id, output, entry):
        if self.n == 0:
            raise _Stop(output)
        self.n -= 1
        super()._record(run_id, output, entry)


def test_a_stopped_refresh_resumes_to_the_uninterrupted_result(spark, small, scratch):
    whole = f"{scratch}/whole"
    want = _manifest(refresh.refresh_reports(spark, small, whole))
    out = f"{scratch}/stopped"
    for n in (3, 6):
        job = _StopAfter(spark, out, n)
        with pytest.raises(_Stop):
            job.run(small, run_id=job.unfinished_run())
    assert _manifest(refresh.resume_refresh(spark, small, out)) == want
    assert _tables(spark, out) == _tables(spark, whole)


def test_one_league_refresh_leaves_other_leagues(spark, small, scratch):
    refresh.refresh_reports(spark, small, scratch)
    before = refresh.Refresh(spark, scratch).store.read("transfer_impact")
    league = before.groupBy("league_id").count().orderBy(F.desc("count")).first()["league_id"]
    got = _manifest(refresh.refresh_one_league(spark, small, league, scratch))
    store = refresh.Refresh(spark, scratch).store
    after = store.read("transfer_impact")
    assert rows(after) == rows(before)
    assert got["transfer_impact"] == before.where(F.col("league_id") == league).count()
    assert got["load_player_points"] == jobs.load_player_points(spark, small).count()


def test_incremental_refresh_equals_a_full_one(spark, small, scratch):
    whole = f"{scratch}/whole"
    want = _manifest(refresh.refresh_reports(spark, small, whole))
    out = f"{scratch}/inc"
    refresh.refresh_reports(spark, small, out, upto="2000-01-01 00:00:00")
    cut = jobs.load_team_history(spark, small).select(F.max("fetched_at")).first()[0]
    refresh.refresh_reports(spark, small, f"{scratch}/part", upto=str(cut))
    inc = _manifest(refresh.incremental_refresh(spark, small, out))
    assert inc == want
    assert _tables(spark, out) == _tables(spark, whole)


def _write_snapshot(spark, folder, tables):
    from builders import frame

    from leaguelens import schemas
    for t in schemas.RAW_TABLES:
        frame(spark, t, tables.get(t, [])).coalesce(1).write.parquet(f"{folder}/{t}.parquet")


def test_incremental_refresh_rebuilds_only_touched_gameweeks(spark, scratch, monkeypatch):
    from builders import entry, history, league, lineup, live, pick, player, status, swap

    snap = f"{scratch}/snap"
    _write_snapshot(spark, snap, {
        "leagues": [league(1)],
        "league_entries": [entry(1, 10, "Made-up FC", "Ann"), entry(1, 11, "Other FC", "Bob")],
        "event_status": [status(3, fetched=8)],
        "player_pool": [player(p, f"P{p}", 3) for p in range(100, 104)],
        "entry_history": [history(1, 10, 1, 5, 5), history(2, 11, 1, 7, 7),
                          history(3, 10, 2, 4, 9, fetched=6), history(4, 11, 2, 1, 8, fetched=6),
                          history(3, 10, 2, 6, 11, fetched=9)],          # bonus revision
        "live_stats": [live(100, 2, 3), live(101, 2, 1), live(100, 3, 2, fetched=7),
                       live(101, 3, 9, fetched=7), live(101, 2, 4, fetched=9)],
        "swap_requests": [swap(1, 1, 10, 1, 100, 101), swap(2, 1, 11, 2, 101, 100, fetched=6)],
        "lineup_docs": [lineup(1, 10, 2, [pick(100, 1), pick(101, 12)]),
                        lineup(1, 11, 3, [pick(101, 1), pick(100, 12)], fetched=7)],
    })
    want = _manifest(refresh.refresh_reports(spark, snap, f"{scratch}/whole"))
    out = f"{scratch}/inc"
    refresh.refresh_reports(spark, snap, out, upto="2024-05-01 16:00:00")
    whole_builds = []
    for name in ("team_points", "running_standings", "transfer_impact", "bench_gaps_state"):
        spec = refresh.BUILDERS[name]
        monkeypatch.setitem(refresh.BUILDERS, name, refresh.Output(
            spec.reads, lambda t, n=name, b=spec.build: whole_builds.append(n) or b(t),
            spec.gw_inputs, spec.full_inputs, spec.partial))
    assert _manifest(refresh.incremental_refresh(spark, snap, out)) == want
    assert whole_builds == []
    assert _tables(spark, out) == _tables(spark, f"{scratch}/whole")


def test_refresh_keeps_unparseable_rows_in_quarantine(spark, scratch):
    from builders import entry, live

    snap = f"{scratch}/snap"
    _write_snapshot(spark, snap, {
        "league_entries": [entry(1, 10, "Made-up FC", "Ann")],
        "live_stats": [live(7, 2, 3), live(0, 2, 1, key="seven"), live(8, 2, 1, key="8x")],
    })
    manifest = _manifest(refresh.refresh_reports(spark, snap, f"{scratch}/out"))
    assert manifest["load_player_points"] == 1
    q = refresh.Refresh(spark, f"{scratch}/out").store.read(refresh.QUARANTINE)
    assert rows(q, "source_table", "reason") == [("live_stats", "bad_key")] * 2


def test_one_league_refresh_keeps_set_aside_rows_and_status_items(spark, scratch):
    from builders import entry, lineup, pick, status

    snap, out = f"{scratch}/snap", f"{scratch}/out"
    _write_snapshot(spark, snap, {
        "league_entries": [entry(1, 10, "Made-up FC", "Ann"), entry(2, 20, "Other FC", "Bob")],
        "event_status": [status(3, fetched=8)],
        "lineup_docs": [lineup(2, 20, 3, [pick(100, 1)], path="league_2/team_x/3_event.json")],
    })
    refresh.refresh_reports(spark, snap, out)
    store = refresh.Refresh(spark, out).store
    before = rows(store.read(refresh.QUARANTINE))
    assert len(before) == 1
    refresh.refresh_one_league(spark, snap, 1, out)
    assert rows(store.read(refresh.QUARANTINE)) == before
    refresh.incremental_refresh(spark, snap, out)
    assert store.read("load_event_status").count() == 1


def test_a_run_stopped_before_a_complete_one_is_not_resumed(spark, scratch):
    snap, out = f"{scratch}/snap", f"{scratch}/out"
    _write_snapshot(spark, snap, {})
    with pytest.raises(_Stop):
        _StopAfter(spark, out, 1).run(snap)
    assert refresh.Refresh(spark, out).unfinished_run()
    refresh.refresh_reports(spark, snap, out)
    assert refresh.Refresh(spark, out).unfinished_run() is None


def _land(spark, snap, **tables):
    """Lands more files next to those of a snapshot."""
    from builders import frame
    for t, landed in tables.items():
        frame(spark, t, landed).coalesce(1).write.mode("append").parquet(f"{snap}/{t}.parquet")


def _first_landing(spark, snap):
    from builders import entry, history, league, live, player, swap

    _write_snapshot(spark, snap, {
        "leagues": [league(1), league(2)],
        "league_entries": [entry(1, 10, "Made-up FC", "Ann"), entry(2, 20, "Other FC", "Bob")],
        "player_pool": [player(p, f"P{p}", 3) for p in (100, 101)],
        "entry_history": [history(1, 10, 1, 5, 5, fetched=9), history(2, 20, 1, 7, 7, fetched=9)],
        "live_stats": [live(100, 2, 3, fetched=9), live(101, 2, 1, fetched=9)],
        "swap_requests": [swap(1, 1, 10, 1, 100, 101, fetched=9),
                          swap(2, 2, 20, 1, 101, 100, fetched=9)],
    })


def _second_landing(spark, snap):
    """Rows fetched before those of the first landing, and a revised score."""
    from builders import history, live

    _land(spark, snap, entry_history=[history(3, 10, 2, 4, 9, fetched=1)],
          live_stats=[live(101, 2, 6, fetched=10), live(100, 3, 2, fetched=1)])


def _equals_a_full_refresh(spark, snap, out, scratch):
    refresh.refresh_reports(spark, snap, f"{scratch}/whole")
    assert _tables(spark, out) == _tables(spark, f"{scratch}/whole")


def test_rows_that_land_late_with_an_old_fetch_time_are_merged(spark, scratch):
    snap, out = f"{scratch}/snap", f"{scratch}/out"
    _first_landing(spark, snap)
    refresh.refresh_reports(spark, snap, out)
    _second_landing(spark, snap)
    refresh.incremental_refresh(spark, snap, out)
    _equals_a_full_refresh(spark, snap, out, scratch)


def test_files_that_land_while_a_run_is_stopped_are_merged(spark, scratch):
    snap, out = f"{scratch}/snap", f"{scratch}/out"
    _first_landing(spark, snap)
    with pytest.raises(_Stop):
        _StopAfter(spark, out, 5).run(snap)
    _second_landing(spark, snap)
    refresh.resume_refresh(spark, snap, out)
    refresh.incremental_refresh(spark, snap, out)
    _equals_a_full_refresh(spark, snap, out, scratch)


def test_an_incremental_refresh_after_that_of_one_league_reaches_all_leagues(spark, scratch):
    from builders import frame, player

    snap, out = f"{scratch}/snap", f"{scratch}/out"
    _first_landing(spark, snap)
    refresh.refresh_reports(spark, snap, out)
    _second_landing(spark, snap)
    frame(spark, "player_pool", [player(100, "New name", 3), player(101, "P101", 3)]).write.mode(
        "overwrite").parquet(f"{snap}/player_pool.parquet")
    refresh.refresh_one_league(spark, snap, 1, out)
    refresh.incremental_refresh(spark, snap, out)
    _equals_a_full_refresh(spark, snap, out, scratch)
