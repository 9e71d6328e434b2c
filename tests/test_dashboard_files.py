"""The dashboard's report files: order, headers and reruns. All rows are made up."""

import csv
from pathlib import Path

import pytest

from builders import entry, history, league, live, player, snapshot, status, swap
from leaguelens import jobs
from leaguelens.sources.snapshot import Snapshot


def landed(spark, root, **tables):
    snap = snapshot(spark, **tables)
    for name, df in snap.raw.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def read(folder, league_id, file):
    parts = sorted(Path(folder, f"league_id={league_id}", f"file={file}").glob("part-*"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


@pytest.fixture(scope="module")
def season():
    return {
        "leagues": [league(1), league(2)], "event_status": [status(3)],
        "league_entries": [entry(1, 10, 'The "Made-up", Team\nof one', "Ann"), entry(1, 11, "Second", "Bob", last=None)],
        "player_pool": [player(5, "Five", 1), player(6, "Six", 2)],
        "entry_history": [history(1, 10, 1, 5, 5), history(2, 11, 1, 9, 9), history(3, 77, 1, 1, 1)],
        "live_stats": [live(5, 2, 1), live(6, 2, 4), live(5, 3, 8), live(6, 3, 2)],
        "swap_requests": [swap(3, 1, 10, 1, 6, 5), swap(1, 1, 10, 1, 5, 6), swap(2, 1, 11, 1, 5, 9), swap(4, 1, 11, 9, 5, 6)],
    }


def test_no_snapshot_rows(spark, scratch):
    root = landed(spark, f"{scratch}/landed")
    assert Snapshot.open(spark, root).leagues.count() == 0
    assert jobs.export_dashboard_files(spark, root, f"{scratch}/out").collect() == []
