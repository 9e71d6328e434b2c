"""Lookup joins on both sides of their size limit, and loads as stored tables.
All rows are made up."""

from functools import partial

import pytest

from builders import entry, history, rows, snapshot
from leaguelens import jobs
from leaguelens.sources.store import TableStore


def test_a_load_stores_its_table_and_what_it_sets_aside(spark, scratch):
    def land(items):
        for name, df in snapshot(spark, entry_history=items).raw.items():
            df.write.mode("overwrite").parquet(f"{scratch}/landed/{name}.parquet")

    land([history(1, 10, 1, 5, 5), history(2, None, 1, 7, 7)])
    assert jobs.load_team_history(spark, f"{scratch}/landed", f"{scratch}/out").count() == 1
    store = TableStore(spark, f"{scratch}/out")
    assert rows(store.read("load_team_history"), "team_id", "points") == [(10, 5)]
    assert rows(store.read("quarantine_entry_history"), "source_table", "reason") == [("entry_history", "null_key")]
    land([history(1, 11, 1, 6, 6)])
    jobs.load_team_history(spark, f"{scratch}/landed", f"{scratch}/out")
    assert rows(store.read("load_team_history"), "team_id", "points") == [(11, 6)]
    assert store.count("quarantine_entry_history") == 0
