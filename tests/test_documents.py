"""Landed tables read from JSON documents. All documents are made up."""

import json
from pathlib import Path

from builders import rows
from leaguelens.sources import documents as d
from leaguelens.sources.snapshot import Snapshot
from leaguelens.sources.store import TableStore

TEAM = {"entry_name": "Made-up Team", "player_first_name": "Ann", "short_name": "MT", "joined_time": "2023-08-01T10:00:00.123456Z"}
FILES = {
    "league_7/details.json": {"league": {"id": 7, "name": "Made up\n\"7\"", "unknown": [1]}, "league_entries": [{**TEAM, "entry_id": 70}, {**TEAM, "entry_id": 71}]},
    "league_7/transactions.json": {"transactions": [{"id": 1, "entry": 70, "event": 2, "element_in": 5, "element_out": 6, "kind": "w", "result": "a"}]},
    "league_7/team_70/history.json": {"history": [{"id": 9, "entry": 70, "event": 1, "points": 40, "total_points": 40}]},
    "league_7/team_70/1_event.json": {"picks": [{"element": 5, "position": 1}, {"element": 6, "position": 12}], "subs": []},
    "league_7/team_71/1_event.json": {"picks": []},
    "gw/1_live.json": {"elements": {"5": {"stats": {"total_points": -1, "minutes": 9}, "explain": []}, "6": {"stats": {"total_points": 2}}}},
    "bootstrap-static.json": {"elements": [{"id": 5, "web_name": "Five", "element_type": 1}], "teams": []},
    "event_status.json": {"status": [{"event": 1, "points": "r"}]},
    "league_7/choices.json": {"choices": [{"id": 1}]},
}


def test_files_become_canonical_tables(spark, scratch):
    for path, document in FILES.items():
        file = Path(scratch, "download", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(json.dumps(document, indent=1))
    found = d.read_documents(spark, f"{scratch}/download")
    counts = {r.output: r.row_count for r in d.ingest_documents(spark, found, f"{scratch}/tables").collect()}
    assert counts == {"load_leagues": 1, "load_league_entries": 2, "load_event_status": 1, "load_players": 1,
                      "load_team_history": 1, "load_player_points": 2, "load_lineups": 2, "load_swap_requests": 1}
    store = TableStore(spark, f"{scratch}/tables")
    assert rows(store.read("load_lineups")) == [(7, 70, 1, 1, 5), (7, 70, 1, 12, 6)]
    assert rows(store.read("load_player_points"), "player_id", "gw", "points") == [(5, 1, -1), (6, 1, 2)]
    assert rows(store.read("load_swap_requests"), "league_id", "txn_id") == [(7, 1)]
    assert rows(store.read("load_leagues"), "league_id", "name") == [(7, "Made up\n\"7\"")]
    assert store.count("quarantine_documents") == 0


def test_items_may_come_in_any_number_of_documents(spark):
    split = []
    for path, document in FILES.items():
        for part, items in document.items():
            if isinstance(items, list) and part != "picks":
                split += [(path, json.dumps({part: [item]})) for item in items]
            elif part == "elements":
                split += [(path, json.dumps({part: {key: item}})) for key, item in items.items()]
            else:
                split.append((path, json.dumps({part: items})))

    def tables(documents):
        frame = spark.createDataFrame(documents, "path string, body string").selectExpr("path", "timestamp'2024-05-01' as fetched_at", "body")
        snap = Snapshot(spark, d.landed_tables(frame))
        return [sorted(map(str, t.collect())) for t in (snap.leagues, snap.entries, snap.event_status, snap.players, snap.team_history,
                                                        snap.player_points, snap.picks, snap.transactions)]

    assert tables(split) == tables([(p, json.dumps(x)) for p, x in FILES.items()])


def test_unreadable_documents_are_set_aside(spark):
    bad = [("gw/2_live.json", "{\"elements\": {\"5\": "), ("gw/3_live.json", "{}"), ("notes.json", "{"), ("league_7/details.json", None)]
    frame = spark.createDataFrame(bad, "path string, body string").selectExpr("path", "current_timestamp() as fetched_at", "body")
    assert rows(d.unreadable_documents(frame), "path") == [("gw/2_live.json",), ("league_7/details.json",)]
    assert all(t.count() == 0 for name, t in d.landed_tables(frame).items() if name != "live_stats")


def test_each_document_is_parsed_once(spark, scratch):
    frame = spark.createDataFrame([(path, json.dumps(x)) for path, x in FILES.items()], "path string, body string")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    documents = frame.selectExpr("path", "timestamp'2024-05-01' as fetched_at", "body").mapInArrow(counted, d.DOCUMENT)
    d.ingest_documents(spark, documents, f"{scratch}/tables")
    assert read.value == len(FILES)
