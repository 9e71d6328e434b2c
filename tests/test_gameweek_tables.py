"""Tables written by gameweek. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from builders import frame, live, rows
from leaguelens.sources.merge import MergeTarget
from leaguelens.sources.store import TableStore

FORM = "gw long, v string"


def files(df):
    return {r.gw: r.file for r in df.select("gw", F.input_file_name().alias("file")).distinct().collect()}


def test_only_touched_gameweeks_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_gameweeks("t", spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], FORM), [1, 2, None])
    before = files(store.read("t"))
    store.write_gameweeks("t", spark.createDataFrame([(2, "b2"), (3, "c"), (9, "not named")], FORM), [2, 3])
    after = files(store.read("t"))
    assert rows(store.read("t")) == [(1, "a"), (2, "b2"), (3, "c"), (None, "n")]
    assert after[1] == before[1] and after[None] == before[None] and after[2] != before[2]
    assert rows(store.read_gameweeks("t", [3, None, 8])) == [(3, "c"), (None, "n")]
    assert rows(store.read("t", 1)) == [(1, "a"), (2, "b"), (None, "n")]  # an older version stays whole


def test_a_gameweek_may_lose_all_rows_and_a_table_too(spark, scratch):
    store, none = TableStore(spark, scratch), spark.createDataFrame([], FORM)
    store.write_gameweeks("t", spark.createDataFrame([(1, "a"), (2, "b")], FORM), [1, 2])
    store.write_gameweeks("t", none, [2])
    assert rows(store.read("t")) == [(1, "a")]
    store.write_gameweeks("t", none, [1])
    assert store.read("t").count() == 0 and store.read("t").columns == ["gw", "v"]


def test_a_table_written_whole_is_taken_over(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], FORM))
    assert rows(store.read_gameweeks("t", [2])) == [(2, "b")]
    store.write_gameweeks("t", spark.createDataFrame([(2, "b2")], FORM), [2])
    assert rows(store.read("t")) == [(1, "a"), (2, "b2"), (None, "n")]


def test_readers_never_see_a_write_that_failed(spark, scratch):
    store = TableStore(spark, scratch)
    store.write_gameweeks("t", spark.createDataFrame([(1, "a")], FORM), [1])
    bad = spark.createDataFrame([(1, "x")], FORM).withColumn("v", F.raise_error("made to fail").cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        store.write_gameweeks("t", bad, [1])
    assert rows(store.read("t")) == [(1, "a")]
    store.write_gameweeks("t", spark.createDataFrame([(1, "b")], FORM), [1])
    assert rows(store.read("t")) == [(1, "b")]


def test_a_merge_leaves_other_gameweeks_in_place(spark, scratch):
    target = MergeTarget(spark, scratch, "load_player_points")
    target.merge(frame(spark, "live_stats", [live(7, 1, 3), live(7, 2, 4), live(8, 2, 1)]))
    before = files(target.read())
    target.merge(frame(spark, "live_stats", [live(7, 2, 9, fetched=1)]))
    after = files(target.read())
    assert rows(target.read(), "player_id", "gw", "points") == [(7, 1, 3), (7, 2, 9), (8, 2, 1)]
    assert after[1] == before[1] and after[2] != before[2]
