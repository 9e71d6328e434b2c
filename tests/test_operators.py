from pyspark.sql import functions as F

from builders import rows
from leaguelens.operators.dedupe import latest_per_key
from leaguelens.operators.ranking import competition_rank, rows_at_group_max, top_k_per_group


def test_latest_per_key_keeps_the_last_landed_row(spark):
    df = spark.createDataFrame(
        [(1, 1, 10, "old"), (1, 3, 11, "new"), (1, 2, 12, "mid"), (2, 1, 5, "only"),
         (3, 4, 1, "low id"), (3, 4, 2, "high id")],
        "k long, t long, id long, v string")
    out = latest_per_key(df, ["k"], ["t", "id"])
    assert rows(out, "k", "v") == [(1, "new"), (2, "only"), (3, "high id")]


def test_latest_per_key_on_a_hot_key(spark):
    # One key holds almost every row; the aggregate combines map-side.
    df = spark.range(20000).select(
        F.when(F.col("id") < 19990, 0).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("t"), F.col("id").cast("string").alias("v")).repartition(8)
    out = latest_per_key(df, ["k"], ["t"])
    got = dict((r.k, r.v) for r in out.collect())
    assert got[0] == "19989"
    assert len(got) == 11


def test_competition_rank_shares_places_and_leaves_gaps(spark):
    df = spark.createDataFrame(
        [(1, "a", 50), (1, "b", 40), (1, "c", 40), (1, "d", 10), (2, "e", 7), (1, "f", None)],
        "g long, t string, s long")
    out = competition_rank(df, ["g"], "s")
    assert rows(out, "t", "pos") == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 1), ("f", 1)]


def test_rows_at_group_max_keeps_every_tie(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 3), (2, "d", None)],
                               "g long, t string, v long")
    assert rows(rows_at_group_max(df, ["g"], "v"), "t") == [("a",), ("b",)]


def test_top_k_per_group_numbers_rows_in_order(spark):
    df = spark.createDataFrame([(1, i, i % 3) for i in range(12)], "g long, id long, v long")
    out = top_k_per_group(df, ["g"], [F.desc("v"), F.col("id")], 3)
    assert rows(out, "id", "place") == [(2, 1), (5, 2), (8, 3)]
