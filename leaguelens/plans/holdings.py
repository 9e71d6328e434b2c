"""What footballers brought a team, by how and for how long it had them.

A season has few gameweeks, so what a team did with a footballer, and what the
footballer scored, fit into short arrays over gameweeks. Swaps and picks are
joined to those by key and never multiplied by gameweeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import FIRST_BENCH_SLOT
from leaguelens.plans.lineups import join_scores
from leaguelens.plans.transfers import ACCEPTED

TEAM = ("league_id", "team_id")
DRAFTED = "draft"


def _season(player_points: DataFrame, prefix: str) -> DataFrame:
    """Each footballer's points by gameweek, as a map."""
    entry = F.struct("gw", F.coalesce("points", F.lit(0)))
    return (player_points.groupBy(F.col("player_id").alias(f"{prefix}_id"))
            .agg(F.map_from_entries(F.collect_list(entry)).alias(f"{prefix}_points")))


def _total(gameweeks: Column, points: str) -> Column:
    """The sum of a footballer's points over an array of gameweeks."""
    return F.aggregate(gameweeks, F.lit(0).cast("long"),
                       lambda total, gw: total + F.coalesce(F.element_at(points, gw), F.lit(0)))


def swap_value_while_held(transactions: DataFrame, picks: DataFrame, player_points: DataFrame) -> DataFrame:
    """For every accepted swap how many gameweeks the team kept the new
    footballer, what that footballer scored as a starter and on the bench, and
    what the one given up scored in the same gameweeks.

    The footballer is held from the team's next lineup until before the first
    that lacks them. Gameweeks without a lineup are passed over. All figures are
    0 if the next lineup lacks them, and null if there is none.
    """
    swaps = transactions.where(F.col("result") == ACCEPTED).select(
        *TEAM, "txn_id", "gw", "player_in_id", "player_out_id")
    lineups = picks.groupBy(*TEAM).agg(F.collect_set("gw").alias("lineups"))
    listed = (picks.groupBy(*TEAM, F.col("player_id").alias("player_in_id"), F.col("gw").alias("_gw"))
              .agg(F.coalesce(F.max(F.col("slot") < FIRST_BENCH_SLOT), F.lit(False)).alias("started"))
              .groupBy(*TEAM, "player_in_id")
              .agg(F.collect_list("_gw").alias("listed"), F.collect_list(F.when(F.col("started"), F.col("_gw"))).alias("started")))
    rows = swaps.join(lineups, list(TEAM), "left").join(listed, [*TEAM, "player_in_id"], "left")

    later = rows.withColumn("later", F.filter("lineups", lambda gw: gw > F.col("gw")))
    none = F.array().cast("array<bigint>")
    ended = later.withColumn("ended", F.array_min(F.array_except("later", F.coalesce("listed", none))))
    held = ended.withColumn("held", F.filter("later", lambda gw: F.col("ended").isNull() | (gw < F.col("ended"))))
    # Only what the sums need goes on to the footballers' points.
    kept = held.select(*swaps.columns, (F.size("later") > 0).alias("known"), "held",
                       F.array_intersect("held", F.coalesce("started", none)).alias("started"))
    scored = (kept.join(_season(player_points, "player_in"), "player_in_id", "left")
              .join(_season(player_points, "player_out"), "player_out_id", "left"))
    figures = {"held_gws": F.size("held").cast("long"), "started_pts": _total(F.col("started"), "player_in_points"),
               "benched_pts": _total(F.array_except("held", "started"), "player_in_points"),
               "out_pts": _total(F.col("held"), "player_out_points")}
    return (scored.select("league_id", "txn_id", "team_id", "gw", "player_in_id", "player_out_id",
                          *[F.when(F.col("known"), value).alias(name) for name, value in figures.items()])
            .withColumn("net_pts", F.col("started_pts") - F.col("out_pts")))


def points_by_origin(picks: DataFrame, player_points: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each team's starts and points by how it last got the footballer: the kind
    of the latest accepted swap up to that gameweek, or ``draft``."""
    got = (transactions.where(F.col("result") == ACCEPTED)
           .groupBy(*TEAM, F.col("player_in_id").alias("player_id"))
           .agg(F.collect_list(F.struct("gw", "added", "txn_id", "kind")).alias("swaps")))
    latest = F.array_max(F.filter("swaps", lambda s: s["gw"] <= F.col("gw")))
    starts = (join_scores(picks.where(F.col("slot") < FIRST_BENCH_SLOT), player_points, how="left")
              .join(got, [*TEAM, "player_id"], "left")
              .select(*TEAM, "player_id", F.coalesce(latest["kind"], F.lit(DRAFTED)).alias("origin"),
                      F.coalesce("points", F.lit(0)).alias("points")))
    by_player = starts.groupBy(*TEAM, "origin", "player_id").agg(F.count("*").alias("starts"), F.sum("points").alias("points"))
    return by_player.groupBy(*TEAM, "origin").agg(
        F.count("player_id").alias("players"), F.sum("starts").alias("starts"), F.sum("points").alias("points"))
