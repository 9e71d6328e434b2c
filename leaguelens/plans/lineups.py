"""Bench analyses: points left on the bench, and lineup breadth.

Per team, gameweek and position, the lowest-scoring starter is compared with
the highest-scoring substitute. Both sides come from one conditional
aggregation over a single scan of the picks, instead of two aggregates joined
back together. It is a heuristic (at most one swap per position and week,
none across positions), not a best-lineup solver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import FIRST_BENCH_SLOT, decode_position
from leaguelens.operators.lookup import join_lookup

# Relative standard deviation of the distinct-count sketch; four of them stay
# inside a 2% error.
DISTINCT_RSD = 0.005
# Tasks that a league's footballers are dealt to.
LEAGUE_PARTS = 8


def _last(*cols: str):
    """Ascending sort keys with nulls last, as the reports list them."""
    return [F.asc_nulls_last(c) for c in cols]


def season_points(player_points: DataFrame) -> DataFrame:
    """One row per footballer with the points of each gameweek as the map ``_season``."""
    season = F.map_from_entries(F.collect_list(F.struct("gw", "points")))
    return player_points.groupBy("player_id").agg(season.alias("_season"))


def join_scores(picks: DataFrame, player_points: DataFrame, players: DataFrame | None = None,
                how: str = "inner") -> DataFrame:
    """Picks with that gameweek's ``points`` and, given ``players``, the footballer's
    ``element_type``; a left join keeps picks without a score row.

    A footballer's whole season is one row of the lookup table. That is far smaller
    than a row for each score, so the picks, by far the largest table, can stay
    where they are."""
    seasons = season_points(player_points)
    if players is not None:
        seasons = seasons.join(players.select("player_id", "element_type"), "player_id", "full")
    joined = join_lookup(picks, seasons, ["player_id"], how)
    if how == "inner":
        joined = joined.where(F.map_contains_key("_season", F.col("gw")))
    return joined.withColumn("points", F.element_at("_season", F.col("gw"))).drop("_season")


def scored_picks(picks: DataFrame, player_points: DataFrame, players: DataFrame) -> DataFrame:
    """Picks with that gameweek's score and the footballer's position label;
    picks without a score row are dropped."""
    return (join_scores(picks, player_points, players)
            .select("league_id", "team_id", "gw", "slot", "player_id", "points",
                    decode_position(F.col("element_type")).alias("player_type")))


def bench_gaps(scored: DataFrame, first_bench_slot: int = FIRST_BENCH_SLOT) -> DataFrame:
    """Worst starter against best substitute per team, gameweek and position,
    where both exist."""
    starter = F.col("slot") < first_bench_slot
    bench = F.col("slot") >= first_bench_slot
    gaps = (scored.groupBy("league_id", "team_id", "gw", "player_type")
            .agg(F.min(F.when(starter, F.col("points"))).alias("min_start"),
                 F.max(F.when(bench, F.col("points"))).alias("max_bench")))
    return (gaps.where(F.col("min_start").isNotNull() & F.col("max_bench").isNotNull())
            .withColumn("gap", F.col("min_start") - F.col("max_bench")))


def bench_loss_by_position(gaps: DataFrame, entries: DataFrame, ordered: bool = True) -> DataFrame:
    """Season sum of negative gaps per team and position, with the manager's
    first name. Summed before the name join."""
    losses = (gaps.where(F.col("gap") < 0)
              .groupBy("league_id", "team_id", "player_type")
              .agg(F.sum("gap").cast("long").alias("pts_lost")))
    names = entries.select("league_id", "team_id", F.col("first_name").alias("name"))
    out = (losses.join(names, ["league_id", "team_id"], "left")
           .select("league_id", "team_id", "name", "player_type", "pts_lost"))
    return out.orderBy(*_last("league_id", "name", "pts_lost")) if ordered else out


def bench_loss_total(by_position: DataFrame, ordered: bool = True) -> DataFrame:
    """Bench loss per manager first name in each league; managers sharing a
    first name are merged."""
    out = (by_position.groupBy("league_id", "name")
           .agg(F.sum("pts_lost").cast("long").alias("bench_pts")))
    return out.orderBy(*_last("league_id", "bench_pts")) if ordered else out


def bench_loss_by_team(by_position: DataFrame) -> DataFrame:
    """Bench loss per team, keeping managers who share a first name apart."""
    return (by_position.groupBy("league_id", "team_id")
            .agg(F.any_value("name").alias("name"),
                 F.sum("pts_lost").cast("long").alias("bench_pts")))


def approx_distinct_players_used(picks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of different footballers each league fielded, from a
    HyperLogLog++ sketch merged map-side. A sketch this precise takes tens of
    kilobytes, so a league's picks go to a few tasks only, and a task holds the
    sketches of few leagues."""
    dealt = picks.select("league_id", "player_id").repartition("league_id", F.pmod("player_id", F.lit(LEAGUE_PARTS)))
    return (dealt.groupBy("league_id")
            .agg(F.approx_count_distinct("player_id", rsd).cast("long").alias("players_used")))
