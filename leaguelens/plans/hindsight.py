"""What a season could have brought: the best lineups, no swaps, missed signings.

A footballer scores in a lineup what the live scores give that gameweek, or 0
without a score. Starters are exchanged within a position only, so a position
keeps its number of starters and its best choice is its highest scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import FIRST_BENCH_SLOT, POSITION_LABELS, decode_position
from leaguelens.operators.lookup import join_lookup
from leaguelens.operators.ranking import competition_rank
from leaguelens.plans.lineups import join_scores, season_points

TEAM = ("league_id", "team_id")
LINEUP = (*TEAM, "gw")

# Missed footballers listed for each league and gameweek.
MISSED = 10


def _position(element_type: Column) -> Column:
    """The position code; any other code, or none, is one more position, 0."""
    return F.when(element_type.isin(*POSITION_LABELS), element_type).otherwise(0)


def _highest(points: Column, n: Column) -> Column:
    """The sum of the ``n`` highest of an array of points."""
    return F.aggregate(F.slice(F.sort_array(points, asc=False), F.lit(1), n.cast("int")),
                       F.lit(0).cast("long"), lambda total, p: total + p)


def lineup_positions(picks: DataFrame, player_points: DataFrame, players: DataFrame) -> DataFrame:
    """For each lineup and position the number of starters ``n``, their points,
    the highest that as many of the squad could have had, and the squad. Picks that
    lie together by team stay where they are."""
    valued = (join_scores(picks, player_points, players, "left")
              .select(*LINEUP, "slot", "player_id", _position(F.col("element_type")).alias("position"),
                      F.coalesce("points", F.lit(0)).alias("points")))
    starter, listed = F.col("slot") < FIRST_BENCH_SLOT, F.col("slot").isNotNull()
    return (valued.groupBy(*LINEUP, "position")
            .agg(F.count(F.when(starter, 1)).alias("n"),
                 F.coalesce(F.sum(F.when(starter, F.col("points"))), F.lit(0)).alias("points"),
                 F.collect_list(F.when(listed, F.col("points"))).alias("scores"),
                 F.collect_list(F.when(listed, F.struct("player_id"))).alias("squad"))
            .select(*LINEUP, "position", "n", "points", _highest(F.col("scores"), F.col("n")).alias("best"), "squad"))


def hindsight_lineups(positions: DataFrame) -> DataFrame:
    """Each lineup's points, the most that its squad could have scored with as
    many starters in each position, and what that lost."""
    return (positions.groupBy(*LINEUP)
            .agg(F.sum("points").alias("points"), F.sum("best").alias("best_points"))
            .withColumn("pts_lost", F.col("points") - F.col("best_points")))


def totals_without_swaps(positions: DataFrame, player_points: DataFrame) -> DataFrame:
    """Each team's season with the squad of its first lineup throughout, against
    the squads it had. Both sides field their best footballers every gameweek,
    as many in each position as the lineup had, so that only swaps matter.

    A team's season is short, so it is one array, and every step works within a team."""
    teams = positions.groupBy(*TEAM).agg(
        F.min("gw").alias("first"), F.sum("best").alias("squad_total"),
        F.collect_list(F.struct("gw", "position", "n", "squad")).alias("lineups"))
    opening = teams.select(*TEAM, "squad_total", "lineups", F.explode_outer(
        F.filter("lineups", lambda x: x["gw"] == F.col("first"))).alias("opening"))
    fielded = F.transform(F.filter("lineups", lambda x: (x["position"] == F.col("opening.position")) & (x["n"] > 0)),
                          lambda x: F.struct(x["gw"].alias("gw"), x["n"].alias("n")))
    squads = (opening.select(*TEAM, "squad_total", "opening.position", fielded.alias("fielded"), F.explode_outer("opening.squad").alias("pick"))
              .withColumn("player_id", F.col("pick.player_id")))
    scored = join_lookup(squads, season_points(player_points), ["player_id"], "left")
    kept = scored.groupBy(*TEAM, "position").agg(
        F.first("squad_total").alias("squad_total"), F.first("fielded").alias("fielded"),
        F.collect_list(F.when(F.col("pick").isNotNull(), F.struct("_season"))).alias("seasons"))

    def points(gw: Column) -> Column:
        return F.transform("seasons", lambda s: F.coalesce(F.element_at(s["_season"], gw), F.lit(0).cast("long")))

    held = F.aggregate("fielded", F.lit(0).cast("long"), lambda total, x: total + _highest(points(x["gw"]), x["n"]))
    return (kept.select(*TEAM, "squad_total", held.alias("held")).groupBy(*TEAM)
            .agg(F.coalesce(F.sum("held"), F.lit(0)).alias("held_total"), F.first("squad_total").alias("squad_total"))
            .withColumn("swap_gain", F.col("squad_total") - F.col("held_total")))


def season_without_swaps(totals: DataFrame) -> DataFrame:
    """Where the teams finish in their leagues, without any swap and with all."""
    ranked = competition_rank(totals, ["league_id"], "held_total", "held_pos")
    return competition_rank(ranked, ["league_id"], "squad_total", "squad_pos")


def missed_free_agents(picks: DataFrame, player_points: DataFrame, players: DataFrame, k: int = MISSED) -> DataFrame:
    """For each league and gameweek the ``k`` best-scoring footballers that no
    lineup of the league named. A gameweek's footballers are ranked once for all
    leagues; a league takes the first that it doesn't own, and so looks at no more of
    them than it owns and ``k``."""
    owned = picks.groupBy("league_id", "gw").agg(F.collect_set("player_id").alias("owned"))
    order = F.sort_array(F.collect_list(F.struct((-F.col("points")).alias("worst"), "player_id")))
    ranked = player_points.where("points is not null").groupBy("gw").agg(order.getField("player_id").alias("ranked"))
    best = F.slice("ranked", F.lit(1), F.size("owned") + k)
    free = owned.join(ranked, "gw").select(
        "league_id", "gw", F.posexplode(F.slice(F.array_except(best, "owned"), 1, k)).alias("place", "player_id"))
    names = players.select("player_id", "web_name", "element_type")
    return (free.join(player_points.select("player_id", "gw", "points"), ["player_id", "gw"])
            .join(names, "player_id", "left")
            .select("league_id", "gw", (F.col("place") + 1).cast("long").alias("place"), "player_id", "web_name",
                    decode_position(F.col("element_type")).alias("player_type"), "points"))
