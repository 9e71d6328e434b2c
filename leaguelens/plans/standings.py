"""League standings: weekly series, bracket totals, positions and winners.

Every analysis here starts from ``team_points``: the canonical team history
paired with each league that lists the team. Positions are competition ranks
(ties share a place and leave a gap) over the upstream season score, which is
read as reported and never recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import full_name, team_image
from leaguelens.operators.ranking import competition_rank, rows_at_group_max

# Gameweek brackets of the season prize table: name, first and last gameweek,
# both ends inclusive.
DEFAULT_BRACKETS: tuple[tuple[str, int, int], ...] = (
    ("1", 1, 10),
    ("2", 11, 20),
    ("3", 21, 29),
    ("4", 30, 38),
)

# Both halves of a season and the whole of it.
SEASON_HALVES = (("first half", 1, 19), ("second half", 20, 38), ("season", 1, 38))


def team_points(team_history: DataFrame, entries: DataFrame) -> DataFrame:
    """Weekly points and upstream season score per league, team and gameweek.
    A team listed in two leagues appears in both; a team listed nowhere keeps
    its rows with a null league."""
    listed = entries.select("league_id", "team_id")
    return (team_history.join(listed, "team_id", "left")
            .select("league_id", "team_id", "gw", "points", "total_points"))


def _names(entries: DataFrame) -> DataFrame:
    return entries.select("league_id", "team_id", "team_name", "first_name",
                          "last_name", "short_name")


def bracket_points(points: DataFrame, entries: DataFrame,
                   brackets: Sequence[tuple[str, int, int]] = DEFAULT_BRACKETS) -> DataFrame:
    """Points per team within each bracket of gameweeks, with image path, team
    name and manager's full name. Brackets may overlap.

    Each weekly row is tagged with the brackets containing its gameweek by an
    array filter, so all brackets are summed in one aggregation with no join
    to a bracket table.
    """
    table = F.array(*[F.struct(F.lit(name).alias("bracket"),
                               F.lit(lo).cast("long").alias("lo"),
                               F.lit(hi).cast("long").alias("hi"))
                      for name, lo, hi in brackets])
    tagged = points.select(
        "league_id", "team_id", "points",
        F.explode(F.filter(table, lambda b: (b["lo"] <= F.col("gw")) & (F.col("gw") <= b["hi"])))
        .alias("_b"))
    sums = (tagged.groupBy("league_id", F.col("_b.bracket").alias("bracket"), "team_id")
            .agg(F.sum("points").cast("long").alias("points")))
    named = sums.join(_names(entries), ["league_id", "team_id"], "left")
    return named.select(
        "league_id", "bracket", "team_id",
        team_image(F.col("short_name")).alias("img"), "team_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "points")


def bracket_leaderboard(bracket_pts: DataFrame, ordered: bool = True) -> DataFrame:
    """Bracket totals with ``place`` in the league and bracket, highest first."""
    ranked = competition_rank(bracket_pts, ["league_id", "bracket"], "points", "place")
    out = ranked.select("league_id", "bracket", "team_id", "img", "team_name", "full_name",
                        "points", "place")
    return (out.orderBy(F.asc_nulls_last("league_id"), F.asc_nulls_last("bracket"),
                        F.desc_nulls_last("points")) if ordered else out)


def bracket_winners(bracket_pts: DataFrame) -> DataFrame:
    """Every team with the highest points of its league and bracket."""
    return (rows_at_group_max(bracket_pts, ["league_id", "bracket"], "points")
            .select("league_id", "bracket", "team_id", "team_name", "full_name", "points"))


def running_standings(points: DataFrame, entries: DataFrame,
                      ordered: bool = True) -> DataFrame:
    """League position after each gameweek with the manager's first name,
    sorted by gameweek unless ``ordered`` is false (for further analysis)."""
    ranked = competition_rank(points, ["league_id", "gw"], "total_points", "pos")
    names = entries.select("league_id", "team_id", F.col("first_name").alias("name"))
    out = (ranked.join(names, ["league_id", "team_id"], "left")
           .select("league_id", "team_id", "name", "gw", "pos"))
    return out.orderBy(F.asc_nulls_last("gw"), "league_id", "pos", "team_id") if ordered else out


def standings_timeline(standings: DataFrame) -> DataFrame:
    """Running standings as a chart series: position negated, first place -1."""
    return standings.select("league_id", "team_id", F.col("name").alias("Name"),
                            F.col("gw").alias("Gameweek"), (-F.col("pos")).alias("Position"))


def cumulative_points(points: DataFrame, entries: DataFrame, ordered: bool = True) -> DataFrame:
    """Upstream season score after each gameweek with the manager's first name."""
    names = entries.select("league_id", "team_id", F.col("first_name").alias("name"))
    out = (points.join(names, ["league_id", "team_id"], "left")
           .select("league_id", "team_id", "name", "gw", F.col("total_points").alias("points")))
    return (out.orderBy(F.asc_nulls_last("league_id"), F.asc_nulls_last("gw"),
                        F.desc_nulls_last("points")) if ordered else out)


def final_standings(points: DataFrame, entries: DataFrame, current: DataFrame) -> DataFrame:
    """Each league's table at the current gameweek. Only that gameweek is
    ranked, so the rank works on one week's rows instead of the season's."""
    week = points.where(F.col("gw") == current.select("gw").scalar())
    ranked = competition_rank(week, ["league_id", "gw"], "total_points", "pos")
    names = entries.select("league_id", "team_id", "team_name", F.col("first_name").alias("name"))
    return (ranked.join(names, ["league_id", "team_id"], "left")
            .select("league_id", "team_id", "team_name", "name", "total_points", "pos"))


def rank_changes(standings: DataFrame) -> DataFrame:
    """Position at each gameweek against the previous gameweek's. A team's
    rows form one small window partition (one row per gameweek)."""
    w = Window.partitionBy("league_id", "team_id").orderBy("gw")
    prev_gw = F.lag("gw").over(w)
    prev = F.when(prev_gw == F.col("gw") - 1, F.lag("pos").over(w))
    out = standings.select("league_id", "team_id", "gw", "pos", prev.alias("prev_pos"))
    return out.withColumn("change", F.col("prev_pos") - F.col("pos"))


def weekly_top_scorers(points: DataFrame, entries: DataFrame) -> DataFrame:
    """The team or teams with the most points in each league and gameweek."""
    best = rows_at_group_max(points, ["league_id", "gw"], "points")
    names = entries.select("league_id", "team_id", "team_name")
    return (best.join(names, ["league_id", "team_id"], "left")
            .select("league_id", "gw", "team_id", "team_name", "points"))
