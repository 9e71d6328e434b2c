"""Swap analyses: what each accepted swap gained or lost the following week.

A swap made in gameweek g is scored with both footballers' points in exactly
gameweek g + 1 (an equi-join on ``gw + 1``, not ``lead``: a footballer with a
missing week must not borrow a later one). All gameweeks are scored in one
plan. The score table and the player dimension are keyed by footballer and
shared by every league; Spark broadcasts them when their measured size is
below the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.ranking import top_k_per_group

# Length of the season's best and worst swap lists.
TOP_K = 10

# Gameweek of the dropped-footballer report.
DROPPED_REPORT_GW = 3

# Result code of an accepted swap request.
ACCEPTED = "a"

TRANSFER_COLUMNS = ["league_id", "txn_id", "team_id", "team", "waiver_or_free", "waiver_gw",
                    "next_gw", "player_in", "player_in_pts", "player_out", "player_out_pts",
                    "net_pts"]


def _scores(player_points: DataFrame, prefix: str) -> DataFrame:
    return player_points.select(F.col("player_id").alias(f"{prefix}_id"),
                                F.col("gw").alias(f"{prefix}_gw"),
                                F.col("points").alias(f"{prefix}_pts"))


def _names(players: DataFrame, prefix: str) -> DataFrame:
    return players.select(F.col("player_id").alias(f"{prefix}_key"),
                          F.col("web_name").alias(prefix))


def _team_names(entries: DataFrame) -> DataFrame:
    return entries.select("league_id", "team_id", F.col("team_name").alias("team"))


def score_swaps(transactions: DataFrame, player_points: DataFrame) -> DataFrame:
    """Every accepted swap, by ids only, with both footballers' next-gameweek
    points and the net gain. ``next_gw`` follows the outgoing footballer's
    score row."""
    swaps = transactions.where(F.col("result") == ACCEPTED).withColumn("_next", F.col("gw") + 1)
    pin = _scores(player_points, "_in")
    pout = _scores(player_points, "_out")
    scored = (swaps
              .join(pin, (F.col("player_in_id") == F.col("_in_id"))
                    & (F.col("_next") == F.col("_in_gw")), "left")
              .join(pout, (F.col("player_out_id") == F.col("_out_id"))
                    & (F.col("_next") == F.col("_out_gw")), "left"))
    return scored.select(
        "league_id", "txn_id", "team_id", "player_in_id", "player_out_id",
        F.col("kind").alias("waiver_or_free"), F.col("gw").alias("waiver_gw"),
        F.when(F.col("_out_gw").isNotNull(), F.col("_next")).alias("next_gw"),
        F.col("_in_pts").alias("player_in_pts"), F.col("_out_pts").alias("player_out_pts"),
        (F.col("_in_pts") - F.col("_out_pts")).alias("net_pts"))


def name_swaps(scored: DataFrame, players: DataFrame, entries: DataFrame) -> DataFrame:
    """Scored swaps with the names of footballers and teams instead of the
    footballers' ids; columns that a ranking added stay at the end."""
    ids = ("player_in_id", "player_out_id")
    added = [c for c in scored.columns if c not in TRANSFER_COLUMNS and c not in ids]
    return (scored
            .join(_names(players, "player_in"), F.col("player_in_id") == F.col("player_in_key"),
                  "left")
            .join(_names(players, "player_out"), F.col("player_out_id") == F.col("player_out_key"),
                  "left")
            .join(_team_names(entries), ["league_id", "team_id"], "left")
            .select(*TRANSFER_COLUMNS, *added))


def transfer_impact(transactions: DataFrame, player_points: DataFrame, players: DataFrame,
                    entries: DataFrame) -> DataFrame:
    """Every accepted swap with names, both footballers' next-gameweek points
    and the net gain."""
    return name_swaps(score_swaps(transactions, player_points), players, entries)


def best_transfers(impact: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each league's k swaps with the highest net points; ties by gameweek,
    then request id. Unscored swaps never appear."""
    scored = impact.where(F.col("net_pts").isNotNull())
    return top_k_per_group(scored, ["league_id"],
                           [F.desc("net_pts"), F.asc("waiver_gw"), F.asc("txn_id")], k)


def worst_transfers(impact: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each league's k swaps with the lowest net points; ties by gameweek,
    then request id. Unscored swaps never appear."""
    scored = impact.where(F.col("net_pts").isNotNull())
    return top_k_per_group(scored, ["league_id"],
                           [F.asc("net_pts"), F.asc("waiver_gw"), F.asc("txn_id")], k)


def dropped_player_points(transactions: DataFrame, player_points: DataFrame,
                          gw: int = DROPPED_REPORT_GW) -> DataFrame:
    """Accepted swaps of gameweek ``gw`` with only the outgoing footballer's
    score in the following gameweek."""
    swaps = transactions.where((F.col("result") == ACCEPTED) & (F.col("gw") == gw))
    nxt = (player_points.where(F.col("gw") == gw + 1)
           .select(F.col("player_id").alias("matched_player_id"),
                   F.col("gw").alias("next_gw"), F.col("points").alias("player_out_pts")))
    return (swaps.join(nxt, F.col("player_out_id") == F.col("matched_player_id"), "left")
            .select("league_id", "txn_id", "team_id", "gw", "player_in_id", "player_out_id",
                    "kind", "result", "next_gw", "matched_player_id", "player_out_pts"))


def transfer_net_by_team(scored: DataFrame, entries: DataFrame) -> DataFrame:
    """Each team's number of accepted swaps, of scored swaps, and their total
    net points (null when none is scored). Summed before the name join."""
    totals = (scored.groupBy("league_id", "team_id")
              .agg(F.count(F.lit(1)).alias("swaps"),
                   F.count("net_pts").alias("scored_swaps"),
                   F.sum("net_pts").cast("long").alias("net_total")))
    return (totals.join(_team_names(entries), ["league_id", "team_id"], "left")
            .select("league_id", "team_id", "team", "swaps", "scored_swaps", "net_total"))


def most_requested_players(transactions: DataFrame, players: DataFrame) -> DataFrame:
    """For every footballer asked for in a swap: requests, accepted requests
    and the number of leagues asking. Counted before the name join, so the
    join sees one row per footballer."""
    counts = (transactions.groupBy(F.col("player_in_id").alias("player_id"))
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count(F.when(F.col("result") == ACCEPTED, 1)).alias("accepted"),
                   F.countDistinct("league_id").alias("leagues")))
    return (counts.join(players.select("player_id", "web_name"), "player_id", "left")
            .select("player_id", "web_name", "requests", "accepted", "leagues"))


# Heavy-hitter sketch settings: the sketch tracks this many items, which
# bounds its count error well below a thousandth of all requests, and reports
# the largest candidates among which every footballer above the cut-off is.
SKETCH_ITEMS = 10000
SKETCH_CANDIDATES = 1000
# Footballers asked for in at least HEAVY_SHARE of all requests are reported;
# the reporting cut-off lies halfway to LIGHT_SHARE, below which none is.
HEAVY_SHARE = 0.01
LIGHT_SHARE = 0.005


def approx_most_requested_players(transactions: DataFrame) -> DataFrame:
    """Footballers requested in at least 1% of all swap requests, with their
    estimated request counts, from one mergeable frequent-items sketch.

    The sketch is built per partition and merged, so no exact per-footballer
    count is ever formed and no task sees more than a bounded summary.
    """
    cut = (HEAVY_SHARE + LIGHT_SHARE) / 2
    summary = transactions.agg(
        F.expr(f"approx_top_k(player_in_id, {SKETCH_CANDIDATES}, {SKETCH_ITEMS})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    items = summary.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * cut)
            .select(F.col("t.item").cast("long").alias("player_id"),
                    F.col("t.count").cast("long").alias("requests_est")))


def swap_request_outcomes(transactions: DataFrame) -> DataFrame:
    """Requests per league, gameweek, kind and result."""
    return (transactions.groupBy("league_id", "gw", "kind", "result")
            .agg(F.count(F.lit(1)).alias("requests")))
