"""The sketch-based analyses checked against exact counts over the given tables."""

import pytest
from pyspark.sql import functions as F

from leaguelens import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


def test_distinct_players_used_is_within_two_percent(spark, folder):
    est = dict((r.league_id, r.players_used)
               for r in jobs.approx_distinct_players_used(spark, folder).collect())
    exact = dict((r.league_id, r.n) for r in jobs.load_lineups(spark, folder)
                 .groupBy("league_id").agg(F.countDistinct("player_id").alias("n")).collect())
    assert set(est) == set(exact)
    for league, n in exact.items():
        assert abs(est[league] - n) <= 0.02 * n + 0.5, (league, est[league], n)


def test_most_requested_players_meet_the_heavy_hitter_bounds(spark, folder):
    swaps = jobs.load_swap_requests(spark, folder)
    n = swaps.count()
    exact = dict((r.player_in_id, r.c) for r in swaps.groupBy("player_in_id")
                 .agg(F.count(F.lit(1)).alias("c")).collect())
    est = dict((r.player_id, r.requests_est)
               for r in jobs.approx_most_requested_players(spark, folder).collect())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in est, p
        if c < 0.005 * n:
            assert p not in est, p
    for p, e in est.items():
        assert abs(e - exact[p]) <= 0.001 * n, (p, e, exact[p])
