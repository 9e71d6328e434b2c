import pytest

from leaguelens import jobs

ANALYSES = ["running_standings", "bracket_points", "transfer_impact", "best_transfers",
            "bench_loss_by_position", "bench_loss_total", "team_season_summary",
            "check_history_vs_lineups", "missing_lineups", "lineup_anomalies"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_the_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bench_loss_scans_lineups_once_and_prunes_columns(spark, data_dir):
    df = jobs.bench_loss_by_position(spark, f"{data_dir}/sf0.001")
    scans = [line for line in _plan(df).splitlines()
             if "FileScan" in line and "lineup_docs.parquet" in line]
    assert len(scans) == 1
    assert "is_captain" not in scans[0] and "multiplier" not in scans[0]


def test_scans_push_filters_and_read_only_needed_columns(spark, data_dir):
    df = jobs.dropped_player_points(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters" in plan
    live = [line for line in plan.splitlines() if "live_stats" in line and "ReadSchema" in line]
    assert live and all("in_dreamteam" not in line for line in live)
