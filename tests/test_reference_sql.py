"""Every analysis compared row for row with its reference SQL, run by DuckDB
over the same landed tables."""

import pytest

from leaguelens import jobs
from leaguelens.plans.reference_sql import names, reference_sql
from leaguelens.streaming import live, summary
from oracle import diff

# Jobs whose reference query states what another step returns.
SQL_OF = {
    "write_report_csv": "transfer_impact",
    "write_partitioned_reports": "transfer_impact_gameweek_counts",
    "create_table_if_absent": "team_points",
    "export_dashboard_files": "dashboard_file_counts",
    "refresh_reports": "refresh_manifest",
    "stream_player_points": "load_player_points",
    "stream_swap_requests": "load_swap_requests",
    "stream_running_standings": "running_standings",
    "stream_transfer_impact": "transfer_impact",
    "stream_bench_loss": "bench_loss_by_position",
    "stream_season_summary": "team_season_summary",
}
CASES = sorted([n for n in names() if hasattr(jobs, n)] + list(SQL_OF))


def _job(name):
    return getattr(jobs, name, None) or getattr(live, name, None) or getattr(summary, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    problem = diff(_job(name)(spark, root), root, reference_sql(SQL_OF.get(name, name)))
    assert problem is None, problem
