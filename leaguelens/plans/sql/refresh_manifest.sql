SELECT output, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'load_leagues' AS output, count(*) AS row_count FROM c_leagues
    UNION ALL SELECT 'load_league_entries', count(*) FROM c_entries
    UNION ALL SELECT 'load_event_status', count(*) FROM c_event_status
    UNION ALL SELECT 'load_players', count(*) FROM c_players
    UNION ALL SELECT 'load_team_history', count(*) FROM c_history
    UNION ALL SELECT 'load_player_points', count(*) FROM c_player_points
    UNION ALL SELECT 'load_lineups', count(*) FROM c_picks
    UNION ALL SELECT 'load_swap_requests', count(*) FROM c_transactions
    UNION ALL SELECT 'team_points', count(*) FROM c_team_points
    UNION ALL SELECT 'bracket_points', count(*) FROM c_bracket_points
    UNION ALL SELECT 'running_standings', count(*) FROM c_standings
    UNION ALL SELECT 'cumulative_points', count(*) FROM c_team_points
    UNION ALL SELECT 'transfer_impact', count(*) FROM c_transfer_impact
    UNION ALL SELECT 'best_transfers', sum(least(n, 10)) FROM (
        SELECT league_id, count(*) AS n FROM c_transfer_impact
        WHERE net_pts IS NOT NULL GROUP BY league_id)
    UNION ALL SELECT 'worst_transfers', sum(least(n, 10)) FROM (
        SELECT league_id, count(*) AS n FROM c_transfer_impact
        WHERE net_pts IS NOT NULL GROUP BY league_id)
    UNION ALL SELECT 'bench_loss_by_position', count(*) FROM c_bench_by_position
    UNION ALL SELECT 'bench_loss_total', count(*) FROM (
        SELECT league_id, name FROM c_bench_by_position GROUP BY league_id, name)
)
