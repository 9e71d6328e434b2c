SELECT 'load_leagues' AS output, count(*) AS row_count FROM c_leagues
UNION ALL SELECT 'load_league_entries', count(*) FROM c_entries
UNION ALL SELECT 'load_event_status', count(*) FROM c_event_status
UNION ALL SELECT 'load_players', count(*) FROM c_players
UNION ALL SELECT 'load_team_history', count(*) FROM c_history
UNION ALL SELECT 'load_player_points', count(*) FROM c_player_points
UNION ALL SELECT 'load_lineups', count(*) FROM c_picks
UNION ALL SELECT 'load_swap_requests', count(*) FROM c_transactions
