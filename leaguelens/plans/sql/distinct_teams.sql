SELECT DISTINCT league_id, entry_id AS team_id FROM league_entries
