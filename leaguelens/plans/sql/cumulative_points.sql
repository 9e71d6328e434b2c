SELECT tp.league_id, tp.team_id, e.first_name AS name, tp.gw, tp.total_points AS points
FROM c_team_points tp
LEFT JOIN c_entries e ON e.league_id = tp.league_id AND e.team_id = tp.team_id
