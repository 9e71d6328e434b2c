SELECT s.league_id, s.team_id, e.team_name, s.name, tp.total_points, s.pos
FROM c_standings s
JOIN c_team_points tp ON tp.league_id IS NOT DISTINCT FROM s.league_id
                     AND tp.team_id = s.team_id AND tp.gw = s.gw
LEFT JOIN c_entries e ON e.league_id = s.league_id AND e.team_id = s.team_id
WHERE s.gw = (SELECT gw FROM c_current)
