SELECT tp.league_id, tp.gw, tp.team_id, e.team_name, tp.points
FROM (SELECT *, max(points) OVER (PARTITION BY league_id, gw) AS best FROM c_team_points) tp
LEFT JOIN c_entries e ON e.league_id = tp.league_id AND e.team_id = tp.team_id
WHERE tp.points = tp.best
