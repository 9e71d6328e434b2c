SELECT league_id, bracket, team_id, team_name, full_name, points
FROM (SELECT *, max(points) OVER (PARTITION BY league_id, bracket) AS best FROM c_bracket_points)
WHERE points = best
