SELECT league_id, gw, place, player_id, web_name,
       CASE element_type WHEN 1 THEN 'GKP' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID' WHEN 4 THEN 'FWD' ELSE '00' END AS player_type, points
FROM (
    SELECT l.league_id, l.gw, s.player_id, s.points,
           row_number() OVER (PARTITION BY l.league_id, l.gw ORDER BY s.points DESC, s.player_id) AS place
    FROM (SELECT DISTINCT league_id, gw FROM c_picks) l JOIN c_player_points s ON s.gw = l.gw AND s.points IS NOT NULL
    WHERE NOT EXISTS (SELECT 1 FROM c_picks k WHERE k.league_id = l.league_id AND k.gw = l.gw AND k.player_id = s.player_id))
LEFT JOIN c_players USING (player_id)
WHERE place <= 10
