SELECT league_id, team_id, gw, CAST(sum(CASE WHEN slot < 12 THEN points ELSE 0 END) AS BIGINT) AS points,
       CAST(sum(CASE WHEN place <= starters THEN points ELSE 0 END) AS BIGINT) AS best_points,
       CAST(sum(CASE WHEN slot < 12 THEN points ELSE 0 END) - sum(CASE WHEN place <= starters THEN points ELSE 0 END) AS BIGINT) AS pts_lost
FROM (
    SELECT *, count(*) FILTER (slot < 12) OVER squad AS starters,
           row_number() OVER (PARTITION BY league_id, team_id, gw, position, slot IS NULL ORDER BY points DESC)
           + CASE WHEN slot IS NULL THEN 1000000 ELSE 0 END AS place
    FROM (
        SELECT k.*, coalesce(s.points, 0) AS points,
               CASE WHEN p.element_type BETWEEN 1 AND 4 THEN p.element_type ELSE 0 END AS position
        FROM c_picks k LEFT JOIN c_player_points s USING (player_id, gw) LEFT JOIN c_players p USING (player_id))
    WINDOW squad AS (PARTITION BY league_id, team_id, gw, position))
GROUP BY league_id, team_id, gw
