WITH kinds AS (
    SELECT k.*, CASE WHEN p.element_type BETWEEN 1 AND 4 THEN p.element_type ELSE 0 END AS position
    FROM c_picks k LEFT JOIN c_players p USING (player_id)),
needed AS (
    SELECT league_id, team_id, gw, position, count(*) FILTER (slot < 12) AS starters
    FROM kinds GROUP BY ALL),
opening AS (
    SELECT league_id, team_id, player_id, position FROM kinds
    WHERE slot IS NOT NULL
       AND gw = (SELECT min(gw) FROM c_picks f WHERE f.league_id = kinds.league_id AND f.team_id = kinds.team_id)),
choices AS (
    SELECT true AS opening, league_id, team_id, gw, position, starters, coalesce(points, 0) AS points
    FROM needed JOIN opening USING (league_id, team_id, position) LEFT JOIN c_player_points USING (player_id, gw)
    UNION ALL
    SELECT false, league_id, team_id, gw, position, starters, coalesce(points, 0)
    FROM needed JOIN kinds USING (league_id, team_id, gw, position) LEFT JOIN c_player_points USING (player_id, gw)
    WHERE slot IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY opening, league_id, team_id, gw, position ORDER BY points DESC) AS place
    FROM choices),
totals AS (
    SELECT league_id, team_id,
           CAST(coalesce(sum(points) FILTER (opening AND place <= starters), 0) AS BIGINT) AS held_total,
           CAST(coalesce(sum(points) FILTER (NOT opening AND place <= starters), 0) AS BIGINT) AS squad_total
    FROM (SELECT DISTINCT league_id, team_id FROM c_picks) LEFT JOIN ranked USING (league_id, team_id)
    GROUP BY league_id, team_id)
SELECT *, squad_total - held_total AS swap_gain,
       rank() OVER (PARTITION BY league_id ORDER BY held_total DESC) AS held_pos,
       rank() OVER (PARTITION BY league_id ORDER BY squad_total DESC) AS squad_pos
FROM totals
