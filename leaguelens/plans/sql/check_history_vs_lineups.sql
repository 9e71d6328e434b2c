SELECT l.league_id, l.team_id, l.gw, h.points AS history_points, l.lineup_points
FROM (SELECT pk.league_id, pk.team_id, pk.gw,
             CAST(coalesce(sum(CASE WHEN pk.slot <= 11 THEN coalesce(pp.points, 0) END), 0) AS BIGINT)
                 AS lineup_points
      FROM c_picks pk
      LEFT JOIN c_player_points pp ON pp.player_id = pk.player_id AND pp.gw = pk.gw
      GROUP BY ALL) l
JOIN c_history h ON h.team_id = l.team_id AND h.gw = l.gw
WHERE h.points IS DISTINCT FROM l.lineup_points
