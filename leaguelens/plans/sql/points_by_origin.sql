SELECT league_id, team_id, origin, count(DISTINCT player_id) AS players, count(*) AS starts,
       CAST(sum(points) AS BIGINT) AS points
FROM (
    SELECT k.league_id, k.team_id, k.player_id, coalesce(s.points, 0) AS points,
           coalesce((SELECT kind FROM c_transactions t
                     WHERE t.result = 'a' AND t.league_id = k.league_id AND t.team_id = k.team_id
                       AND t.player_in_id = k.player_id AND t.gw <= k.gw
                     ORDER BY t.gw DESC, t.added DESC, t.txn_id DESC LIMIT 1), 'draft') AS origin
    FROM c_picks k LEFT JOIN c_player_points s USING (player_id, gw)
    WHERE k.slot < 12)
GROUP BY league_id, team_id, origin
