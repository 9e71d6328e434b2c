SELECT t.league_id, t.txn_id, t.team_id, t.gw, t.player_in_id, t.player_out_id, t.kind, t.result,
       CASE WHEN pp.player_id IS NOT NULL THEN CAST(4 AS BIGINT) END AS next_gw,
       pp.player_id AS matched_player_id, pp.points AS player_out_pts
FROM c_transactions t
LEFT JOIN c_player_points pp ON pp.player_id = t.player_out_id AND pp.gw = 4
WHERE t.result = 'a' AND t.gw = 3
