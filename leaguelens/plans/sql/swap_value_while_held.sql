WITH lineups AS (SELECT DISTINCT league_id, team_id, gw FROM c_picks),
listed AS (
    SELECT league_id, team_id, gw, player_id, coalesce(bool_or(slot < 12), false) AS started FROM c_picks GROUP BY ALL),
later AS (
    SELECT t.txn_id, l.gw, k.started, k.player_id IS NOT NULL AS there, t.player_in_id, t.player_out_id
    FROM c_transactions t JOIN lineups l ON l.league_id = t.league_id AND l.team_id = t.team_id AND l.gw > t.gw
    LEFT JOIN listed k ON k.league_id = l.league_id AND k.team_id = l.team_id AND k.gw = l.gw AND k.player_id = t.player_in_id
    WHERE t.result = 'a'),
held AS (SELECT *, bool_and(there) OVER (PARTITION BY txn_id ORDER BY gw) AS held FROM later),
figures AS (
    SELECT txn_id, count(*) FILTER (held) AS held_gws,
           CAST(coalesce(sum(i.points) FILTER (held AND started), 0) AS BIGINT) AS started_pts,
           CAST(coalesce(sum(i.points) FILTER (held AND NOT started), 0) AS BIGINT) AS benched_pts,
           CAST(coalesce(sum(o.points) FILTER (held), 0) AS BIGINT) AS out_pts
    FROM held LEFT JOIN c_player_points i ON i.player_id = player_in_id AND i.gw = held.gw
    LEFT JOIN c_player_points o ON o.player_id = player_out_id AND o.gw = held.gw
    GROUP BY txn_id)
SELECT league_id, txn_id, team_id, gw, player_in_id, player_out_id, held_gws, started_pts, benched_pts, out_pts,
       started_pts - out_pts AS net_pts
FROM c_transactions LEFT JOIN figures USING (txn_id) WHERE result = 'a'
