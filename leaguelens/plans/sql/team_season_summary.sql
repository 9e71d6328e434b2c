WITH season AS (
    SELECT team_id, arg_max(total_points, gw) AS total_points,
           max(points) AS best_gw_points, min(points) AS worst_gw_points
    FROM c_history GROUP BY team_id
),
swaps AS (
    SELECT league_id, team_id, count(*) AS n, CAST(sum(net_pts) AS BIGINT) AS net
    FROM c_transfer_impact GROUP BY ALL
),
bench AS (
    SELECT league_id, team_id, CAST(sum(pts_lost) AS BIGINT) AS pts
    FROM c_bench_by_position GROUP BY ALL
)
SELECT e.league_id, e.team_id, e.team_name, e.first_name AS name, s.total_points,
       s.best_gw_points, s.worst_gw_points,
       CAST(coalesce(w.n, 0) AS BIGINT) AS accepted_swaps, w.net AS swap_net,
       CAST(coalesce(b.pts, 0) AS BIGINT) AS bench_pts
FROM c_entries e
LEFT JOIN season s ON s.team_id = e.team_id
LEFT JOIN swaps w ON w.league_id = e.league_id AND w.team_id = e.team_id
LEFT JOIN bench b ON b.league_id = e.league_id AND b.team_id = e.team_id
