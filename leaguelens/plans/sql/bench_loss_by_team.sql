SELECT league_id, team_id, any_value(name) AS name, CAST(sum(pts_lost) AS BIGINT) AS bench_pts
FROM c_bench_by_position GROUP BY league_id, team_id
