SELECT league_id, name, CAST(sum(pts_lost) AS BIGINT) AS bench_pts
FROM c_bench_by_position GROUP BY league_id, name
