WITH found AS (
    SELECT league_id, 'results_' || bracket AS file, count(*) AS row_count
    FROM c_bracket_points GROUP BY league_id, bracket
    UNION ALL SELECT league_id, 'standings_ts', count(*) FROM c_standings GROUP BY league_id
    UNION ALL SELECT league_id, 'cumm_points', count(*) FROM c_team_points GROUP BY league_id
    UNION ALL SELECT league_id, 'blunders_' || CAST(waiver_gw AS VARCHAR), count(*)
    FROM c_transfer_impact GROUP BY league_id, waiver_gw
    UNION ALL SELECT league_id, 'top_df', least(count(*), 10)
    FROM c_transfer_impact WHERE net_pts IS NOT NULL GROUP BY league_id
    UNION ALL SELECT league_id, 'bottom_df', least(count(*), 10)
    FROM c_transfer_impact WHERE net_pts IS NOT NULL GROUP BY league_id
    UNION ALL SELECT league_id, 'bench_pts', count(*) FROM c_bench_by_position GROUP BY league_id
    UNION ALL SELECT league_id, 'total_bench_pts', count(*) FROM (
        SELECT league_id, name FROM c_bench_by_position GROUP BY league_id, name)
    GROUP BY league_id
),
ids AS (SELECT league_id FROM c_leagues UNION SELECT league_id FROM found),
names AS (
    SELECT unnest(['standings_ts', 'cumm_points', 'top_df', 'bottom_df', 'bench_pts', 'total_bench_pts']) AS file
    UNION ALL SELECT 'results_' || unnest(['1', '2', '3', '4'])
    UNION ALL SELECT 'blunders_' || unnest(range(1, (SELECT gw + 1 FROM c_current)))
)
SELECT league_id, file, CAST(sum(row_count) AS BIGINT) AS row_count
FROM (SELECT * FROM found UNION ALL SELECT league_id, file, 0 FROM ids, names)
GROUP BY league_id, file
