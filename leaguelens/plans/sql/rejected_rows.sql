WITH r AS (
    SELECT 'leagues' AS source_table, 'null_key' AS reason FROM leagues WHERE id IS NULL
    UNION ALL
    SELECT 'league_entries', 'null_key' FROM league_entries
    WHERE entry_id IS NULL OR league_id IS NULL
    UNION ALL
    SELECT 'entry_history', 'null_key' FROM entry_history WHERE entry IS NULL OR event IS NULL
    UNION ALL
    SELECT 'swap_requests', 'null_key' FROM swap_requests WHERE id IS NULL
    UNION ALL
    SELECT 'live_stats', 'bad_key' FROM live_keyed WHERE player_id IS NULL OR gw IS NULL
    UNION ALL
    SELECT 'lineup_docs', 'bad_path' FROM lineup_docs
    WHERE source_file IS NULL
       OR NOT regexp_matches(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$')
)
SELECT source_table, reason, count(*) AS n_rows FROM r GROUP BY ALL
