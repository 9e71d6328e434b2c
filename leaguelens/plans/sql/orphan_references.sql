WITH team_refs AS (
    SELECT entry AS ref_id, 'entry_history' AS source_table FROM entry_history
    UNION ALL
    SELECT entry, 'swap_requests' FROM swap_requests
    UNION ALL
    SELECT TRY_CAST(regexp_extract(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$', 2) AS BIGINT),
           'lineup_docs'
    FROM lineup_docs
    WHERE regexp_matches(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$')
),
player_refs AS (
    SELECT element_in AS ref_id, 'swap_requests' AS source_table FROM swap_requests
    UNION ALL
    SELECT element_out, 'swap_requests' FROM swap_requests
    WHERE element_out IS DISTINCT FROM element_in
    UNION ALL
    SELECT p.element, 'lineup_docs' FROM (SELECT UNNEST(picks) AS p FROM lineup_docs)
    UNION ALL
    SELECT CASE WHEN regexp_full_match(element_key, '[+-]?[0-9]+')
                THEN TRY_CAST(element_key AS BIGINT) END, 'live_stats'
    FROM live_stats
)
SELECT 'team' AS ref_kind, ref_id, source_table, count(*) AS n_rows FROM team_refs
WHERE ref_id IS NOT NULL AND ref_id NOT IN (SELECT entry_id FROM league_entries WHERE entry_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'player', ref_id, source_table, count(*) FROM player_refs
WHERE ref_id IS NOT NULL AND ref_id NOT IN (SELECT id FROM player_pool WHERE id IS NOT NULL)
GROUP BY ALL
