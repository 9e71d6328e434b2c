SELECT 'leagues' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN id IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY id) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM leagues GROUP BY ALL))
UNION ALL
SELECT 'league_entries' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN league_id IS NOT NULL AND entry_id IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY league_id, entry_id) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM league_entries GROUP BY ALL))
UNION ALL
SELECT 'event_status' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN event IS NOT NULL AND status_date IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY event, status_date) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM event_status GROUP BY ALL))
UNION ALL
SELECT 'player_pool' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, 0 AS old
      FROM (SELECT *, count(*) AS copies FROM player_pool GROUP BY ALL))
UNION ALL
SELECT 'entry_history' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN entry IS NOT NULL AND event IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY entry, event) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM entry_history GROUP BY ALL))
UNION ALL
SELECT 'live_stats' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN source_file IS NOT NULL AND element_key IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY source_file, element_key) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM live_stats GROUP BY ALL))
UNION ALL
SELECT 'lineup_docs' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN source_file IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY source_file) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM lineup_docs GROUP BY ALL))
UNION ALL
SELECT 'swap_requests' AS source_table, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(sum(old) AS BIGINT) AS superseded
FROM (SELECT copies, CASE WHEN id IS NOT NULL AND fetched_at IS NOT NULL AND fetched_at < max(fetched_at) OVER (PARTITION BY id) THEN 1 ELSE 0 END AS old
      FROM (SELECT *, count(*) AS copies FROM swap_requests GROUP BY ALL))
