WITH latest AS (
    SELECT source_file, picks
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY fetched_at DESC) AS rn
          FROM lineup_docs)
    WHERE rn = 1
),
counted AS (
    SELECT source_file,
           CAST(len(picks) AS BIGINT) AS n_picks,
           CAST(len(list_distinct(list_filter(list_transform(picks, lambda p: p.position),
                                              lambda s: s BETWEEN 1 AND 15))) AS BIGINT) AS n_positions,
           CAST(len(list_distinct(list_filter(list_transform(picks, lambda p: p.element),
                                              lambda x: x IS NOT NULL))) AS BIGINT) AS n_players
    FROM latest
)
SELECT * FROM counted
WHERE NOT coalesce(n_picks = 15 AND n_positions = 15 AND n_players = 15, false)
