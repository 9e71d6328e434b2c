WITH snaps AS (
    SELECT DISTINCT ON (league_id, entry_id, fetched_at) league_id, entry_id, fetched_at, entry_name
    FROM league_entries WHERE league_id IS NOT NULL AND entry_id IS NOT NULL
),
paired AS (
    SELECT league_id, entry_id AS team_id,
           lag(entry_name) OVER w AS old_name, entry_name AS new_name,
           fetched_at AS changed_at, lag(fetched_at) OVER w AS previous
    FROM snaps
    WINDOW w AS (PARTITION BY league_id, entry_id ORDER BY fetched_at)
)
SELECT league_id, team_id, old_name, new_name, changed_at FROM paired
WHERE previous IS NOT NULL AND old_name IS DISTINCT FROM new_name
