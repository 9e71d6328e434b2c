WITH expected AS (
    SELECT e.league_id, e.team_id, CAST(g.generate_series AS BIGINT) AS gw
    FROM c_entries e
    LEFT JOIN c_leagues l ON l.league_id = e.league_id
    CROSS JOIN c_current c
    CROSS JOIN LATERAL generate_series(coalesce(l.start_event, 1), c.gw) AS g
    WHERE coalesce(l.start_event, 1) <= c.gw
),
present AS (
    SELECT DISTINCT league_id, team_id, gw FROM lineup_keyed WHERE len(picks) > 0
)
SELECT x.* FROM expected x
WHERE NOT EXISTS (SELECT 1 FROM present p
                  WHERE p.league_id = x.league_id AND p.team_id = x.team_id AND p.gw = x.gw)
