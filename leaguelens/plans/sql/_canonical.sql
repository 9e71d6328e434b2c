-- Canonical tables over the landed tables, as common table expressions.
-- Every reference query below is evaluated after this block.
c_leagues AS (
    SELECT id AS league_id, name, admin_entry, scoring, draft_status, start_event,
           stop_event, max_entries, created, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
          FROM leagues WHERE id IS NOT NULL)
    WHERE rn = 1
),
c_entries AS (
    SELECT league_id, entry_id AS team_id, entry_name AS team_name,
           player_first_name AS first_name, player_last_name AS last_name, short_name,
           fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY league_id, entry_id
                                       ORDER BY fetched_at DESC) AS rn
          FROM league_entries WHERE entry_id IS NOT NULL AND league_id IS NOT NULL)
    WHERE rn = 1
),
c_event_status AS (
    SELECT event AS gw, status_date, bonus_added, points FROM event_status
),
c_current AS (
    SELECT CAST(max(event) AS BIGINT) AS gw FROM event_status
),
c_players AS (
    SELECT id AS player_id, web_name, element_type FROM player_pool
),
c_history AS (
    SELECT entry AS team_id, event AS gw, id, points, total_points, event_transfers,
           points_on_bench, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY entry, event
                                       ORDER BY fetched_at DESC, id DESC) AS rn
          FROM entry_history WHERE entry IS NOT NULL AND event IS NOT NULL)
    WHERE rn = 1
),
live_keyed AS (
    SELECT CASE WHEN regexp_full_match(element_key, '[+-]?[0-9]+')
                THEN TRY_CAST(element_key AS BIGINT) END AS player_id,
           CASE WHEN regexp_full_match(
                        regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^_.]*)', 1),
                        '[0-9]+')
                THEN TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                             '^([^_.]*)', 1) AS BIGINT) END AS gw,
           stats.total_points AS points, stats.minutes AS minutes, stats.bonus AS bonus,
           fetched_at
    FROM live_stats
),
c_player_points AS (
    SELECT player_id, gw, points, minutes, bonus, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY player_id, gw
                                       ORDER BY fetched_at DESC, points DESC NULLS LAST) AS rn
          FROM live_keyed WHERE player_id IS NOT NULL AND gw IS NOT NULL)
    WHERE rn = 1
),
lineup_keyed AS (
    SELECT source_file, fetched_at, picks,
           TRY_CAST(regexp_extract(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$', 1) AS BIGINT) AS league_id,
           TRY_CAST(regexp_extract(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$', 2) AS BIGINT) AS team_id,
           TRY_CAST(regexp_extract(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$', 3) AS BIGINT) AS gw
    FROM lineup_docs
    WHERE regexp_matches(source_file, 'league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json$')
),
c_lineup_docs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file
                                                ORDER BY fetched_at DESC) AS rn
                   FROM lineup_keyed)
    WHERE rn = 1
),
c_picks AS (
    SELECT league_id, team_id, gw, p.position AS slot, p.element AS player_id
    FROM (SELECT d.league_id, d.team_id, d.gw, UNNEST(d.picks) AS p
          FROM c_lineup_docs d
          WHERE EXISTS (SELECT 1 FROM c_entries e
                        WHERE e.league_id = d.league_id AND e.team_id = d.team_id))
),
c_transactions AS (
    SELECT league_id, id AS txn_id, entry AS team_id, event AS gw, element_in AS player_in_id,
           element_out AS player_out_id, kind, result, priority, added
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
          FROM swap_requests WHERE id IS NOT NULL)
    WHERE rn = 1
),
c_team_points AS (
    SELECT e.league_id, h.team_id, h.gw, h.points, h.total_points
    FROM c_history h LEFT JOIN c_entries e ON e.team_id = h.team_id
),
c_bracket_points AS (
    SELECT s.league_id, s.bracket, s.team_id,
           'app/static/' || coalesce(e.short_name, '') || '.png' AS img,
           e.team_name,
           coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS full_name,
           CAST(s.points AS BIGINT) AS points
    FROM (SELECT tp.league_id, b.bracket, tp.team_id, sum(tp.points) AS points
          FROM c_team_points tp
          JOIN (VALUES ('1', 1, 10), ('2', 11, 20), ('3', 21, 29), ('4', 30, 38))
               AS b(bracket, lo, hi) ON tp.gw BETWEEN b.lo AND b.hi
          GROUP BY ALL) s
    LEFT JOIN c_entries e ON e.league_id = s.league_id AND e.team_id = s.team_id
),
c_standings AS (
    SELECT tp.league_id, tp.team_id, e.first_name AS name, tp.gw,
           CAST(rank() OVER (PARTITION BY tp.league_id, tp.gw
                             ORDER BY tp.total_points DESC NULLS LAST) AS BIGINT) AS pos
    FROM c_team_points tp
    LEFT JOIN c_entries e ON e.league_id = tp.league_id AND e.team_id = tp.team_id
),
c_transfer_impact AS (
    SELECT t.league_id, t.txn_id, t.team_id, e.team_name AS team, t.kind AS waiver_or_free,
           t.gw AS waiver_gw, CASE WHEN po.player_id IS NOT NULL THEN t.gw + 1 END AS next_gw,
           pli.web_name AS player_in, pi.points AS player_in_pts,
           plo.web_name AS player_out, po.points AS player_out_pts,
           pi.points - po.points AS net_pts
    FROM c_transactions t
    LEFT JOIN c_player_points pi ON pi.player_id = t.player_in_id AND pi.gw = t.gw + 1
    LEFT JOIN c_player_points po ON po.player_id = t.player_out_id AND po.gw = t.gw + 1
    LEFT JOIN c_players pli ON pli.player_id = t.player_in_id
    LEFT JOIN c_players plo ON plo.player_id = t.player_out_id
    LEFT JOIN c_entries e ON e.league_id = t.league_id AND e.team_id = t.team_id
    WHERE t.result = 'a'
),
c_bench_gaps AS (
    SELECT league_id, team_id, gw, player_type, min_start, max_bench,
           min_start - max_bench AS gap
    FROM (SELECT pk.league_id, pk.team_id, pk.gw,
                 CASE pl.element_type WHEN 1 THEN 'GKP' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID'
                                      WHEN 4 THEN 'FWD' ELSE '00' END AS player_type,
                 min(CASE WHEN pk.slot < 12 THEN pp.points END) AS min_start,
                 max(CASE WHEN pk.slot >= 12 THEN pp.points END) AS max_bench
          FROM c_picks pk
          JOIN c_player_points pp ON pp.player_id = pk.player_id AND pp.gw = pk.gw
          LEFT JOIN c_players pl ON pl.player_id = pk.player_id
          GROUP BY ALL)
    WHERE min_start IS NOT NULL AND max_bench IS NOT NULL
),
c_bench_by_position AS (
    SELECT l.league_id, l.team_id, e.first_name AS name, l.player_type,
           CAST(l.pts_lost AS BIGINT) AS pts_lost
    FROM (SELECT league_id, team_id, player_type, sum(gap) AS pts_lost
          FROM c_bench_gaps WHERE gap < 0 GROUP BY ALL) l
    LEFT JOIN c_entries e ON e.league_id = l.league_id AND e.team_id = l.team_id
)
