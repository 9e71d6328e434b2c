SELECT s.league_id, s.team_id, s.gw, s.pos, p.pos AS prev_pos, p.pos - s.pos AS change
FROM c_standings s
LEFT JOIN c_standings p ON p.league_id IS NOT DISTINCT FROM s.league_id
                       AND p.team_id = s.team_id AND p.gw = s.gw - 1
