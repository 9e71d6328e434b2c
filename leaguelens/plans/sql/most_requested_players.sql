SELECT c.player_id, p.web_name, c.requests, c.accepted, c.leagues
FROM (SELECT player_in_id AS player_id, count(*) AS requests,
             count(*) FILTER (WHERE result = 'a') AS accepted,
             count(DISTINCT league_id) AS leagues
      FROM c_transactions GROUP BY player_in_id) c
LEFT JOIN c_players p ON p.player_id = c.player_id
