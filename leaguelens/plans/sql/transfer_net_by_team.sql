SELECT league_id, team_id, any_value(team) AS team, count(*) AS swaps,
       count(net_pts) AS scored_swaps, CAST(sum(net_pts) AS BIGINT) AS net_total
FROM c_transfer_impact GROUP BY league_id, team_id
