SELECT *, CAST(rank() OVER (PARTITION BY league_id, bracket ORDER BY points DESC) AS BIGINT) AS place
FROM c_bracket_points
