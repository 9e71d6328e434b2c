SELECT CAST(g.generate_series AS BIGINT) AS gw
FROM c_current c, generate_series(1, c.gw) AS g
WHERE c.gw >= 1
