SELECT team_id, gw, points, total_points, running_total
FROM (SELECT team_id, gw, points, total_points,
             CAST(sum(points) OVER (PARTITION BY team_id ORDER BY gw
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
                 AS running_total
      FROM c_history)
WHERE total_points IS DISTINCT FROM running_total
