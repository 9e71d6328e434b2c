SELECT waiver_gw, CAST(count(*) AS BIGINT) AS row_count
FROM c_transfer_impact GROUP BY waiver_gw
