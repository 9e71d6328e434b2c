SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY league_id
                                      ORDER BY net_pts DESC, waiver_gw, txn_id) AS BIGINT) AS place
    FROM c_transfer_impact WHERE net_pts IS NOT NULL)
WHERE place <= 10
