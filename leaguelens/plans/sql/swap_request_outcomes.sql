SELECT league_id, gw, kind, result, count(*) AS requests FROM c_transactions GROUP BY ALL
