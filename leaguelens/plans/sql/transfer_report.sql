SELECT league_id, txn_id, team AS "Team Name", waiver_or_free AS "Type",
       waiver_gw AS "Transfer GW", next_gw AS "Next GW", player_in AS "IN",
       player_in_pts AS "IN Pts", player_out AS "OUT", player_out_pts AS "OUT Pts",
       net_pts AS "Net Points"
FROM c_transfer_impact
