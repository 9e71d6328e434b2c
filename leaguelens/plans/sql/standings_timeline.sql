SELECT league_id, team_id, name AS "Name", gw AS "Gameweek", -pos AS "Position" FROM c_standings
