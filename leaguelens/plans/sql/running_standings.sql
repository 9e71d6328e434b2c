SELECT * FROM c_standings
