SELECT * FROM c_leagues
