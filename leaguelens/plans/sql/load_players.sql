SELECT * FROM c_players
