SELECT * FROM c_player_points
