SELECT * FROM c_team_points
