SELECT * FROM c_bracket_points
