SELECT * FROM c_picks
