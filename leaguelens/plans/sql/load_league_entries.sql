SELECT * FROM c_entries
