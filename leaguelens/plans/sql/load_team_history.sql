SELECT * FROM c_history
