SELECT * FROM c_transactions
