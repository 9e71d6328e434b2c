SELECT * FROM c_transfer_impact
