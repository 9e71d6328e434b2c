SELECT gw FROM c_current
