SELECT * FROM c_event_status
