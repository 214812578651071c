SELECT * FROM replayed_connections
