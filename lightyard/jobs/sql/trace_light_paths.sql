SELECT * FROM traced_paths
