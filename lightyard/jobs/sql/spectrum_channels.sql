SELECT * FROM channel_runs
