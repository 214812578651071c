SELECT * EXCLUDE (next_phase) FROM poll_starts
