SELECT * FROM replied_pairs
