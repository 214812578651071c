SELECT * EXCLUDE (submitted_at) FROM plan_records
