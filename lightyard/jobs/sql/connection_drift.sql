SELECT * FROM drift_verdicts
