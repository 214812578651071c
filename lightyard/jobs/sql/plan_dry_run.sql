SELECT * FROM plan_verdicts
