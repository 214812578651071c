"""Statistical models of the fleet. All are fitted on Spark, and all randomness is seeded."""
