"""Statistical models of the published surveys, each trained and scored on the full dataset in Spark."""
