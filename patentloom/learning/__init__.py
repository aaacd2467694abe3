"""Spark ML models trained on the stored patents and evaluated on a holdout set."""
