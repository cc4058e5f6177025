"""Spark jobs that ingest clinical-trial data and train, evaluate and apply a severity model."""
