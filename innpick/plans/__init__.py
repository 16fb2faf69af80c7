"""Batch jobs: ingestion, cleaning, features, training, scoring and prediction maintenance."""
