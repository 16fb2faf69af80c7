"""Predict which of the offers shown for a hotel order gets booked, with Spark."""

__version__ = "0.1.0"
