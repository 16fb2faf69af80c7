"""Readers for raw files and input tables, and crash-safe writers for results."""
