"""Batch jobs that maintain stored tables."""
