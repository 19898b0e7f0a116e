"""Batch jobs that read sources, apply operators and commit the results."""
