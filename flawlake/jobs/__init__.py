"""Batch jobs that apply operators and write the results to lake tables."""
