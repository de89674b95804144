"""Batch jobs that read input tables, apply the operators and write the results."""
