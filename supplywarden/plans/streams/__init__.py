"""Queries that run a streaming job over the stored files and return its final table."""
