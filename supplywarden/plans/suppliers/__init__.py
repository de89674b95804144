"""Queries on supplier risk and what-if disruption scenarios."""
