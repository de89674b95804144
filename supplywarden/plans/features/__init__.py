"""Queries on rolling features and the rule-based baseline."""
