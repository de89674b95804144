"""Queries that train and apply the order anomaly model."""
