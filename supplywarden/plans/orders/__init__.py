"""Queries on raw orders and shipments: validation, ingestion, deliveries and labels."""
