"""Queries on inventory and demand by calendar day."""
