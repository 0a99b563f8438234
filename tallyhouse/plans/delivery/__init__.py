"""Queries on the delivery tables."""
