"""Queries on the restaurant tables."""
