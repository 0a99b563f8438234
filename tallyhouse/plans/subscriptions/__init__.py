"""Queries on the subscription tables."""
