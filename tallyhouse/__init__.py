"""Loyalty, delivery and subscription analytics on Apache Spark."""
