"""Table schemas and utilities for reading, publishing and incrementally updating tables."""
