"""Models that are fitted on each call and return the scored rows."""
