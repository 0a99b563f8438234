"""Subscription analytics: trials, upgrades, churn and plan mix over time."""
