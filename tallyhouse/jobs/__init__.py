"""Idempotent batch jobs that write tables. Rerunning a job, even after an interruption, does not duplicate rows."""
