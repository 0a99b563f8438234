"""Structured Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late rows are accepted, so a watermark could never evict state. The jobs therefore store state in their own
Parquet tables and merge each micro-batch into them with the batch operators. This gives every micro-batch partial
aggregation and skew handling, and means that no state is lost when an executor fails.
"""
