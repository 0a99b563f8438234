"""Predefined queries: functions that take ``(spark, data_dir)`` and run an operator, model or job on the tables there.

Queries that write tables use a new directory under ``spark.checkpoint.dir``; call the job directly to choose the output
path. Queries that can be expressed in SQL have an equivalent ``.sql`` file of the same name alongside them.
"""
