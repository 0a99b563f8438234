"""Fault injection that simulates a cluster failure in the middle of a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_at_write(number: int, finished: bool = False) -> Iterator[None]:
    """Fail the enclosed job just before its ``number``-th Parquet write, or just after it if ``finished`` is set."""
    write_counter = itertools.count(1)
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        should_fail = next(write_counter) == number
        if finished or not should_fail:
            original_write(writer, *args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(DataFrameWriter, "parquet", failing_write), pytest.raises(
        Exception, match="by the test"
    ):
        yield
