"""Incremental Parquet tables written in numbered batches.

Each batch is a single Spark write to its own subdirectory and becomes visible only once committed. Writes are
idempotent: rewriting a committed batch is a no-op, and committed directories are immutable. A job that fails at any
point can be rerun while readers continue to see the last committed snapshot. Concurrent writers are not supported.

Compaction is tiered: every ``merge_every`` batches are copied into one directory under ``_merged``, and every
``merge_every`` directories at one level are compacted into one at the next. Read and write amplification therefore grow
only logarithmically with the number of batches.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.numbers import total, to_wide_decimal
from tallyhouse.operators.joins import null_safe_join, skew_join
from tallyhouse.operators.relational import union_by_name
from tallyhouse.sources.files import join_path, list_folder, exists, touch
from tallyhouse.sources.lookups import build_key_pushdown_filter
from tallyhouse.sources.writers import reserve_output_paths

# Keep Parquet pages small because key lookups read entire pages.
PAGE_ROWS = 512


class _Folder(NamedTuple):
    last: int
    level: int
    first: int
    path: str


class _BatchedTable:
    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        sort_by: str | None = None,
        merge_every: int = 8,
    ) -> None:
        if merge_every < 2:
            raise ValueError("a merge takes at least two folders")
        self._spark = spark
        self._sort_by = sort_by
        self._merge_every = merge_every
        self._schema = StructType.fromDDL(f"{schema}, batch_no bigint")
        self.path = join_path(base_dir, name)
        reserve_output_paths(spark, base_dir, name)

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or ``None`` if there is none."""
        return next(
            (
                folder.last
                for folder in self._newest_first()
                if self._is_finished(folder.path)
            ),
            None,
        )

    def batches(self, after: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order, optionally only those greater than ``after``."""
        candidates = (
            folder
            for folder in self._newest_first()
            if after is None or folder.last > after
        )
        return sorted(
            folder.last
            for folder in candidates
            if not folder.level and self._is_finished(folder.path)
        )

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        return (
            self._scan([self._batch_path(batch_no)])
            .filter(F.col("batch_no") == batch_no)
            .drop("batch_no")
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``.

        Pass a single-column DataFrame of keys as ``matching`` to return only the rows with those keys.
        """
        paths = [folder.path for folder in self._live(before)]
        if not paths or matching is None:
            return self._combine(paths).drop("batch_no")
        candidates_df = self._combine(paths, matching).drop("batch_no")
        matched_df = skew_join(
            candidates_df,
            matching.distinct(),
            *matching.columns,
            how="semi",
            match_nulls=True,
        )
        return matched_df.select(candidates_df.columns)

    def _combine(self, paths: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        return (
            self._scan(paths)
            if keys_df is None
            else self._scan(paths).filter(build_key_pushdown_filter(keys_df))
        )

    def _add(self, df: DataFrame, batch_no: int) -> None:
        live_folders = self._live()
        if live_folders and batch_no <= live_folders[-1].last:
            if batch_no in self.batches(after=batch_no - 1):
                return
            raise ValueError(
                f"batch {batch_no} is new to {self.path}, which already holds batch {live_folders[-1].last}"
            )
        while (
            len(to_merge := live_folders[-self._merge_every :]) == self._merge_every
            and to_merge[0].level == to_merge[-1].level
        ):
            merged_df = self._combine([folder.path for folder in to_merge])
            # Range-partition so each file covers its own key range. The row hash lets a skewed key span partitions.
            merged_df = (
                merged_df.repartitionByRange(
                    self._sort_by, F.xxhash64(*merged_df.columns)
                )
                if self._sort_by
                else merged_df
            )
            self._write(
                merged_df,
                join_path(
                    self.path,
                    "_merged",
                    f"level{to_merge[0].level + 1}={to_merge[0].first}_{to_merge[-1].last}",
                ),
            )
            live_folders = self._live()
        self._write(
            df.withColumn("batch_no", F.lit(batch_no)), self._batch_path(batch_no)
        )

    def _live(self, before: int | None = None) -> list[_Folder]:
        """Return the minimal set of committed directories that covers each batch exactly once, oldest first."""
        live_folders = []
        upper_bound = math.inf if before is None else before
        for folder in self._newest_first():
            if folder.last < upper_bound and self._is_finished(folder.path):
                live_folders.insert(0, folder)
                upper_bound = folder.first
        return live_folders

    def _newest_first(self) -> list[_Folder]:
        folders = []
        for parent in (self.path, join_path(self.path, "_merged")):
            for name in list_folder(self._spark, parent):
                if match := re.fullmatch(r"[a-z]+(\d*)=(-?\d+)(?:_(-?\d+))?", name):
                    level, first, last = match.groups()
                    folders.append(
                        _Folder(
                            int(last or first),
                            int(level or 0),
                            int(first),
                            join_path(parent, name),
                        )
                    )
        return sorted(folders, reverse=True)

    def _batch_path(self, batch_no: int) -> str:
        return join_path(self.path, f"batch={batch_no}")

    def _is_finished(self, path: str) -> bool:
        return exists(self._spark, join_path(path, "_SUCCESS"))

    def _write(self, df: DataFrame, path: str) -> None:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        sorted_df = (
            typed_df.sortWithinPartitions(self._sort_by) if self._sort_by else typed_df
        )
        sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            path, mode="overwrite"
        )
        if not self._is_finished(path):
            raise RuntimeError(
                "incremental tables need an output committer that writes _SUCCESS markers"
            )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)


class AppendTable(_BatchedTable):
    """An append-only table. Set ``sort_by`` to the column used for lookups."""

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        self._add(df, batch_no)
        return self.written_by(batch_no)


class KeyedTable(_BatchedTable):
    """A merge-on-read table that keeps the latest row per key. Optimized for lookups by the first key column."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        key_cols: Sequence[str],
        merge_every: int = 8,
    ) -> None:
        super().__init__(spark, base_dir, name, schema, key_cols[0], merge_every)
        self._keys = key_cols

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a batch unless it is already committed. ``df`` must contain at most one row per key."""
        self._add(df, batch_no)

    def _combine(self, paths: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        """Apply the latest update per key to the base data in the oldest, largest directory.

        The base data is not shuffled as long as the updates are small enough to broadcast.
        """
        key_filter = (
            F.lit(True) if keys_df is None else build_key_pushdown_filter(keys_df)
        )
        base_df = self._scan(paths[:1]).filter(key_filter)
        if len(paths) < 2:
            return base_df
        row_num = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch_no"))
        )
        updates_df = (
            self._scan(paths[1:])
            .filter(key_filter)
            .withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
        return null_safe_join(base_df, updates_df, *self._keys, how="anti").unionByName(
            updates_df
        )


def reserve_batch(
    table: AppendTable | KeyedTable, batch_no: int, *input_dfs: DataFrame
) -> None:
    """Record a fingerprint of a batch's inputs, ignoring row order, and fail if a different one is already recorded.

    Tables skip committed batch numbers, so new rows submitted under a reused number would otherwise be silently dropped.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    row_json = F.to_json(F.struct("*"), json_options)
    hashes_df = union_by_name(
        *(
            df.select(F.xxhash64(F.lit(i), row_json).alias("hash"))
            for i, df in enumerate(input_dfs)
        )
    )
    row_count, checksum = hashes_df.agg(
        F.count("*"), total(to_wide_decimal(F.col("hash")))
    ).first()

    spark = hashes_df.sparkSession
    marker_dir = join_path(table.path, "_inputs", str(batch_no))
    fingerprint = f"{row_count}_rows_{checksum}"
    if set(list_folder(spark, marker_dir)) - {fingerprint}:
        raise ValueError(
            f"batch {batch_no} of {table.path} was sent with other rows; give these a higher number"
        )
    touch(spark, join_path(marker_dir, fingerprint))
