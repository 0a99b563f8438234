"""Helpers for Hadoop file system paths and for materializing intermediate results in the shared directory."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join path components onto ``base_dir``, which may be a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def table_entry(name: str, file_format: str = "parquet") -> str:
    """Return the file or directory name for a table."""
    return f"{name}.{file_format}"


def get_table_path(base_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table under ``base_dir``."""
    return join_path(base_dir, table_entry(name, file_format))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system. ``new_path`` must not exist, but its parent must."""
    fs, target_path = _get_filesystem_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist.

    The listing is fetched from the JVM as a single string because one Py4J call per entry would be slow.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = (
        spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        .removeprefix("{")
        .removesuffix("}")
    )
    return f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory for a job with no explicit output location."""
    return join_path(get_shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it can be reused even after executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    Unlike :func:`checkpoint_dataframe`, this gives downstream plans accurate size statistics and column pruning.
    """
    spark = frame.sparkSession
    path = generate_output_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
