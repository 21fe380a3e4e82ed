"""Folder utilities for the cluster's shared file system.

Output is committed by atomic rename, so the requirements match those of Spark streaming checkpoints: HDFS, a POSIX
mount, or an object store with a hierarchical namespace. This module never overwrites or deletes pre-existing data.
"""

from __future__ import annotations

import contextlib
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[contextlib.ExitStack | None] = ContextVar(
    "scratch scope", default=None
)


@dataclass(frozen=True)
class ManagedFolder:
    """A folder created at a new path by the current run. Only these folders can be deleted."""

    spark: SparkSession
    path: str

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
        "\0"
    )
    return sorted(posixpath.basename(entry) for entry in listing.split("\0") if entry)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already; is another job writing there?")
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_atomically(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> ManagedFolder:
    """Write Parquet to a staging folder, then atomically rename it to `path`, which must not exist."""
    staging_path = posixpath.join(
        posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}"
    )
    df.write.parquet(staging_path, partitionBy=list(partition_by))
    rename(df.sparkSession, staging_path, path)
    return ManagedFolder(df.sparkSession, path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder or, if unset, a per-application warehouse folder that is deleted on exit."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch-{sc.applicationId}"
    if not exists(spark, path):
        _make_temp_folder(spark, path)
    return path


def _make_temp_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under `spark.checkpoint.dir`, for the outputs of a job that was given no place for them."""
    return f"{_get_shared_root(spark)}/cardwatch/{purpose}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir`. It lasts until the `scratch_scope`, or else the application, ends."""
    path = new_work_path(spark, purpose)
    _make_temp_folder(spark, path)
    if (scope := _scope.get()) is not None:
        scope.callback(ManagedFolder(spark, path).remove)
    return path


@contextlib.contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block, so they do not accumulate in long runs."""
    with contextlib.ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, to truncate lineage and survive executor loss."""
    path = f"{make_scratch_folder(df.sparkSession, 'stage')}/rows"
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
