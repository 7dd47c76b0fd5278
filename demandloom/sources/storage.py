"""Helpers for the cluster's shared file system: scratch tables and all-or-nothing writes.

This module never deletes a user-supplied path. It only removes directories that the current run
named and wrote itself.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_NAME = f"demandloom-{uuid.uuid4().hex}"
_setup_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def join_path(directory: str, *parts: str) -> str:
    """Join path components with forward slashes, regardless of the file system."""
    return "/".join([str(directory).rstrip("/"), *parts])


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's entries, or return an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list relative file paths, skipping hidden entries such as ``_SUCCESS``."""
    file_system, path = _resolve_path(spark, directory)
    relative_paths = []
    for status in file_system.listStatus(path):
        if (name := status.getPath().getName()).startswith(("_", ".")):
            continue
        children = (
            list_files(spark, join_path(directory, name))
            if status.isDirectory()
            else [None]
        )
        relative_paths += [
            join_path(name, child) if child else name for child in children
        ]
    return sorted(relative_paths)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set on the context for MLlib.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="demandloom-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    scratch_dir = join_path(ensure_checkpoint_folder(spark), _SCRATCH_NAME)
    file_system, path = _resolve_path(spark, scratch_dir)
    with _setup_lock:
        if not file_system.exists(path):
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
    return join_path(
        _scratch_scope.get() or scratch_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, e.g. after a micro-batch."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        remove_managed_folder(spark, scope_dir)


def remove_managed_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Only pass one the library named and wrote in this run."""
    file_system, path = _resolve_path(spark, directory)
    file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and gives the planner the table's actual
    size. A DataFrame previously returned by this function is not written again.
    """
    if df in _materialized:
        return df
    location = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(location)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory to write to, and rename it to ``location`` on success.

    An interrupted write leaves the existing output in place. Replaced output is archived in the
    sibling ``_replaced`` directory.
    """
    _, target = _resolve_path(spark, location)
    staging_dir = join_path(
        target.getParent().toString(), "_staging", _timestamped_name(target.getName())
    )
    yield staging_dir
    archive_output(spark, location)
    _move(spark, staging_dir, location)


def archive_output(spark: SparkSession, location: str) -> None:
    """Move the existing output, if any, to the sibling ``_replaced`` directory."""
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path):
        archive_path = join_path(
            path.getParent().toString(), "_replaced", _timestamped_name(path.getName())
        )
        _move(spark, location, archive_path)


def restore_archived_output(spark: SparkSession, location: str) -> None:
    """Restore the latest archived copy if an interrupted replacement left the output missing."""
    _, path = _resolve_path(spark, location)
    archive_dir = join_path(path.getParent().toString(), "_replaced")
    copies = [
        name
        for name in list_names(spark, archive_dir)
        if name.startswith(_name_prefix(path.getName()))
    ]
    if copies and not exists(spark, location):
        _move(spark, join_path(archive_dir, copies[-1]), location)


def _name_prefix(name: str) -> str:
    return f"{name.replace('=', '-')}-"


def _timestamped_name(name: str) -> str:
    timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{_name_prefix(name)}{timestamp}-{uuid.uuid4().hex[:8]}"


def _move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, target = _resolve_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], target):
        raise OSError(f"Could not move {source} to {destination}")


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)
