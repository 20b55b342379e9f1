"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from docketry.errors import JobError
from docketry.sources.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Per-process subdirectory that holds all of this run's scratch data on shared storage.
_RUN_FOLDER = f"docketry-{uuid4().hex}"
_owned_folders: set[str] = set()
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise JobError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path on the cluster's shared storage, without creating it."""
    run_dir = Location(spark, _get_checkpoint_dir(spark)) / _RUN_FOLDER
    _owned_folders.add(run_dir.address)
    path = (run_dir / f"{purpose}-{uuid4().hex[:12]}").address
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch directories created in the block. DataFrames that read them become invalid."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in (Location(spark, path) for path in temp_paths):
            folder.store.delete(folder.path, True)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. DataFrames that read them become invalid."""
    while _owned_folders:
        folder = Location(spark, _owned_folders.pop())
        folder.store.delete(folder.path, True)


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage, gives the planner accurate size statistics, and avoids rerunning steps with side effects.
    """
    spark = rows.sparkSession
    location = Location(spark, new_scratch_path(spark, purpose))
    rows.write.parquet(location.address)
    return spark.read.schema(rows.schema).parquet(location.pattern)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disk for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
