"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written there rather than cached on executors, so that losing an executor
costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.files import HadoopFileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Intermediate folders registered for cleanup in the innermost ``expiring`` block.
_intermediate_folders: ContextVar[list[str]] = ContextVar("intermediate_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortloom-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint folder, under the application id to allow cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_folder(spark)}/cohortloom/{app_id}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path that the enclosing ``expiring`` block, if any, deletes on exit."""
    folder = new_scratch_folder(spark, purpose)
    _intermediate_folders.get([]).append(folder)
    return folder


@contextmanager
def expiring(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written within the block when it exits.

    Table stores are kept, but unsaved DataFrames created in the block may no longer be readable.
    """
    token = _intermediate_folders.set(created_folders := [])
    try:
        yield
    finally:
        _intermediate_folders.reset(token)
        for folder in created_folders:
            HadoopFileSystem(spark).remove(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_intermediate_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
