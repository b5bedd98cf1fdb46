"""Export stored tables as plain Parquet at fixed paths, for tools that cannot read the store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.frames import union_all
from cohortloom.operators.profile import profile_numeric_columns
from cohortloom.operators.reshape import feature_of
from cohortloom.plans import stages
from cohortloom.plans.runs import SUMMARIES, run_studies
from cohortloom.session import run_concurrently
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.store import Snapshot, TableStore
from cohortloom.sources.tables import Source
from cohortloom.study import DEFAULT_STUDY, Study

STUDY_OUTPUTS = (
    stages.WIDE_MATRIX,
    stages.LAB_MATRIX,
    stages.FILTERED_MATRIX,
    *SUMMARIES.values(),
)


def export_tables(stored: Snapshot, names: Iterable[str], folder: str) -> list[str]:
    """Write each table's current rows to ``<folder>/<name>.parquet``, and return those paths.

    Each table is staged and renamed once complete, so an interrupted export never publishes
    partial output. The previous export moves to ``<folder>/_replaced`` to be expired later.
    """
    return run_concurrently(
        stored.spark, [partial(_export_table, stored, name, folder) for name in names]
    )


def _export_table(stored: Snapshot, name: str, folder: str) -> str:
    fs = HadoopFileSystem(stored.spark)
    attempt_id = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{folder}/_drafts/{attempt_id}"
    target_path = f"{folder}/{name}.parquet"
    df = stored.read(name)
    df.write.parquet(staging_path)
    if name == stages.WIDE_MATRIX:
        feature_names = {column: feature_of(column) for column in df.columns}
        fs.create(
            f"{staging_path}/_feature_names.json", json.dumps(feature_names, indent=0)
        )
    if fs.exists(target_path):
        fs.rename(target_path, f"{folder}/_replaced/{attempt_id}")
    fs.rename(staging_path, target_path)
    return target_path


def study_export(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the matrices and summaries of both studies, and profile each exported column.

    The studies are refreshed first. By default the files go to ``exports`` under the store root.
    The wide matrix has a ``_feature_names.json`` sidecar that maps columns to exact feature names.
    """
    root = TableStore(spark, out_dir).root
    snapshot = run_studies(spark, source, root, study).stored
    paths = export_tables(snapshot, STUDY_OUTPUTS, export_dir or f"{root}/exports")

    def profile_export(name: str, path: str) -> DataFrame:
        df = spark.read.parquet(path)
        display_names = (
            map(feature_of, df.columns) if name == stages.WIDE_MATRIX else df.columns
        )
        return profile_numeric_columns(df, list(display_names)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(map(profile_export, STUDY_OUTPUTS, paths))
