"""Read downloaded vocabulary release files as numbered lines of text."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.operators.frames import create_local_dataframe
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranks import exclusive_running_sum
from cohortloom.scratch import materialize
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.schemas import VOCABULARY_LINES, VOCABULARY_SCHEMAS

# Captures the release folder's date (group 1) and the table's file name (group 2) from a path.
_RELEASE_PATH_PATTERN = r".*/(?:(\d{4}-\d\d-\d\d)|[^/]+)/([A-Z_]+\.csv)(/|$)"


def file_name(table_name: str) -> str:
    """Return the file name of a vocabulary table within a release."""
    return f"{table_name.upper()}.csv"


_FILE_NAMES = [file_name(table_name) for table_name in VOCABULARY_SCHEMAS]


def list_release_folders(spark: SparkSession, download_dir: str) -> dict[date, str]:
    """Return the release folders in ``download_dir`` keyed by release date, oldest first.

    Each subfolder named after a date, such as ``2024-02-29``, is a release. A folder that contains
    the files directly is a single release, dated by its own name if that is a date and otherwise
    by the latest file modification time.
    """
    fs = HadoopFileSystem(spark)
    names = fs.names(download_dir)
    if table_paths := [
        f"{download_dir}/{name}" for name in names if name in _FILE_NAMES
    ]:
        latest_mtime_ms = max(
            (mtime for path in table_paths for *_, mtime in fs.listing(path)), default=0
        )
        dir_name = download_dir.rstrip("/").rpartition("/")[2]
        return {
            _parse_date(dir_name)
            or datetime.fromtimestamp(latest_mtime_ms / 1000, UTC).date(): download_dir
        }
    return {
        release_date: f"{download_dir}/{name}"
        for name in names
        if (release_date := _parse_date(name))
    }


def _parse_date(name: str) -> date | None:
    return date.fromisoformat(name) if re.fullmatch(r"\d{4}-\d\d-\d\d", name) else None


def _read_text_splits(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their path, input split offset (``piece``) and increasing ID (``serial``)."""
    return spark.read.text(paths, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def find_line_number(spark: SparkSession, path: str, line_text: str) -> int:
    """Return the 1-based number of the first line in a file that equals ``line_text``."""
    match_offset = F.min(
        F.when(F.col("line_text") == line_text, F.col("serial"))
    ) - F.min("serial")
    splits_df = (
        _read_text_splits(spark, [path])
        .groupBy("piece")
        .agg(F.count("*"), match_offset)
    )
    preceding_lines = 0
    for _, line_count, offset in sorted(splits_df.collect()):
        if offset is not None:
            return preceding_lines + offset + 1
        preceding_lines += line_count
    raise LookupError(f"{path} has changed while it was read")


def read_releases(spark: SparkSession, releases: Mapping[date, str]) -> DataFrame:
    """Read release folders into the ``vocabulary_lines`` schema, plus a ``path`` column.

    ``releases`` comes from ``list_release_folders``. Within a release, each of ``CONCEPT.csv``,
    ``DOMAIN.csv`` and so on is a file or a folder of files. They are read as text because no mode
    of Spark's CSV reader both pads short rows and detects extra fields. Large files span many
    input splits, so a first pass counts the lines per split to number them without a shuffle.
    """
    fs = HadoopFileSystem(spark)
    folders = releases.values()
    paths = [
        f"{folder}/{n}"
        for folder in folders
        for n in fs.names(folder)
        if n in _FILE_NAMES
    ]
    if not paths:
        return create_local_dataframe(spark, [], VOCABULARY_LINES).withColumn(
            "path", F.lit("")
        )
    text_df = _read_text_splits(spark, paths)
    # Persist to pin the input splits, which depend on the number of executors and could otherwise
    # change between the two passes.
    text_df.persist()
    try:
        lines_df = join_lookup(
            text_df, _compute_split_offsets(text_df, max(releases)), ["path", "piece"]
        )
        lines_df = lines_df.withColumn("line_no", F.col("serial") + F.col("shift"))
        return materialize(lines_df.select(*VOCABULARY_LINES.names, "path"), "lines")
    finally:
        text_df.unpersist()


def _compute_split_offsets(text_df: DataFrame, default_date: date) -> DataFrame:
    """Return each split's file metadata and offset (``shift``) from ``serial`` to line number."""
    date_str, table_file = (
        F.regexp_extract("path", _RELEASE_PATH_PATTERN, group) for group in (1, 2)
    )
    path_rank = F.dense_rank().over(Window.partitionBy(table_file).orderBy("path"))
    file_id = path_rank * len(_FILE_NAMES) + F.array_position(
        F.lit(_FILE_NAMES), table_file
    )
    return (
        text_df.groupBy("path", "piece")
        .agg(F.min("serial").alias("first"), F.count("*").alias("lines"))
        .select(
            "path",
            "piece",
            (
                exclusive_running_sum("lines", ["path"], "piece") + 1 - F.col("first")
            ).alias("shift"),
            file_id.alias("file_id"),
            F.coalesce(
                F.try_to_date(date_str, "yyyy-MM-dd"), F.lit(default_date)
            ).alias("release_date"),
            table_file.alias("file_name"),
        )
    )
