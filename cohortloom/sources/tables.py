"""Look up a job's input tables by name, regardless of where they are stored."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.csv_files import read_csv_table
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.parquet_files import read_parquet_table
from cohortloom.sources.release_files import read_releases, list_release_folders
from cohortloom.sources.schemas import SCHEMAS
from cohortloom.sources.store import TableStore

_READERS = {
    ".parquet": read_parquet_table,
    ".csv.gz": read_csv_table,
    ".csv": read_csv_table,
}


class MissingInputError(LookupError):
    """Raised when a required table or column is missing from a job's inputs."""


class Tables:
    """Named input DataFrames, with an optional loader that opens other tables on first access.

    ``Tables(person=df, ...)`` wraps existing DataFrames; ``Tables(spark.table)`` reads a catalog.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame] | None = None, **dataframes: DataFrame
    ) -> None:
        self._open_table = loader
        self._frames = dataframes

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._open_table is None:
                raise MissingInputError(f"table {name} is missing")
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        try:
            self[name]
        except MissingInputError:
            return False
        return True

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return the same inputs with the given tables overridden."""
        return Tables(self.__getitem__, **overrides)

    def signature(self, name: str) -> list | None:
        """Return a fingerprint for detecting changes to a table, or ``None`` if unavailable."""
        return None

    def releases(self) -> Mapping[date, str]:
        """Return the release folders that ``vocabulary_lines`` is read from, if any."""
        return {}

    def require(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise ``MissingInputError`` listing any required tables and columns that are missing."""
        missing = []
        for name, columns in required_columns.items():
            if name not in self:
                missing.append(name)
                continue
            actual_columns = {column.lower() for column in self[name].columns}
            missing += [
                f"{name}.{column}" for column in columns if column not in actual_columns
            ]
        if missing:
            raise MissingInputError(f"missing input: {', '.join(missing)}")


@dataclass(frozen=True)
class _ResolvedTable:
    """Callables for reading a resolved table and computing its signature."""

    read: Callable[[], DataFrame]
    signature: Callable[[], list]
    releases: Mapping[date, str] = field(default_factory=dict)


class FolderTables(Tables):
    """Tables resolved by searching folders in order and using the first match.

    A folder contains ``<table>.parquet``, ``<table>.csv.gz`` or ``<table>.csv``, each a single file
    or a folder of files. It may also be the root of a ``TableStore``, or contain one downloaded
    release (or several in dated subfolders), which is read as ``vocabulary_lines``.
    """

    def __init__(self, spark: SparkSession, folders: Sequence[str]) -> None:
        super().__init__(lambda name: self._find(name).read())
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folders = [str(folder).rstrip("/") for folder in folders]

    def signature(self, name: str) -> list:
        return self._find(name).signature()

    def releases(self) -> Mapping[date, str]:
        return self._find("vocabulary_lines").releases

    def _find(self, name: str) -> _ResolvedTable:
        for folder in self._folders:
            if resolved := self._find_in(folder, name):
                return resolved
        raise MissingInputError(
            f"table {name} is in none of the input folders {self._folders}"
        )

    def _find_in(self, folder: str, name: str) -> _ResolvedTable | None:
        spark = self._spark
        fs = self._files
        schema = SCHEMAS[name]
        for suffix, reader in _READERS.items():
            if fs.exists(path := f"{folder}/{name}{suffix}"):
                return _ResolvedTable(
                    partial(reader, spark, path, schema), partial(fs.signature, path)
                )
        if name in (snapshot := TableStore(spark, folder).snapshot()):
            return _ResolvedTable(
                partial(snapshot.read, name), partial(snapshot.folders, name)
            )
        if name == "vocabulary_lines" and (
            releases := list_release_folders(spark, folder)
        ):
            read = partial(read_releases, spark, releases)
            return _ResolvedTable(read, partial(fs.signature, folder), releases)
        return None


Source = str | os.PathLike | Sequence[str] | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return ``Tables`` for a folder, a sequence of folders or an existing ``Tables`` instance."""
    if isinstance(source, Tables):
        return source
    return FolderTables(
        spark, [source] if isinstance(source, str | os.PathLike) else source
    )
