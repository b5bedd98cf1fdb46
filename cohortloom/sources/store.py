"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet cannot replace several tables atomically, and an interrupted overwrite destroys the
existing rows. Every write therefore goes to a new folder, ``<root>/<table>/<id>``, and a numbered
manifest in ``<root>/_versions``, written last, lists the folders that make up each table. Readers
use the latest manifest. Nothing is ever overwritten or deleted, so a failed job leaves the previous
version readable and is safe to rerun. Only one process may write to a store at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.changes import DELETED, apply_changes, combine_changes
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.scratch import new_scratch_folder
from cohortloom.session import run_concurrently, setting
from cohortloom.sources.files import HadoopFileSystem

VERSIONS_DIR = "_versions"

# An upsert writes only the changed rows, as a change set. Above this limit the newest change sets
# are merged; the base table is rewritten only once they are comparable to it in size.
MAX_CHANGE_SETS = 12

# After this many appends, their folders are compacted into one; no row is compacted twice this way.
MAX_LOOSE_APPENDS = 64


class ConcurrentUpdateError(RuntimeError):
    """Raised when a commit is rejected because another writer changed one of its tables."""


@dataclass(frozen=True)
class _TableEntry:
    """A table's entry in a version manifest.

    ``parts`` holds the data folders, keyed by partition value or, if unpartitioned, by folder name;
    the last ``loose`` of them are uncompacted appends. ``changes`` lists the change set folders of
    later upserts on ``key``, oldest first.
    """

    schema: dict
    parts: dict[str, str] = field(default_factory=dict)
    loose: int = 0
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A read-only view of one store version, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, _TableEntry]
    ) -> None:
        self.spark = spark
        self._root = root
        self._tables = dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's custom metadata, or an empty dict if the table does not exist."""
        return dict(self._tables[name].notes) if name in self else {}

    def folders(self, name: str) -> list[str]:
        """Return a table's data and change set folders. The list changes whenever its rows do."""
        table = self._tables.get(name)
        return [*table.parts.values(), *table.changes] if table else []

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name!r} is stored in {self._root}")
        table = self._tables[name]
        base_df = self._scan(StructType.fromJson(table.schema), table.parts.values())
        return (
            apply_changes(base_df, self._change_sets(table), table.key)
            if table.changes
            else base_df
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name in self.names:
            self.read(name).createOrReplaceTempView(name)

    def _change_sets(self, table: _TableEntry) -> list[DataFrame]:
        change_schema = StructType.fromJson(table.schema).add(DELETED, "boolean")
        return [self._scan(change_schema, [folder]) for folder in table.changes]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._root}/{folder}" for folder in folders]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted changes, visible to this transaction's ``read`` but not to other readers."""

    def __init__(self, base: Snapshot) -> None:
        super().__init__(base.spark, base._root, base._tables)
        self.changed: dict[str, _TableEntry] = {}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, clear its ``notes``, and return the stored rows."""
        folder = self._write(name, rows)
        self._set(name, _TableEntry(rows.schema.jsonValue(), {folder: folder}))
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, *item) for item in tables.items()]
        )

    def replace_sound(
        self, tables: Mapping[str, DataFrame], error_cols: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Overwrite each table with its valid rows and return the invalid rows by table name.

        A row is valid if all ``error_cols`` are null; the stored tables omit those columns. Each
        input is computed once, with valid and invalid rows written to separate partitions.
        """

        def split_and_write(name: str, rows: DataFrame) -> DataFrame:
            folder = self._write(
                name, rows.withColumn("ok", F.coalesce(*error_cols).isNull()), "ok"
            )
            entries = HadoopFileSystem(self.spark).names(f"{self._root}/{folder}")
            valid_folders = [f"{folder}/ok=true"] if "ok=true" in entries else []
            invalid_folders = [f"{folder}/ok=false"] if "ok=false" in entries else []
            schema = rows.drop(*error_cols).schema.jsonValue()
            self._set(name, _TableEntry(schema, {part: part for part in valid_folders}))
            return self._scan(rows.schema, invalid_folders)

        # Allow more concurrent writers than the two partitions, or each task sorts its rows first.
        with setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            invalid_dfs = run_concurrently(
                self.spark, [partial(split_and_write, *item) for item in tables.items()]
            )
        return dict(zip(tables, invalid_dfs))

    def append(
        self, name: str, rows: DataFrame, sort_col: str | None = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return only the new rows as stored.

        If ``sort_col`` is given, files are sorted by it to enable data skipping on that column.
        """
        table = self._existing(name, rows)
        folder = self._write(
            name, rows.sortWithinPartitions(sort_col) if sort_col else rows
        )
        parts, num_uncompacted = [*table.parts.values(), folder], table.loose + 1
        if num_uncompacted >= MAX_LOOSE_APPENDS:
            appended_df = self._scan(rows.schema, parts[-num_uncompacted:])
            compacted_folder = self._write(
                name, appended_df.orderBy(sort_col) if sort_col else appended_df
            )
            parts, num_uncompacted = [*parts[:-num_uncompacted], compacted_folder], 0
        self._set(
            name,
            replace(table, parts={part: part for part in parts}, loose=num_uncompacted),
        )
        return self._scan(rows.schema, [folder])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert or replace rows by ``key``, creating the table if needed.

        ``rows`` must be unique on ``key``. A row whose optional ``_deleted`` column is true deletes
        its key instead. Files are sorted by key to enable data skipping on key lookups.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, F.lit(False))
        table = replace(self._existing(name, rows.drop(DELETED)), key=list(key))
        rows = rows.sortWithinPartitions(*key)
        if name in self:
            table = replace(table, changes=[*table.changes, self._write(name, rows)])
        else:
            folder = self._write(name, rows.filter(~F.col(DELETED)).drop(DELETED))
            table = replace(table, parts={folder: folder})
        self._set(name, table)
        if len(table.changes) > MAX_CHANGE_SETS:
            self._merge_changes(name)

    def _merge_changes(self, name: str) -> None:
        """Run size-tiered compaction, starting from the two newest change sets.

        Each older layer, down to the base table, is included as long as it is at most twice the
        combined size of the newer layers.
        """
        table = self._tables[name]
        fs = HadoopFileSystem(self.spark)
        folder_sizes = [
            fs.size(f"{self._root}/{folder}") for folder in self.folders(name)
        ]
        layer_sizes = [
            sum(folder_sizes[: len(table.parts)]),
            *folder_sizes[len(table.parts) :],
        ]
        merge_start = len(layer_sizes) - 2
        while merge_start > 0 and layer_sizes[merge_start - 1] <= 2 * sum(
            layer_sizes[merge_start:]
        ):
            merge_start -= 1
        if merge_start == 0:
            folder = self._write(name, self.read(name).orderBy(table.key))
            self._set(name, replace(table, parts={folder: folder}, loose=0, changes=[]))
        else:
            merged_df = combine_changes(
                self._change_sets(table)[merge_start - 1 :], table.key
            )
            folder = self._write(name, merged_df.orderBy(table.key))
            self._set(
                name,
                replace(table, changes=[*table.changes[: merge_start - 1], folder]),
            )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_col: str
    ) -> set[str]:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``partition_col`` holds dates or numbers. Returns the written partition values as strings.
        """
        table = self._existing(name, rows)
        folder = self._write(
            name, rows.withColumn("part", F.col(partition_col)), "part"
        )
        new_partitions = {
            entry.removeprefix("part="): f"{folder}/{entry}"
            for entry in HadoopFileSystem(self.spark).names(f"{self._root}/{folder}")
            if entry.startswith("part=")
        }
        self._set(name, replace(table, parts=table.parts | new_partitions))
        return set(new_partitions)

    def drop_partitions(self, name: str, values: Collection[str]) -> None:
        """Drop the given partitions from a table written by ``replace_partitions``."""
        table = self._tables[name]
        remaining_partitions = {
            value: folder
            for value, folder in table.parts.items()
            if value not in values
        }
        self._set(name, replace(table, parts=remaining_partitions))

    def compact(self, name: str) -> None:
        """Rewrite a table as one folder, unless it already has just one per partition."""
        table = self._tables[name]
        if all(part_key == folder for part_key, folder in table.parts.items()):
            folder = self._write(name, self.read(name))
            self._set(name, replace(table, parts={folder: folder}, loose=0, changes=[]))

    def note(self, name: str, **notes: Any) -> None:
        """Attach JSON-serializable metadata to a table, committed atomically with its rows."""
        table = self._tables[name]
        self._set(name, replace(table, notes={**table.notes, **notes}))

    def _existing(self, name: str, rows: DataFrame) -> _TableEntry:
        table = self._tables.get(name, _TableEntry(rows.schema.jsonValue()))
        stored_schema = StructType.fromJson(table.schema).simpleString()
        if stored_schema != rows.schema.simpleString():
            raise ValueError(
                f"{name} holds {stored_schema}, not {rows.schema.simpleString()}"
            )
        return table

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self._root}/{folder}")
        return folder

    def _set(self, name: str, table: _TableEntry) -> None:
        self._tables[name] = self.changed[name] = table


class TableStore:
    """A versioned table store. ``root`` defaults to a new path in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_folder(spark, "store")).rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._lock = threading.RLock()
        self._version = 0
        self._tables: dict[str, _TableEntry] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.snapshot()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        with self._lock:
            latest_version = self._latest_version()
            if latest_version != self._version:
                manifest = json.loads(
                    self._files.first_line(self._version_file(latest_version))
                )
                self._tables = {
                    name: _TableEntry(**table) for name, table in manifest.items()
                }
                self._version = latest_version
            return Snapshot(self.spark, self.root, self._tables)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored rows."""
        with self.update() as txn:
            return txn.replace(name, rows)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits, or is discarded if it raises."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        if txn.changed:
            self._publish(base, txn.changed)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends or upserts into a single folder."""
        with self.update() as txn:
            txn.compact(name)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, for a retention policy to expire."""
        current = self.snapshot()
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for name in current.names
            for folder in current.folders(name)
        }
        return [
            f"{self.root}/{name}/{write_id}"
            for name in current.names
            for write_id in self._files.names(f"{self.root}/{name}")
            if f"{name}/{write_id}" not in referenced_folders
        ]

    def _publish(
        self, base: Snapshot, changed_tables: Mapping[str, _TableEntry]
    ) -> None:
        with self._lock:
            current = self.snapshot()
            if conflicts := [
                name
                for name in changed_tables
                if current.folders(name) != base.folders(name)
            ]:
                raise ConcurrentUpdateError(
                    f"another writer has changed {', '.join(conflicts)}"
                )
            tables = {**self._tables, **changed_tables}
            temp_path = f"{self.root}/{VERSIONS_DIR}/draft-{uuid.uuid4().hex}"
            self._files.create(
                temp_path, json.dumps({name: asdict(t) for name, t in tables.items()})
            )
            self._files.rename(temp_path, self._version_file(self._version + 1))
            self._version, self._tables = self._version + 1, tables

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list every manifest.
        """
        version, step = self._version, 1
        while step:
            if self._files.exists(self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _version_file(self, version: int) -> str:
        return f"{self.root}/{VERSIONS_DIR}/{version:010d}.json"
