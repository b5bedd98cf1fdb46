"""Helpers for running this package's vectorised code in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.arrays import lengths_to_offsets
from cohortloom.operators.sizing import get_shuffle_partitions
from cohortloom.scratch import new_scratch_folder
from cohortloom.sources.files import HadoopFileSystem

# Vectorised code uses tens of bytes of memory per byte of text, so keep chunks small.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()

Batches = Iterator[pa.RecordBatch]


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types operators expect, plus ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, so it need not be installed on them.

    Also lower the Arrow batch size limit unless the session already sets it: by default a task
    would hold several copies of ten thousand texts in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_folder(spark, 'library')}.zip"
    HadoopFileSystem(spark).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return wrapper


def map_tasks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(_with_memory_release(func), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Batches], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group's Arrow table, which must fit in memory."""
    prepare_session(df.sparkSession)
    process_group = _with_memory_release(
        lambda batches: func(pa.Table.from_batches(batches).combine_chunks())
    )
    return df.groupBy(key).applyInArrow(process_group, schema)


def repartition_by_work(df: DataFrame, n_units: int, *keys: str) -> DataFrame:
    """Repartition rows that represent ``n_units`` units of work, such as files or blocks.

    The rows are tiny relative to the work they trigger, so Spark must not coalesce the partitions.
    """
    parallelism = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(
        min(2 * n_units if keys else n_units, 2 * parallelism) or 1, *keys
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Chunk the rows by ``text`` size and map each chunk to the columns that ``func`` returns."""

    def process_partition(batches: Batches) -> Batches:
        return (pa.record_batch(func(chunk)) for chunk in chunk_batches(batches))

    return map_tasks(df, process_partition, schema)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows so that ``column`` holds at most ``limit`` bytes plus one row per chunk."""
    buffer, remaining_bytes = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(_byte_lengths(batch[column]) + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffer.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], limit
    if buffer:
        yield pa.concat_batches(buffer)


def batch_rows(rows: Iterable[tuple[tuple, int]], schema: pa.Schema) -> Batches:
    """Group ``(row, size in bytes)`` pairs into Arrow batches of bounded size."""
    struct_type = pa.struct(schema)
    buffer = []
    buffered_bytes = 0
    for row, row_size in rows:
        buffer.append(row)
        buffered_bytes += row_size
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))


def _byte_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            column.value_lengths().fill_null(0).to_numpy()
            * column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy()
