"""Process partitions in bounded-size chunks, regardless of partition size.

A sort or aggregation within a partition holds all of its rows, and a partition read from a
non-splittable file is as large as that file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortloom.operators.sizing import get_max_chunk_bytes

_BATCH_ROWS = 10_000


def map_arrow_chunks(
    df: DataFrame, func: Callable[[pa.Table], Iterable[pa.Table]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow chunk without a shuffle. Its output must match ``schema``."""
    max_bytes = get_max_chunk_bytes(df)

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for result in func(chunk):
                yield from result.to_batches(_BATCH_ROWS)

    return df.mapInArrow(process_partition, schema)


def sort_within_chunks(df: DataFrame, column: str) -> DataFrame:
    """Sort each chunk by ``column`` so that filters on it can skip most of the stored pages."""
    return map_arrow_chunks(df, lambda chunk: [chunk.sort_by(column)], df.schema)
