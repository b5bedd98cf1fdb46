"""Fixed-size counter arrays aggregated over a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.llm.tasks import Batches, map_tasks, chunk_batches

_STRIPE_CELLS = 1 << 13
_STRIPE_SCHEMA = "stripe bigint, counts binary"


def count_cells(
    df: DataFrame,
    get_cell_indices: Callable[[pa.RecordBatch], np.ndarray],
    num_cells: int,
) -> np.ndarray:
    """Count how often ``get_cell_indices`` returns each of ``num_cells`` indices over ``df``.

    ``df`` must have a ``text`` column. Each task computes partial counts, which are split into
    stripes and summed in parallel, so no machine holds more than the size of the result.
    """
    shape = (-(-num_cells // _STRIPE_CELLS), _STRIPE_CELLS)

    def count_partition(batches: Batches) -> Batches:
        partial_counts = np.zeros(shape, np.int64)
        for chunk in chunk_batches(batches):
            np.add.at(partial_counts.reshape(-1), get_cell_indices(chunk), 1)
        for stripe in np.flatnonzero(partial_counts.any(axis=1)).tolist():
            yield _compress_stripe(stripe, partial_counts[stripe])

    def sum_stripe(key: tuple, batches: Batches) -> Batches:
        partial_counts = (
            _decompress_stripe(compressed)
            for batch in batches
            for compressed in batch["counts"].to_pylist()
        )
        yield _compress_stripe(key[0].as_py(), sum(partial_counts))

    stripes = (
        map_tasks(df, count_partition, _STRIPE_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, _STRIPE_SCHEMA)
    )
    totals = np.zeros(shape, np.int64)
    for stripe, counts in stripes.collect():
        totals[stripe] = _decompress_stripe(counts)
    return totals.reshape(-1)[:num_cells]


def _compress_stripe(stripe: int, counts: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(counts.tobytes(), "zstd", asbytes=True)
    return pa.record_batch({"stripe": [stripe], "counts": [compressed]})


def _decompress_stripe(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * _STRIPE_CELLS, "zstd"), np.int64)
