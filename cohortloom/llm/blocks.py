"""Block-wise lookup of a corpus's words or n-grams in a table that is too large to broadcast.

A join with one row per occurrence would shuffle many times the corpus size and be skewed by hot
keys. Instead, the texts are staged as blocks in shared storage. Each block emits one lookup request
per distinct key, Spark aggregates and joins the requests, and the results are grouped by block and
applied to the texts. No text is shuffled, and each key has at most one row per block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.storage import create_file, open_file
from cohortloom.llm.tasks import (
    Batches,
    map_tasks,
    chunk_batches,
    release_memory,
    repartition_by_work,
)
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.scratch import new_intermediate_folder, materialize

_CHUNKS_PER_BLOCK = 64
_BLOCK_NUMBER_BITS = 20


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, stored in blocks of about 64 MB whose IDs are in ``listing``."""

    folder: str
    listing: DataFrame
    count: int

    @classmethod
    def write(
        cls, df: DataFrame, preprocess: Callable[[pa.Array], pa.Array] | None = None
    ) -> TextBlocks:
        """Write ``df`` as blocks, first applying ``preprocess`` to its text if given.

        Block IDs are unique to each task attempt, and only blocks from the attempt that Spark
        commits are listed, so executor loss cannot drop or duplicate rows.
        """
        folder = new_intermediate_folder(df.sparkSession, "blocks")
        text_index = df.columns.index("text")

        def preprocess_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            if preprocess is None:
                return chunk
            return chunk.set_column(text_index, "text", preprocess(chunk["text"]))

        def write_blocks(batches: Batches) -> Batches:
            chunks = map(preprocess_chunk, chunk_batches(batches))
            first_block_id = TaskContext.get().taskAttemptId() << _BLOCK_NUMBER_BITS
            for block_id, first_chunk in enumerate(chunks, first_block_id):
                _write(
                    folder, block_id, first_chunk, islice(chunks, _CHUNKS_PER_BLOCK - 1)
                )
                yield pa.record_batch({"block": [block_id]})

        listing = materialize(
            map_tasks(df, write_blocks, "block bigint"), "block-listing"
        )
        return cls(folder, listing, listing.count())

    def requests(
        self, extract_keys: Callable[[pa.RecordBatch], dict], schema: str
    ) -> DataFrame:
        """Return one lookup request per ``block`` and distinct key.

        ``extract_keys`` returns the columns of ``schema`` for a batch: the key first, then any
        count columns, which are summed per key.
        """
        folder = self.folder

        def aggregate_keys(batches: Batches) -> Batches:
            for block_id in chain.from_iterable(
                batch["block"].to_pylist() for batch in batches
            ):
                keys = pa.concat_tables(
                    pa.table(extract_keys(chunk)) for chunk in _read(folder, block_id)
                )
                key_col, *count_cols = keys.column_names
                totals = keys.group_by(key_col, use_threads=False).aggregate(
                    [(name, "sum") for name in count_cols]
                )
                # Sorted keys compress much better in the shuffle.
                totals = totals.rename_columns(
                    {f"{n}_sum": n for n in count_cols}
                ).sort_by(key_col)
                yield from totals.append_column(
                    "block", pa.repeat(block_id, len(totals))
                ).to_batches()

        return map_tasks(
            repartition_by_work(self.listing, self.count),
            aggregate_keys,
            f"{schema}, block bigint",
        )

    def map(
        self, transform: Callable[[int, Batches], Batches], schema: str
    ) -> DataFrame:
        """Call ``transform`` with each block's ID and batches, and return the combined output."""
        folder = self.folder

        def transform_blocks(batches: Batches) -> Batches:
            for block_id in chain.from_iterable(
                batch["block"].to_pylist() for batch in batches
            ):
                yield from transform(block_id, _read(folder, block_id))

        return map_tasks(
            repartition_by_work(self.listing, self.count), transform_blocks, schema
        )

    def resolve(
        self,
        lookup_results: DataFrame,
        transform: Callable[[pa.RecordBatch, pa.Table], dict],
        schema: str,
        unpack: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        """Call ``transform`` with each stored batch and the ``lookup_results`` for its block.

        Every block must have at least one lookup result. If given, ``unpack`` is applied once to
        each block's results. Each block runs in its own task, so per-task memory does not grow
        with the corpus.
        """
        folder = self.folder

        def apply_to_block(batches: Batches) -> Batches:
            if (first_batch := next(batches, None)) is None:
                return
            table = pa.Table.from_batches(
                chain([first_batch], batches)
            ).combine_chunks()
            table = unpack(table) if unpack else table
            release_memory()
            for chunk in _read(folder, table["block"][0].as_py()):
                yield pa.record_batch(transform(chunk, table))

        return map_tasks(self._by_block(lookup_results), apply_to_block, schema)

    def _by_block(self, df: DataFrame) -> DataFrame:
        """Repartition to exactly one partition per ``block``.

        Hash partitioning could put several blocks in a partition, requiring a sort to split them.
        """
        partition_ids = enumerate(row.block for row in self.listing.collect())
        partition_ids = create_local_dataframe(
            df.sparkSession, partition_ids, "_place int, block bigint"
        )
        with_partition_id = df.join(F.broadcast(partition_ids), "block")
        return with_partition_id.repartitionById(self.count or 1, "_place").select(
            df.columns
        )


def _write(
    folder: str, block_id: int, first_chunk: pa.RecordBatch, remaining_chunks: Batches
) -> None:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with (
        create_file(f"{folder}/{block_id}.arrows") as file,
        pa.ipc.new_stream(file, first_chunk.schema, options=options) as writer,
    ):
        for chunk in chain([first_chunk], remaining_chunks):
            writer.write_batch(chunk)


def _read(folder: str, block_id: int) -> Batches:
    with open_file(f"{folder}/{block_id}.arrows") as file:
        yield from pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
