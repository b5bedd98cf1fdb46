"""Store a corpus as one token id sequence in ascending ``doc_id`` order, in Simple-8b shards.

The output directory contains the shards and a Parquet ``manifest``, written last, that lists each
shard and its start offset in the sequence. Readers treat the manifest as the source of truth.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.arrays import slices_by_weight, to_list_array
from cohortloom.llm.storage import create_file, open_file
from cohortloom.llm.tasks import Batches, map_tasks, chunk_batches, repartition_by_work
from cohortloom.llm.texts import TextBatch
from cohortloom.llm.token_shard import ShardReader, write_shard
from cohortloom.operators.ranks import exclusive_running_sum
from cohortloom.operators.sizing import get_shuffle_partitions
from cohortloom.sources.files import HadoopFileSystem

_SHARD_SCHEMA = "shard bigint, file string, n_docs bigint, n_tokens bigint"
_CHUNK_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenize: Callable[[pa.Array], pa.ListArray] | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Write token shards from the tokenized ``text``, or from ``ids`` if ``tokenize`` is omitted.

    ``directory`` must be new or empty. ``shards`` defaults to the number of shuffle partitions.
    All rows are written, including duplicates. Rows with a null ``doc_id`` sort first, ties on
    ``doc_id`` are broken by content, and a null token id list is treated as empty. Returns the
    manifest.
    """
    if HadoopFileSystem(docs.sparkSession).names(directory):
        raise FileExistsError(f"{directory} is not empty")
    content = F.col("text").cast("string") if tokenize else F.col("ids")
    content_df = docs.select(F.col("doc_id").cast("bigint"), content.alias("content"))
    sorted_df = content_df.repartitionByRange(
        shards or get_shuffle_partitions(docs), "doc_id"
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "content")

    def write_partition(batches: Batches) -> Batches:
        token_batches = (
            (
                chunk["doc_id"],
                tokenize(chunk["content"]) if tokenize else chunk["content"],
            )
            for chunk in chunk_batches(batches, "content", _CHUNK_BYTES)
        )
        if (first_batch := next(token_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}.s8b"
        with create_file(f"{directory}/{filename}") as file:
            write_shard(file, chain([first_batch], token_batches))
        with open_file(f"{directory}/{filename}") as file:
            offsets = ShardReader(file).offsets
        entry = {
            "shard": shard_id,
            "file": filename,
            "n_docs": len(offsets) - 1,
            "n_tokens": offsets[-1],
        }
        yield pa.RecordBatch.from_pylist([entry])

    shard_stats = map_tasks(sorted_df, write_partition, _SHARD_SCHEMA)
    manifest = shard_stats.withColumn(
        "start", exclusive_running_sum("n_tokens", [], "shard")
    )
    manifest.write.parquet(f"{directory}/manifest")
    return read_manifest(docs.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``file``, ``n_docs``, ``n_tokens`` and ``start`` offset of each ``shard``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{directory}/manifest"
    )


def read_token_files(
    spark: SparkSession, directory: str, packed: str | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array by default. If ``packed`` is a NumPy dtype such as ``<u4``, it is a binary
    column of ids packed in that dtype.
    """

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{directory}/{entry['file']}") as file:
                yield from _read_shard_documents(
                    ShardReader(file), entry["start"], packed
                )

    manifest = read_manifest(spark, directory).select("file", "start")
    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return map_tasks(
        repartition_by_work(manifest, manifest.count()), read_partition, schema
    )


def _read_shard_documents(
    shard: ShardReader, shard_start: int, packed: str | None
) -> Batches:
    for doc_slice in slices_by_weight(np.diff(shard.offsets) + 1, _IDS_PER_BATCH):
        offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
        ids = shard.ids(offsets[0], offsets[-1])
        batch_offsets = offsets - offsets[0]
        if packed:
            ids = ids.astype(packed)
            ids = TextBatch(ids.view(np.uint8), batch_offsets * ids.itemsize).to_arrow(
                pa.binary()
            )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[doc_slice],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids if packed else to_list_array(ids, batch_offsets),
            }
        )
