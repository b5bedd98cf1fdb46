"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.scratch import expiring
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.sources.schemas import SCHEMAS
from cohortloom.sources.store import TableStore, Transaction

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class Feed:
    """Location and trigger settings for a streaming file source.

    Attributes:
        inbox: landing folder with one subfolder of Parquet files per table. Files must appear
            atomically, for example by being renamed into place.
        files_per_batch: maximum number of files per table in a micro-batch.
        interval: trigger interval, such as ``"5 minutes"``. If unset, the stream processes all
            available files and then stops, which suits a scheduled job.
    """

    inbox: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a table's files as a stream with its declared schema, regardless of file age."""
        # Use a glob pattern so the folder need not exist until the table's first file arrives.
        path_glob = f"{self.inbox}/{{{table_name}}}"
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True)
            .option("maxFileAge", "36500d")
            .parquet(path_glob)
        )


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch to executor disk for the duration of the block.

    Otherwise every action rescans all of its source files, even for a few rows or one column.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly so concurrent actions do not each read the files.
        batch.count()
        yield
    finally:
        batch.unpersist()


def start_merge_stream(
    store: TableStore,
    table_name: str,
    feed: Feed,
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, Transaction], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that updates ``table_name`` by calling ``merge_batch`` on each micro-batch.

    Spark replays an interrupted batch on restart. To keep writes idempotent, the batch ID is
    committed atomically with its rows, and batches that are already committed are skipped. No
    watermark is set because late data must never be dropped.
    """
    checkpoint = f"{store.root}/_streams/{table_name}"
    if _LAST_BATCH in store.snapshot().notes(table_name) and not HadoopFileSystem(
        store.spark
    ).exists(checkpoint):
        raise RuntimeError(
            f"{table_name} was fed by a stream whose checkpoint {checkpoint} is gone"
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with expiring(store.spark), store.update() as txn:
            if txn.notes(table_name).get(_LAST_BATCH, -1) >= batch_id:
                # A replayed batch must still be computed for Spark's state store to advance.
                batch.write.format("noop").mode("append").save()
                return
            merge_batch(batch, txn)
            txn.note(table_name, **{_LAST_BATCH: batch_id})

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(apply_batch)
        .start()
    )
