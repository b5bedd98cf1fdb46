"""Phrase search over a positional inverted index of a corpus, stored as Parquet.

The index is partitioned by document: each segment covers a bounded part of the corpus and has its
own posting lists. This keeps the lists short even for the most frequent word, lets the index be
built without a shuffle, and means a search shuffles only the posting lists of its query terms.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.arrays import changes, lengths_to_offsets, concat_ranges
from cohortloom.llm.postings import Postings, build_posting_lists
from cohortloom.llm.tasks import (
    Batches,
    select_id_and_text,
    map_groups,
    map_tasks,
    chunk_batches,
)
from cohortloom.llm.texts import ALPHANUMERIC, TextBatch, WordBatch
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.scratch import new_intermediate_folder

# Each row holds either a term and its positions in the segment or, if the term is null, a document
# and the position of its first word.
_INDEX_SCHEMA = "segment bigint, term string, positions binary, doc_id bigint, start bigint, n_words bigint"
_MATCH_SCHEMA = "segment bigint, start bigint, item bigint, first_word bigint, end_word bigint, gaps int"
_CHUNKS_PER_SEGMENT = 16
_SEGMENT_NUMBER_BITS = 20


@dataclass(frozen=True)
class SearchConfig:
    """Phrase search settings.

    Each run of ``window`` consecutive words in an item is a phrase; a shorter item is one phrase.
    A match may contain up to ``slop`` intervening words. Items are searched in blocks of about
    ``block_bytes`` of distinct text, which bounds the broadcast size.
    """

    window: int = 13
    slop: int = 0
    block_bytes: int = 4 << 20


@dataclass(frozen=True)
class PhraseIndex:
    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> PhraseIndex:
        """Index every word of every row, including duplicate rows, and write to a new folder."""
        folder = folder or new_intermediate_folder(docs.sparkSession, "phrase-index")
        index_rows = map_tasks(select_id_and_text(docs), _index_segments, _INDEX_SCHEMA)
        index_rows.write.option("parquet.enable.dictionary#positions", "false").parquet(
            folder, compression="zstd"
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return each indexed row's key (``segment``, ``start``), ``doc_id`` and ``n_words``."""
        return self.rows.filter(F.col("term").isNull()).drop("term", "positions")

    def search(
        self, items: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return the document passages that match phrases from ``items`` (``item_id``, ``text``).

        Overlapping matches of an item are merged if they have the same number of ``gaps`` (0 for
        exact matches). Each passage spans the zero-based range [``first_word``, ``end_word``) and
        includes the columns of ``documents``. An item with no words matches nothing.
        """
        text = F.col("text").cast("string")
        items = items.select("item_id", text, F.xxhash64(text).alias("item"))
        texts = items.select("item", "text").distinct()
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_blocks = 1 + total_bytes // config.block_bytes
        passages = union_all(
            self._search_block(
                texts.filter(F.pmod("item", n_blocks) == block).toArrow(), config
            )
            for block in range(n_blocks)
        )
        matches = join_lookup(
            passages, items.select("item", "item_id").distinct(), ["item"]
        )
        return self.documents().join(matches.drop("item"), ["segment", "start"])

    def _search_block(self, items: pa.Table, config: SearchConfig) -> DataFrame:
        spark = self.rows.sparkSession
        phrases = _Phrases.of(items, config.window)
        broadcast_phrases = spark.sparkContext.broadcast(phrases)

        def search_segment(segment: pa.Table) -> Batches:
            return _search_segment(segment, broadcast_phrases.value, config.slop)

        query_terms = spark.createDataFrame(pa.table({"term": phrases.terms}))
        postings = self.rows.join(F.broadcast(query_terms), "term", "left_semi")
        index_rows = postings.unionByName(
            self.rows.filter(F.col("term").isNull())
        ).drop("doc_id")
        return map_groups(index_rows, "segment", search_segment, _MATCH_SCHEMA)


def _words(texts: pa.Array) -> WordBatch:
    return TextBatch.of(texts).lowered().words(ALPHANUMERIC)


def _index_segments(batches: Batches) -> Batches:
    chunks = chunk_batches(batches)
    first_segment_id = TaskContext.get().partitionId() << _SEGMENT_NUMBER_BITS
    for segment_id, first_chunk in enumerate(chunks, first_segment_id):
        rows = _index_segment(
            chain([first_chunk], islice(chunks, _CHUNKS_PER_SEGMENT - 1))
        )
        yield from rows.add_column(
            0, "segment", pa.repeat(segment_id, len(rows))
        ).to_batches()


def _index_segment(chunks: Batches) -> pa.Table:
    doc_ids, word_arrays, word_counts = [], [], []
    for chunk in chunks:
        words = _words(chunk["text"])
        doc_ids.append(chunk["doc_id"])
        word_arrays.append(words.spellings.to_arrow())
        word_counts.append(words.counts)
    encoded = pa.concat_arrays(word_arrays).dictionary_encode()
    word_counts = np.concatenate(word_counts)
    n_terms = len(encoded.dictionary)
    # Insert a sentinel after each document so that even empty documents get a unique start.
    term_ids = np.insert(
        encoded.indices.to_numpy(), lengths_to_offsets(word_counts)[1:], n_terms
    )
    postings = {
        "term": encoded.dictionary,
        "positions": build_posting_lists(term_ids, n_terms + 1)[:n_terms],
    }
    documents = {
        "doc_id": pa.concat_arrays(doc_ids),
        "start": lengths_to_offsets(word_counts + 1)[:-1],
        "n_words": word_counts,
    }
    return pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )


@dataclass(frozen=True)
class _Phrases:
    """Query phrases, stored as slices of ``words``, an array of indices into ``terms``."""

    terms: pa.Array
    words: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        words = _words(items["text"])
        encoded = words.spellings.to_arrow().dictionary_encode()
        lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        return cls(
            terms=encoded.dictionary,
            words=encoded.indices.to_numpy(),
            items=np.repeat(items["item"].to_numpy(), phrase_counts),
            starts=concat_ranges(words.offsets[:-1], phrase_counts),
            lengths=np.repeat(lengths, phrase_counts),
        )

    def by_length(
        self, is_present: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the items and term ids of distinct phrases with all terms present."""
        cum_missing = lengths_to_offsets(~is_present[self.words])
        has_all_terms = (
            cum_missing[self.starts + self.lengths] == cum_missing[self.starts]
        )
        for length in np.unique(self.lengths[has_all_terms]):
            mask = has_all_terms & (self.lengths == length)
            term_ids = self.words[self.starts[mask, None] + np.arange(length)]
            distinct = np.unique(np.column_stack([self.items[mask], term_ids]), axis=0)
            yield distinct[:, 0], distinct[:, 1:]


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> Batches:
    term_rows = segment.filter(segment["term"].is_valid())
    doc_rows = segment.filter(segment["term"].is_null()).sort_by("start")
    starts = doc_rows["start"].to_numpy()
    lengths = doc_rows["n_words"].to_numpy()
    term_ids = pc.index_in(term_rows["term"], phrases.terms).to_numpy()
    postings = Postings.of(term_ids, term_rows["positions"], len(phrases.terms))
    matches = []
    for items, phrase_terms in phrases.by_length(postings.counts > 0):
        for phrase_idx, first, last in postings.find(phrase_terms, slop):
            doc_idx = np.searchsorted(starts, first, "right") - 1
            gaps = last + 1 - first - phrase_terms.shape[1]
            spans = np.column_stack([items[phrase_idx], gaps, first, last + 1])
            matches.append(
                _merge_overlapping_spans(
                    spans[last < starts[doc_idx] + lengths[doc_idx]]
                )
            )
    if matches:
        item, gaps, first, end = _merge_overlapping_spans(np.concatenate(matches)).T
        doc_start = starts[np.searchsorted(starts, first, "right") - 1]
        yield pa.record_batch(
            {
                "segment": pa.repeat(segment["segment"][0], len(item)),
                "start": doc_start,
                "item": item,
                "first_word": first - doc_start,
                "end_word": end - doc_start,
                "gaps": gaps.astype(np.int32),
            }
        )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping (item, gaps, first, end) spans that have the same item and gaps."""
    item, gaps, first, end = spans[np.lexsort(spans.T[::-1])].T
    # Offset each group past the previous one so a single running maximum works for all groups.
    offset = np.cumsum(changes(item) | changes(gaps)) << 32
    is_run_start = (
        first + offset >= np.append(0, np.maximum.accumulate(end + offset))[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return np.column_stack(
        [
            item[run_starts],
            gaps[run_starts],
            first[run_starts],
            np.maximum.reduceat(end, run_starts),
        ]
    )
