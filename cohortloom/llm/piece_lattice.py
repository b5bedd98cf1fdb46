"""SentencePiece encoding as DataFrame operations on the distinct words of a corpus.

Joining a word's substrings to the piece table gives the edges of its lattice, and a higher-order
``aggregate`` reduces them to the Viterbi path.

For a unigram model this is the minimum-cost path. A BPE model has no costs, but its encoding is the
only path on which no two adjacent pieces would have been broken up by an earlier merge across their
boundary (Berglund and van der Merwe, 2023). The aggregation rejects such transitions, so for both
model types it produces the same ids as the SentencePiece library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import concat_lists, find_positions
from cohortloom.llm.blocks import TextBlocks
from cohortloom.llm.expressions import let
from cohortloom.llm.piece_model import MAX_WORD_CHARS, PieceModel
from cohortloom.llm.tasks import select_id_and_text, chunk_batches, prepare_session
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.operators.sizing import fits_broadcast, get_shuffle_partitions

_PIECE_SCHEMA = (
    "piece string, id int, cost double, rank int, seams array<int>, joint int"
)
_TASKS_PER_BLOCK, _TASKS_PER_PARTITION = 8, 3
_EDGE_FIELDS = ("end", "start", "id", "cost", "rank", "seams", "joint")
_EMPTY_PATH = (
    "array(named_struct('cost', 0D, 'at', -1, 'ids', CAST(array() AS array<int>)))"
)


def encode(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text.

    If ``verify`` is set, the ids are decoded and ``round_trip`` reports whether the result equals
    the normalised text. Null or empty text produces no ids. Duplicate rows and rows with a null id
    are encoded like any other.
    """
    blocks = TextBlocks.write(select_id_and_text(docs), model.normalize)
    # Every block also requests this word, so even a block of empty texts receives a response.
    sentinel_word = min((piece.piece for piece in model.pieces), key=len)

    def extract_words(batch: pa.RecordBatch) -> dict:
        words = pc.unique(model.words(batch["text"]).spellings.to_arrow())
        # Only runs of unknown characters exceed the limit, and no piece can match those.
        words = words.filter(pc.less_equal(pc.utf8_length(words), MAX_WORD_CHARS))
        return {"word": pa.concat_arrays([words, pa.array([sentinel_word])])}

    def add_word_column(responses: pa.Table) -> pa.Table:
        return responses.append_column(
            "word", model.spell(responses["ids"].chunk(0)).to_arrow()
        )

    def encode_batch(batch: pa.RecordBatch, responses: pa.Table) -> dict:
        words = model.words(batch["text"])
        ids = concat_lists(
            _lookup_word_ids(words.spellings.to_arrow(), responses, model),
            words.offsets,
        )
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        if verify:
            expected_texts = pc.utf8_slice_codeunits(batch["text"], len(model.prefix))
            columns["round_trip"] = pc.equal(model.decode(ids), expected_texts)
        return columns

    # Words are tiny compared with their lattices, so set the partition count explicitly rather than
    # by data size. Both join sides read the same rows and columns, so the shuffle runs only once.
    requests = blocks.requests(extract_words, "word string")
    requests = requests.filter("word IS NOT NULL AND block IS NOT NULL")
    n_tasks = min(
        _TASKS_PER_BLOCK * blocks.count,
        _TASKS_PER_PARTITION * get_shuffle_partitions(docs),
    )
    requests = requests.repartition(n_tasks or 1, "word")
    encoded_words = segment_words(requests.dropDuplicates(["word"]), model).drop(
        "block"
    )
    # The word can be reconstructed from its ids, so drop it rather than shuffle it back.
    responses = requests.join(encoded_words, "word").drop("word")
    schema = "doc_id bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return blocks.resolve(responses, encode_batch, schema, add_word_column)


def _lookup_word_ids(
    words: pa.Array, responses: pa.Table, model: PieceModel
) -> pa.ListArray:
    """Look up each word's ids. Unmatched words are out-of-vocabulary runs and get fallback ids."""
    encoded = words.dictionary_encode()
    positions = find_positions(responses["word"], encoded.dictionary)
    is_known = positions >= 0
    known_ids = responses["ids"].chunk(0).take(positions[is_known])
    order = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )
    fallback_ids = map(model.fallback, encoded.dictionary.filter(~is_known).to_pylist())
    ids = pa.concat_arrays([known_ids, pa.array(fallback_ids, known_ids.type)])
    return ids.take(order).take(encoded.indices)


def with_decoded(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from ``ids_col``, preserving nulls.

    Control ids decode to nothing; the unknown id and any out-of-range id decode to U+2047. The
    result is the text as normalised by the model, with U+2581 decoded as a space.
    """
    prepare_session(df.sparkSession)

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"ids": id_lists})], "ids")
        return pa.chunked_array(
            [model.decode(c["ids"]) for c in chunks], "string"
        ).combine_chunks()

    return df.withColumn(output_col, decode_udf(F.col(ids_col).cast("array<int>")))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` to distinct rows with a pre-tokenised ``word``; drop those no piece matches."""
    pieces = create_local_dataframe(words.sparkSession, model.pieces, _PIECE_SCHEMA)
    if fits_broadcast(pieces):
        pieces = F.broadcast(pieces)
    max_length = max(len(piece.piece) for piece in model.pieces)
    word = F.col("word")
    size = F.col("size")
    start = F.col("start")
    end = F.col("end")
    substrings = (
        words.sortWithinPartitions(word)
        .withColumn("size", F.length(word))
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.greatest(size, F.lit(1)))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(end - max_length, F.lit(0)), end - 1)),
        )
        .withColumn("piece", word.substr(start + 1, end - start))
    )
    lattices = (
        substrings.join(pieces, "piece")
        .withColumn("joint", start + F.coalesce("joint", F.lit(0)))
        .groupBy(words.columns)
        .agg(F.sort_array(F.collect_list(F.struct(*_EDGE_FIELDS))).alias("edges"))
    )

    def add_index(edge: Column, index: Column) -> Column:
        return F.struct(
            *[edge[name].alias(name) for name in _EDGE_FIELDS], index.alias("at")
        )

    ids = let(F.transform("edges", add_index), _viterbi)
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi(edges: Column) -> Column:
    """Return the ids on the best path through ``edges``, which are sorted by end, then start."""

    def relax(best: Column, edge: Column) -> Column:
        prefix_path = best[edge["start"]]
        cost = prefix_path["cost"] + edge["cost"]
        path = F.struct(
            cost.alias("cost"),
            edge["at"].alias("at"),
            F.array_append(prefix_path["ids"], edge["id"]).alias("ids"),
        )
        # A single-character edge sorts last and is accepted without a merge check if no longer
        # piece could end at that position.
        needs_merge_check = edge["seams"].isNotNull() & (edge["start"] > 0)
        return (
            F.when(F.get(best, edge["end"])["cost"] <= cost, best)
            .when(
                needs_merge_check & _merges_across(edges, prefix_path["at"], edge), best
            )
            .when(F.size(best) == edge["end"], F.array_append(best, path))
            .otherwise(F.array_append(F.slice(best, 1, edge["end"]), path))
        )

    return F.aggregate(
        edges, F.expr(_EMPTY_PATH), relax, lambda best: F.element_at(best, -1).ids
    )


def _merges_across(edges: Column, left_idx: Column, right: Column) -> Column:
    """Return whether BPE would merge across the boundary between two adjacent edges.

    This happens if a piece's final merge is at that boundary and applies before its own start or
    end is merged away. Rank ties go to the leftmost merge. All such pieces lie between the two
    edges in the array.
    """
    left = edges[left_idx]

    def merges_first(candidate: Column) -> Column:
        start_merge_rank = F.get(left["seams"], candidate["start"] - left["start"] - 1)
        end_merge_rank = F.get(right["seams"], candidate["end"] - right["start"] - 1)
        return (
            (candidate["joint"] == right["start"])
            & (candidate["start"] < right["start"])
            & F.coalesce(end_merge_rank >= candidate["rank"], F.lit(True))
            & (candidate["start"] >= left["start"])
            & F.coalesce(start_merge_rank > candidate["rank"], F.lit(True))
        )

    return F.exists(
        F.slice(edges, left_idx + 2, right["at"] - left_idx - 1), merges_first
    )
