"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits
of the byte, has a context tree over the preceding bytes. Every node computes a Krichevsky-Trofimov
(KT) estimate from its counts and averages it with the product of its children's probabilities. The
result is a mixture of all prunings of the tree, weighted by how well they fit the training texts.

The model is fixed after training, so a byte's code length depends only on its n-gram: the byte and
its context. Spark shards the n-grams by their most recent context bytes, each shard computes the
weights of its own subtrees, the upper levels (the trunk) are aggregated one DataFrame per level,
and each distinct n-gram is scored once.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.llm.arrays import changes, segment_sums
from cohortloom.llm.blocks import TextBlocks
from cohortloom.llm.subtrees import (
    TRUNK_DEPTH,
    NgramCounts,
    sum_ngram_counts,
    compute_bit_decisions,
    low_bytes_mask,
    pack,
    unpack,
)
from cohortloom.llm.tasks import (
    Batches,
    batch_rows,
    select_id_and_text,
    map_groups,
    repartition_by_work,
)
from cohortloom.llm.texts import TextBatch
from cohortloom.scratch import materialize

MAX_DEPTH = 6

# A byte that never occurs in UTF-8. It terminates every text and pads the initial context.
_BOUNDARY_BYTE = 0xFF
_STIRLING_SHIFT = 8
_SHARDS_PER_BLOCK = 8

_PACKET_FIELDS = {"block": pa.int64(), "size": pa.int64(), "grams": pa.binary()}
_REQUEST_SCHEMA = pa.schema(
    {**_PACKET_FIELDS, "seen": pa.binary(), "shard": pa.int64()}
)
_RESPONSE_SCHEMA = pa.schema({**_PACKET_FIELDS, "bits": pa.binary()})
_ROOT_SCHEMA = "node bigint, zeros double, ones double, evidence double"


def split_corpus(docs: DataFrame, training: Column) -> TextBlocks:
    """Write texts to blocks for scoring, each with a unique ``row`` id and a ``training`` flag.

    Models are trained on the rows where the flag is true. Duplicate rows are counted separately.
    """
    flag = F.coalesce(training, F.lit(False)).alias("training")
    return TextBlocks.write(
        select_id_and_text(docs, flag, F.monotonically_increasing_id().alias("row"))
    )


def code_lengths(
    corpus: TextBlocks, depth: int = MAX_DEPTH, fold: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, code length in ``bits`` and ``bits_per_byte`` per ``row``.

    ``depth`` is the maximum context length in bytes. The end of a text is encoded as an extra
    byte, so an empty text has a nonzero length. ``fold`` lowercases ASCII letters and separates
    words with single spaces. Without training rows, every byte costs 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 0 and {MAX_DEPTH}")
    num_shards = _SHARDS_PER_BLOCK * max(corpus.count, 1)

    def extract_batch_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBatch.of(batch["text"])
        return _extract_ngrams(
            texts.lowered().words().spaced() if fold else texts, depth
        )

    def count_ngrams(batch: pa.RecordBatch) -> NgramCounts:
        ngrams, offsets = extract_batch_ngrams(batch)
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        flagged = np.sort(ngrams << 1 | is_training)
        starts = np.flatnonzero(changes(flagged >> 1))
        return flagged[starts] >> 1, np.add.reduceat(flagged & 1, starts)

    def build_requests(block_id: int, batches: Batches) -> Batches:
        return _build_shard_packets(
            block_id, *sum_ngram_counts(map(count_ngrams, batches)), num_shards
        )

    def score_batch(batch: pa.RecordBatch, answers: pa.Table) -> dict:
        ngrams, offsets = extract_batch_ngrams(batch)
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        bits = answers["bits"].to_numpy()[
            np.searchsorted(answers["gram"].to_numpy(), distinct)
        ][inverse]
        return {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "bits": segment_sums(bits, offsets),
        }

    requests = materialize(
        corpus.map(build_requests, from_arrow_schema(_REQUEST_SCHEMA).toDDL()),
        "block-grams",
    )
    schema = "row bigint, doc_id bigint, n_bytes bigint, bits double"
    lengths = corpus.resolve(
        _ngram_code_lengths(requests, depth, num_shards),
        score_batch,
        schema,
        _build_code_length_table,
    )
    return lengths.withColumn("bits_per_byte", F.col("bits") / F.col("n_bytes"))


def _extract_ngrams(texts: TextBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte into the low byte of an integer, with its context in the higher bytes."""
    symbols = np.insert(texts.data, texts.offsets[1:], _BOUNDARY_BYTE)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    padded = np.append(np.full(7, _BOUNDARY_BYTE, np.uint8), symbols)
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)).astype(np.int64)
    for prefix_len in range(1, depth + 1):
        positions = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[positions] |= -1 << 8 * prefix_len
    ngrams &= low_bytes_mask(depth + 1)
    return ngrams, offsets


def _shard_id(context: np.ndarray | Column, num_shards: int) -> np.ndarray | Column:
    """Hash the trunk bytes of a context to a shard id, identically for arrays and columns."""
    return context % (1 << 8 * TRUNK_DEPTH) * 2654435761 % 4294967291 % num_shards


def _build_shard_packets(
    block_id: int, ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> Batches:
    """Pack a block's n-grams into one row per shard, sorted in tree order for best compression."""
    shard_ids = _shard_id(ngrams >> 8, num_shards)
    order = np.lexsort(((ngrams >> 8).byteswap(), shard_ids))
    boundaries = [*np.flatnonzero(changes(shard_ids[order])), len(order)]
    packets = (
        (
            (
                block_id,
                len(idx),
                pack(ngrams[idx]),
                pack(counts[idx]),
                int(shard_ids[idx[0]]),
            ),
            idx.nbytes,
        )
        for idx in (order[start:end] for start, end in pairwise(boundaries))
    )
    return batch_rows(packets, _REQUEST_SCHEMA)


def _ngram_code_lengths(requests: DataFrame, depth: int, num_shards: int) -> DataFrame:
    """Compute the code length of every requested n-gram from the training counts in ``seen``.

    A ``node`` is an n-gram whose low byte is replaced by a 1 followed by the bits decided so far.
    Dropping its highest byte gives its parent.
    """
    roots = map_groups(
        repartition_by_work(requests, num_shards, "shard"),
        "shard",
        partial(_compute_subtree_roots, depth),
        _ROOT_SCHEMA,
    )
    # A subtree's mixture already includes its root's estimate, so the root has zero trunk weight.
    levels = [materialize(roots.withColumn("weight", F.lit(0.0)), "context-nodes")]
    for context_len in reversed(range(min(depth, TRUNK_DEPTH))):
        levels.insert(
            0,
            materialize(
                _aggregate_parent_level(levels[0], context_len), "context-nodes"
            ),
        )
    trunk = _predict_leaves(levels).withColumn(
        "shard", _shard_id(F.shiftright("node", 8), num_shards)
    )
    combined = repartition_by_work(
        requests.unionByName(trunk, allowMissingColumns=True), num_shards, "shard"
    )
    return map_groups(
        combined,
        "shard",
        partial(_score_shard, depth),
        from_arrow_schema(_RESPONSE_SCHEMA).toDDL(),
    )


def _sum_packet_counts(parcels: pa.Table) -> NgramCounts:
    return sum_ngram_counts(zip(unpack(parcels, "grams"), unpack(parcels, "seen")))


def _compute_subtree_roots(depth: int, parcels: pa.Table) -> Batches:
    return (
        pa.record_batch(decision.roots)
        for decision in compute_bit_decisions(*_sum_packet_counts(parcels), depth)
    )


def _score_shard(depth: int, shard: pa.Table) -> Batches:
    """Score a shard's request packets. Rows with a ``node`` hold trunk predictions for its roots."""
    packets = shard.filter(shard["node"].is_null())
    trunk = shard.filter(shard["node"].is_valid()).sort_by("node")
    nodes, p_zero, p_one, remaining_weight = (
        trunk[name].to_numpy() for name in ("node", "zero", "one", "rest")
    )
    ngrams, counts = _sum_packet_counts(packets)
    bits = np.zeros(len(ngrams))
    for roots, is_one, root_idx, p_subtree in compute_bit_decisions(
        ngrams, counts, depth
    ):
        idx = np.searchsorted(nodes, roots["node"])[root_idx]
        bits -= np.log2(
            np.where(is_one, p_one[idx], p_zero[idx])
            + remaining_weight[idx] * p_subtree
        )
    requests = zip(
        packets["block"].to_pylist(), packets["grams"], unpack(packets, "grams")
    )
    responses = (
        (
            (
                block_id,
                len(requested),
                packed.as_py(),
                pack(bits[np.searchsorted(ngrams, requested)]),
            ),
            requested.nbytes,
        )
        for block_id, packed, requested in requests
    )
    return batch_rows(responses, _RESPONSE_SCHEMA)


def _build_code_length_table(answers: pa.Table) -> pa.Table:
    """Unpack a block's response packets into one row per n-gram, in ascending order."""
    ngrams = np.concatenate(list(unpack(answers, "grams")))
    bits = np.concatenate(list(unpack(answers, "bits", np.float64)))
    order = np.argsort(ngrams)
    block_ids = pa.repeat(answers["block"][0], len(ngrams))
    return pa.table({"block": block_ids, "gram": ngrams[order], "bits": bits[order]})


def _aggregate_parent_level(nodes: DataFrame, context_len: int) -> DataFrame:
    """Aggregate nodes into their parents, which have ``context_len`` bytes of context.

    ``evidence`` is the log of the weighted probability of a node's training bits. ``weight`` is
    the fraction of that probability due to the node's own estimate rather than its children.
    """
    parent = F.col("node").bitwiseAND(low_bytes_mask(context_len + 1)).alias("node")
    totals = nodes.groupBy(parent).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("evidence").alias("deeper"),
    )
    log_kt = F.col("own")
    log_children = F.col("deeper")
    log_sum = F.greatest(log_kt, log_children) + F.log1p(
        F.exp(-F.abs(log_kt - log_children))
    )
    return totals.withColumn("own", _log_kt_estimate()).select(
        "node",
        "zeros",
        "ones",
        (log_sum - math.log(2)).alias("evidence"),
        (1 / (1 + F.exp(log_children - log_kt))).alias("weight"),
    )


def _predict_leaves(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities by mixing estimates top-down."""
    mixture = levels[0].withColumns(
        {"zero": F.lit(0.0), "one": F.lit(0.0), "rest": F.lit(1.0)}
    )
    mixture = _add_estimate(mixture)
    for context_len, level in enumerate(levels[1:], 1):
        children = level.withColumn(
            "parent", F.col("node").bitwiseAND(low_bytes_mask(context_len))
        )
        mixture = _add_estimate(
            children.join(mixture.withColumnRenamed("node", "parent"), "parent")
        )
    return mixture


def _add_estimate(nodes: DataFrame) -> DataFrame:
    """Add each node's weighted estimate, scaled by ``rest``, the weight unused by its ancestors."""
    return nodes.selectExpr(
        "node",
        "zero + rest * weight * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
        "one + rest * weight * (ones + 0.5D) / (zeros + ones + 1) AS one",
        "rest * (1 - weight) AS rest",
    )


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log probability of any sequence with a node's counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting ``x`` up for 11-digit accuracy."""
    y = x + _STIRLING_SHIFT
    y_squared = y * y
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y_squared)) / y_squared) / y_squared
    ) / y
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    return (
        (y - 0.5) * F.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
