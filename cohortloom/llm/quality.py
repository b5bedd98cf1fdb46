"""NBSVM text classifier (Wang and Manning, 2012): a linear SVM on naive Bayes features.

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by the n-gram's
log-count ratio between the two classes, computed in Spark over all labelled texts, and the vector
is L2-normalised. A hinge-loss model is then fitted on a bounded sample of those vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import (
    changes,
    from_list_array,
    mix64,
    parent_indices,
    segment_sums,
    to_list_array,
)
from cohortloom.llm.counters import count_cells
from cohortloom.llm.svm import SparseRows, fit_hinge, fit_sigmoid, sigmoid
from cohortloom.llm.tasks import (
    select_id_and_text,
    map_texts,
    chunk_batches,
    prepare_session,
    release_memory,
)
from cohortloom.llm.texts import TextBatch, WordBatch
from cohortloom.operators.frames import unique_column_name
from cohortloom.operators.joins import join_lookup

FEATURE_BITS = 20
_NUM_FEATURES = 1 << FEATURE_BITS
_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)
_SMOOTHING = 1.0

_LETTER, _CAPITAL, _DIGIT, _SYMBOL = 1, 2, 4, 8


def _byte_class(byte: bytes) -> int:
    if byte.isupper():
        return _CAPITAL
    if byte.isdigit():
        return _DIGIT
    return _LETTER if byte.islower() or not byte.isascii() else _SYMBOL


_BYTE_CLASSES = bytes(_byte_class(bytes([value])) for value in range(256))


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. ``cost`` (C) weights the hinge loss against the L2 penalty.

    The SVM is fitted on a random sample of whole texts, capped by ``max_rows`` and ``max_bytes``.
    """

    cost: float = 4.0
    max_rows: int = 20_000
    max_bytes: int = 16 << 20


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        vectors = _build_feature_vectors(*ngram_sets(texts), self.ratios)
        return sigmoid(vectors.times(self.weights) + self.bias)


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels and null ids are ignored, and labels are deduplicated. With no labelled text
    every score is 0.5; with only one class, every score is biased towards that class.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    examples = join_lookup(
        select_id_and_text(docs), valid_labels.distinct(), ["doc_id"]
    )
    ratios = _log_count_ratios(examples)
    sample = map_texts(
        _sample_examples(examples, config),
        _example_features,
        "lot bigint, label int, ngrams array<int>",
    )
    model = _fit(sample.toArrow().sort_by("lot"), ratios, config.cost)
    release_memory()
    return model


def _fit(sample: pa.Table, ratios: np.ndarray, cost: float) -> QualityModel:
    vectors = _build_feature_vectors(
        *from_list_array(sample["ngrams"].combine_chunks()), ratios
    )
    is_positive = sample["label"].to_numpy() == 1
    weights, bias = fit_hinge(vectors, is_positive, _NUM_FEATURES, cost)
    slope, intercept = fit_sigmoid(vectors.times(weights) + bias, is_positive)
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def with_scores(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a quality score from 0 to 1, computed on the full text.

    Identical texts get the same score. A text with no words is scored from the model's bias alone.
    """
    prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.scores(c["text"]) for c in chunks)]
            )
        )

    # Marked nondeterministic only so Spark does not run the UDF twice when filtering on the column.
    return docs.withColumn(
        output_col, score.asNondeterministic()(F.col("text").cast("string"))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        with_scores(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed word and word-shape n-grams, with per-text offsets."""
    words = TextBatch.of(texts).words()
    word_hashes = words.spellings.hashes()
    shape_hashes = _word_shapes(words, word_hashes)
    ngram_specs = [(word_hashes, n) for n in _WORD_ORDERS] + [
        (shape_hashes, n) for n in _SHAPE_ORDERS
    ]
    flat_indices = []
    for tokens, n in ngram_specs:
        hashes, offsets = words.ngrams(tokens, n)
        features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        flat_indices.append(parent_indices(np.diff(offsets)) * _NUM_FEATURES + features)
    flat_indices = np.sort(np.concatenate(flat_indices))
    flat_indices = flat_indices[changes(flat_indices)]
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * _NUM_FEATURES)
    return (flat_indices & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def _word_shapes(words: WordBatch, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its character classes, trailing symbol and whether it is a repeat.

    These features generalise to words not seen in training.
    """
    classes = words.spellings.translated(_BYTE_CLASSES)
    first_idx = words.spellings.offsets[:-1]
    last_idx = words.spellings.offsets[1:] - 1
    features = [
        classes[first_idx],
        np.bitwise_or.reduceat(classes, first_idx),
        np.where(classes[last_idx] == _SYMBOL, words.spellings.data[last_idx], 0),
        changes(word_hashes) | changes(parent_indices(words.counts)),
    ]
    return mix64(
        sum(feature.astype(np.uint64) << 8 * i for i, feature in enumerate(features))
    )


def _build_feature_vectors(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> SparseRows:
    values = ratios[features]
    norms = np.sqrt(segment_sums(values * values, offsets))
    values /= np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))
    return SparseRows(features, values, offsets)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each n-gram's log-count ratio of class 1 to class 0, or 0 if it never occurs."""

    def get_cell_indices(rows: pa.RecordBatch) -> np.ndarray:
        features, offsets = ngram_sets(rows["text"])
        return (
            np.repeat(rows["label"].to_numpy() * _NUM_FEATURES, np.diff(offsets))
            + features
        )

    counts = count_cells(
        examples.select("text", "label"), get_cell_indices, 2 * _NUM_FEATURES
    ).reshape(2, -1)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_NUM_FEATURES, np.float32)
    # Smooth relative frequencies, not counts, so rare n-grams do not favour the minority class.
    negative, positive = np.log(counts / totals + _SMOOTHING / totals.min())
    return (positive - negative).astype(np.float32)


def _sample_examples(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the examples with the lowest hashes (``lot``), within the row and byte limits.

    Only hashes and sizes are sorted, not the texts.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    candidates = examples.filter(size <= config.max_bytes).withColumn(
        "lot", F.xxhash64("doc_id", "text", "label")
    )
    bottom_k = (
        candidates.select("lot", size.alias("size"))
        .orderBy("lot")
        .limit(config.max_rows)
    )
    bottom_k = bottom_k.toArrow()
    hashes = bottom_k["lot"].to_numpy()[
        np.cumsum(bottom_k["size"].to_numpy()) <= config.max_bytes
    ]
    is_sampled = F.col("lot") <= int(hashes[-1]) if len(hashes) else F.lit(False)
    return candidates.filter(is_sampled).distinct()


def _example_features(rows: pa.RecordBatch) -> dict:
    ngrams = to_list_array(*ngram_sets(rows["text"]))
    return {"lot": rows["lot"], "label": rows["label"], "ngrams": ngrams}
