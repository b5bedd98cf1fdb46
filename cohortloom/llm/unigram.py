"""Word unigram model with add-0.5 (Lidstone) smoothing, used as a baseline for other models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import find_positions, segment_sums
from cohortloom.llm.blocks import TextBlocks
from cohortloom.llm.texts import TextBatch
from cohortloom.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_SCORE_SCHEMA = "row bigint, doc_id bigint, training boolean, n_tokens bigint, n_known bigint, score double"


def unigram_scores(corpus: TextBlocks) -> DataFrame:
    """Score each row from ``context_tree.split_corpus`` using token counts from the training rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    With ``N`` training tokens and vocabulary size ``V``, a token with count ``c`` has probability
    ``(c + 0.5) / (N + 0.5 * (V + 1))``. Returns ``row``, ``doc_id``, ``training``, ``n_tokens``,
    ``n_known`` (in-vocabulary tokens), ``score`` (log10 likelihood) and ``train_tokens`` (``N``).
    """
    block_words = materialize(
        corpus.requests(_count_tokens, "word string, seen bigint"), "block-words"
    )
    word_counts = (
        block_words.filter("seen > 0").groupBy("word").agg(F.sum("seen").alias("seen"))
    )
    word_counts = materialize(word_counts, "word-counts")
    n_train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")
    ).first()

    def score_block(rows: pa.RecordBatch, lookup: pa.Table) -> dict:
        words = TextBatch.of(rows["text"]).lowered().words()
        tokens = pa.concat_arrays([words.spellings.to_arrow(), pa.array([_END_TOKEN])])
        encoded = tokens.dictionary_encode()
        counts = lookup["seen"].take(find_positions(lookup["word"], encoded.dictionary))
        counts = counts.fill_null(0).take(encoded.indices).to_numpy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(values[:-1], words.offsets) + values[-1]

        return {
            **{name: rows[name] for name in ("row", "doc_id", "training")},
            "n_tokens": words.counts + 1,
            "n_known": sum_per_text(np.minimum(counts, 1)),
            "score": sum_per_text(
                np.log10((counts + 0.5) / (n_train_tokens + 0.5 * (vocab_size + 1)))
            ),
        }

    lookup_df = block_words.drop("seen").join(word_counts, "word", "left")
    scores = corpus.resolve(lookup_df, score_block, _SCORE_SCHEMA)
    return scores.withColumn("train_tokens", F.lit(n_train_tokens).cast("bigint"))


def _count_tokens(rows: pa.RecordBatch) -> dict:
    words = TextBatch.of(rows["text"]).lowered().words()
    is_training = rows["training"].to_numpy(zero_copy_only=False)
    encoded = words.spellings.to_arrow().dictionary_encode()
    train_word_ids = encoded.indices.to_numpy()[np.repeat(is_training, words.counts)]
    return {
        "word": pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])]),
        "seen": np.append(
            np.bincount(train_word_ids, minlength=len(encoded.dictionary)),
            is_training.sum(),
        ),
    }
