"""Detect personal data (PII) by bootstrapping from easily recognised identifiers.

The seeds are e-mail and IP addresses, card and phone numbers, random-looking secrets and any values
supplied by the caller. The words around them are context patterns. Patterns and values form a
bipartite graph, on which Spark alternates two steps: score each pattern by how many of its values
are known to be of one kind, then label new values from the trusted patterns they occur in. A phone
number in an unknown format is thus detected because it appears in the same contexts as known ones.

Patterns can only detect a token containing a digit or an at sign, or a run of such tokens. Purely
alphabetic values, such as names, are detected only if the caller supplies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.llm.identifiers import lexical_patterns, find_mentions, find_occurrences
from cohortloom.llm.tasks import Batches, batch_rows, map_tasks, chunk_batches
from cohortloom.operators.frames import unique_column_name
from cohortloom.operators.joins import join_lookup
from cohortloom.scratch import materialize

_MENTION_SCHEMA = pa.schema(
    {
        "row": pa.struct({"doc_id": pa.int64(), "digest": pa.int64()}),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "is_short": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTION_BYTES = 1000
_INFERRED_SUFFIX = "_like"
_WORD = r"[A-Za-z0-9]+|\S"

# Shorter values are ambiguous out of context, so each occurrence is classified separately.
_MIN_DISTINCTIVE_CHARS = 6


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping thresholds and iteration limit.

    A pattern is trusted if it has at least ``min_support`` labelled values and a score of at least
    ``min_confidence``. Its score is the summed confidence of its values of one kind, divided by its
    total number of values plus one. Each of the ``steps`` iterations can reach values one pattern
    further from the seeds; using few iterations limits semantic drift.
    """

    steps: int = 3
    min_support: int = 5
    min_confidence: float = 0.7


@dataclass(frozen=True)
class Findings:
    """Detected ``spans`` per row key, and trusted ``patterns`` with their kind and confidence."""

    spans: DataFrame
    patterns: DataFrame

    def attach(self, docs: DataFrame, output_col: str = "spans") -> DataFrame:
        """Add or replace a column with each row's sorted spans (``start``, ``end``, ``kind``).

        Offsets are zero-based code point positions, and ``end`` is exclusive. Kinds inferred from
        patterns have the suffix ``_like``. Spans may overlap.
        """
        key_col = unique_column_name(docs, "row")
        keyed_docs = docs.withColumn(key_col, _row_key()).drop(output_col)
        joined = join_lookup(
            keyed_docs, self.spans.toDF(key_col, output_col), [key_col], "left"
        )
        return joined.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
            key_col
        )


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> Findings:
    """Detect personal data in the full text of every document.

    ``known`` optionally provides extra seeds: a ``value`` in any format and its ``kind``.
    Pattern-value edges are deduplicated, so duplicate texts carry no extra weight. A labelled value
    is reported wherever it occurs, but an unknown value of under six characters is reported only
    where it matches a trusted pattern. Rows with a null id are processed like any other.
    """
    rows = docs.select(_row_key().alias("row"), F.col("text").cast("string"))
    if known is not None:
        known = known.select(F.col("value").cast("string"), "kind").dropna()
        rows = join_lookup(
            rows, _candidate_values_per_row(rows, known), ["row"], "left"
        )
    mentions = map_tasks(
        rows, _find_mentions, from_arrow_schema(_MENTION_SCHEMA).toDDL()
    )
    mentions = materialize(
        mentions.withColumn("value", F.xxhash64("value")), "mentions"
    )
    seeds = mentions.select("value", "kind")
    if known is not None:
        seeds = seeds.union(known.select(F.xxhash64("value"), "kind"))
    seeds = seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    edges = _build_pattern_value_edges(mentions.where(~F.col("is_short")))
    values, patterns = _propagate_labels(
        seeds, materialize(edges, "pattern-graph"), bootstrap
    )

    label = F.concat("kind", F.when(F.col("step") > 0, _INFERRED_SUFFIX).otherwise(""))
    labelled = join_lookup(
        mentions.drop("patterns"),
        values.select("value", label.alias("name")),
        ["value"],
    )
    labelled_short = _classify_short_mentions(
        mentions.where("is_short"), patterns, bootstrap
    )
    labelled = labelled.unionByName(labelled_short, allowMissingColumns=True)
    span = F.struct("start", "end", F.coalesce("kind", "name").alias("kind"))
    spans = labelled.groupBy("row").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return Findings(materialize(spans, "spans"), patterns.drop("mass", "size"))


def redact(docs: DataFrame, findings: Findings, length: str | None = None) -> DataFrame:
    """Replace each span in ``text`` with its kind in brackets, merging overlapping spans.

    Rows without spans are unchanged. For redacted rows, the column named by ``length``, if present,
    is updated to the new character count.
    """
    spans_col = unique_column_name(docs, "spans")

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    has_spans = F.size(spans_col) > 0
    redacted_text = F.coalesce(
        mask_udf(F.when(has_spans, F.col("text")), spans_col), "text"
    )
    redacted = findings.attach(docs, spans_col).withColumn("text", redacted_text)
    if length in docs.columns:
        new_length = F.length("text").cast(docs.schema[length].dataType)
        redacted = redacted.withColumn(
            length, F.when(has_spans, new_length).otherwise(F.col(length))
        )
    return redacted.drop(spans_col)


def _row_key() -> Column:
    """Build a null-safe join key that distinguishes rows with the same id but different text."""
    digest = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    )


def _candidate_values_per_row(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return each row's candidate known values: those whose longest word occurs in its text."""

    def explode_words(column: str) -> Column:
        return F.explode(
            F.array_distinct(F.regexp_extract_all(column, F.lit(_WORD), 0))
        )

    longest_word = F.max_by("word", F.struct(F.length("word"), "word")).alias("word")
    lookup = (
        known.withColumn("word", explode_words("value"))
        .groupBy("value")
        .agg(longest_word)
    )
    matches = join_lookup(
        rows.select("row", explode_words("text").alias("word")), lookup, ["word"]
    )
    return materialize(
        matches.groupBy("row").agg(F.collect_set("value").alias("sought")), "sought"
    )


def _find_mentions(batches: Batches) -> Batches:
    mention_rows = (
        (row["row"], *mention)
        for chunk in chunk_batches(batches)
        for row in chunk.to_pylist()
        if row["text"]
        for mention in _extract_mention_rows(row["text"], row.get("sought") or [])
    )
    return batch_rows(zip(mention_rows, repeat(_MENTION_BYTES)), _MENTION_SCHEMA)


def _extract_mention_rows(text: str, candidate_values: list[str]) -> Iterator[tuple]:
    mentions, known = find_mentions(text), set(find_occurrences(text, candidate_values))
    mentions += known - {(None, start, end) for _, start, end in mentions}
    max_end = 0
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        kind, start, end = mention
        is_short = (
            kind is None
            and end - start < _MIN_DISTINCTIVE_CHARS
            and mention not in known
        )
        # Skip a short mention nested in a longer run; it is classified as part of that run.
        if not is_short or end > max_end:
            yield *mention, text[start:end], is_short, lexical_patterns(
                text, start, end
            )
        max_end = max(max_end, end)


def _build_pattern_value_edges(mentions: DataFrame) -> DataFrame:
    return mentions.select("value", F.explode("patterns").alias("pattern")).distinct()


def _classify_short_mentions(
    mentions: DataFrame, patterns: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Label short mentions using patterns that remain trusted once short values are counted."""
    slots = mentions.select(
        "row", "start", "end", "value", F.explode("patterns").alias("pattern")
    )
    slots = materialize(join_lookup(slots, patterns, ["pattern"]), "slots")
    n_values = F.col("size") + F.count_distinct("value")
    scores = slots.groupBy("pattern", "kind", "mass", "size").agg(
        (F.col("mass") / (n_values + 1)).alias("score")
    )
    trusted = scores.where(F.col("score") >= bootstrap.min_confidence).drop(
        "mass", "size"
    )
    label = F.concat(F.max(F.struct("score", "kind"))["kind"], F.lit(_INFERRED_SUFFIX))
    matches = join_lookup(slots, trusted, ["pattern", "kind"])
    return matches.groupBy("row", "start", "end").agg(label.alias("name"))


def _propagate_labels(
    seeds: DataFrame, edges: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled values, each with the ``step`` that added it, and trusted patterns."""
    values = materialize(
        seeds.withColumns({"confidence": F.lit(1.0), "step": F.lit(0)}), "values"
    )
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    sizes = materialize(
        sizes.where(F.col("size") >= bootstrap.min_support), "pattern-sizes"
    )
    for step in range(1, bootstrap.steps + 1):
        patterns = materialize(
            _trusted_patterns(edges, sizes, values, bootstrap), "patterns"
        )
        unlabelled_edges = join_lookup(
            edges, values.select("value"), ["value"], "left_anti"
        )
        new_values = _infer_values(unlabelled_edges, patterns).withColumn(
            "step", F.lit(step)
        )
        new_values = materialize(new_values, "values")
        if new_values.count() == 0:
            return values, patterns
        values = values.unionByName(new_values)
    return values, materialize(
        _trusted_patterns(edges, sizes, values, bootstrap), "patterns"
    )


def _trusted_patterns(
    edges: DataFrame, sizes: DataFrame, values: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    return (
        join_lookup(edges, values, ["value"])
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("mass"))
        .where(F.col("support") >= bootstrap.min_support)
        .join(sizes, "pattern")
        .withColumn("confidence", F.col("mass") / (F.col("size") + 1))
        .where(F.col("confidence") >= bootstrap.min_confidence)
        .select("pattern", "kind", "support", "confidence", "mass", "size")
    )


def _infer_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Assign each value its best pattern's kind and confidence, so confidence decays each step."""
    best = F.max(F.struct("confidence", "kind")).alias("best")
    matches = join_lookup(edges, patterns, ["pattern"])
    return matches.groupBy("value").agg(best).select("value", "best.*")


def _mask(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    parts, max_end = [], 0
    for span in spans:
        if span["start"] >= max_end:
            parts += [text[max_end : span["start"]], f"[{span['kind'].upper()}]"]
        max_end = max(max_end, span["end"])
    return "".join([*parts, text[max_end:]])
