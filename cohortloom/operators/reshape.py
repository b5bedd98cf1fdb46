"""Pivot and unpivot between tall features (a row per cell) and wide ones (a column per feature)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.text import quoted
from cohortloom.operators.frames import typed_literal, create_local_dataframe, union_all
from cohortloom.operators.sizing import estimate_input_bytes, get_shuffle_partitions

FEATURE_NAME = "feature_name"
FEATURE_VALUE = "feature_value"

_TALL_BYTES_PER_TASK = 256 << 10
_UNSAFE_COLUMN_CHARS = re.compile(r'[.`"\\%#\x00-\x1f]')


def encode_feature_names(feature_names: Iterable[str]) -> dict[str, str]:
    """Map feature names, in sorted order, to column names that ``feature_of`` can decode.

    Names change only where they would break Spark or modelling code. Unsafe characters such as
    dots and quotes are percent-encoded, and case-insensitive duplicates get ``#2``, ``#3``, etc.
    """
    name_counts: Counter[str] = Counter()
    columns = {}
    for name in sorted(feature_names):
        column = _UNSAFE_COLUMN_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", name)
        normalized = column.replace("\u0130", "I").upper().lower()
        name_counts[normalized] += 1
        columns[name] = (
            column
            if name_counts[normalized] == 1
            else f"{column}#{name_counts[normalized]}"
        )
    return columns


def feature_of(column: str) -> str:
    """Decode a column name from ``encode_feature_names`` to the original feature name."""
    return unquote(column.partition("#")[0])


def collect_feature_names(tall_df: DataFrame) -> list[str]:
    """Collect the distinct feature names. They become a schema, which the driver holds anyway."""
    return [
        name for (name,) in tall_df.select(FEATURE_NAME).dropna().distinct().collect()
    ]


def pivot_features(
    subjects: DataFrame,
    tall_df: DataFrame,
    key: str,
    features: Iterable[str] | None = None,
) -> DataFrame:
    """Add a column per feature to ``subjects`` (one row per key) with its maximum value or null.

    ``features`` defaults to all features in ``tall_df``, with no limit. Only feature indices and
    values are shuffled: cells are aggregated and grouped by subject first, and the wide rows are
    built after the last shuffle.
    """
    columns = encode_feature_names(
        collect_feature_names(tall_df) if features is None else features
    )
    if not columns:
        return subjects
    indices_df = create_local_dataframe(
        tall_df.sparkSession, enumerate(columns), f"at int, {FEATURE_NAME} string"
    )
    joined_df = tall_df.join(F.broadcast(indices_df), FEATURE_NAME)
    cells = joined_df.groupBy(key, "at").agg(F.max(FEATURE_VALUE).alias("value"))
    # Use a union because a join would impose its own partition count.
    combined_df = union_all(
        [
            subjects.select(key, F.struct("*").alias("subject")),
            cells.select(key, F.struct("at", "value").alias("cell")),
        ]
    )
    return (
        combined_df.repartition(_estimate_pivot_partitions(tall_df), key)
        .groupBy(key)
        .agg(
            F.first("subject", ignorenulls=True).alias("subject"),
            F.sort_array(F.collect_list("cell")).alias("cells"),
        )
        .filter(F.col("subject").isNotNull())
        .select(
            "subject", F.flatten(F.transform("cells", _pad_with_nulls)).alias("row")
        )
        .selectExpr(
            "subject.*",
            *[
                f"get(row, {i}) AS {quoted(name)}"
                for i, name in enumerate(columns.values())
            ],
        )
    )


def _pad_with_nulls(cell: Column, number: Column) -> Column:
    """Left-pad a cell's value with one null per feature missing since the previous cell."""
    previous_idx = F.coalesce(F.get("cells", number - 1)["at"], F.lit(-1))
    padding = F.array_repeat(F.lit(None).cast("double"), cell["at"] - previous_idx - 1)
    return F.concat(padding, F.array(cell["value"]))


def _estimate_pivot_partitions(tall_df: DataFrame) -> int:
    """Choose a partition count so Spark does not coalesce partitions just before rows widen."""
    max_partitions = max(
        tall_df.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(tall_df),
    )
    return min(
        max_partitions, 1 + estimate_input_bytes(tall_df) // _TALL_BYTES_PER_TASK
    )


def unpivot_features(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Invert ``pivot_features``, returning ``id_cols`` with each non-null feature and its value.

    A row with no features produces one row with a null name and value.
    """
    feature_cols = [name for name in wide_df.columns if name not in id_cols]
    values = F.expr(f"array({', '.join(map(quoted, feature_cols))})").cast(
        "array<double>"
    )
    indices = typed_literal(list(range(len(feature_cols))), "array<int>")
    non_null_indices = F.filter(indices, lambda i: F.col("_values")[i].isNotNull())
    name = F.get(
        typed_literal(list(map(feature_of, feature_cols)), "array<string>"), "_at"
    )
    return (
        wide_df.select(*id_cols, values.alias("_values"))
        .withColumn("_at", F.explode_outer(non_null_indices))
        .select(
            *id_cols,
            name.alias(FEATURE_NAME),
            F.get("_values", "_at").alias(FEATURE_VALUE),
        )
    )
