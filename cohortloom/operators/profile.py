"""Profiling statistics for stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from cohortloom.functions.text import quoted
from cohortloom.operators.chunks import map_arrow_chunks
from cohortloom.operators.frames import (
    typed_literal,
    create_local_dataframe,
    explode_rows,
    union_all,
)
from cohortloom.operators.sizing import estimate_task_count

_NUMERIC_AGGREGATES = {"min_value": F.min, "max_value": F.max, "mean_value": F.avg}
_CELLS_PER_TASK = 2_000_000


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_count`` and ``row_count`` per table, including empty ones."""
    indexed = list(enumerate(tables.items()))
    tagged = union_all(df.select(F.lit(i).alias("at")) for i, (_, df) in indexed)
    counts = tagged.agg(
        *[F.count_if(F.col("at") == i).alias(name) for i, (name, _) in indexed]
    )
    return counts.select(
        explode_rows(
            {
                "table_name": name,
                "column_count": len(df.columns),
                "row_count": F.col(name),
            }
            for name, df in tables.items()
        )
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the ``count`` of each value, including null, per column index ``at``.

    Each value is stored in a column named after its data type, so values are compared exactly
    without a cast to string. The ``string`` column is always present.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    value_cols = {"string": StringType()} | {
        t: field.dataType for t, field in zip(dtypes, df.schema)
    }
    field_types = {"at": LongType(), "count": LongType(), **value_cols}
    schema = StructType([StructField(*column) for column in field_types.items()])
    names = schema.names

    def count_chunk_values(chunk: pa.Table) -> Iterator[pa.Table]:
        arrow_types = dict(zip([*dtypes, "string"], chunk.schema.types))
        for i, (dtype, column) in enumerate(zip(dtypes, chunk.columns)):
            if pa.types.is_nested(column.type):
                values, counts = column, pa.repeat(1, len(column))
            else:
                values, counts = column.value_counts().flatten()
            arrays = {
                name: pa.nulls(len(values), arrow_type)
                for name, arrow_type in arrow_types.items()
            }
            arrays |= {"at": pa.repeat(i, len(values)), "count": counts, dtype: values}
            yield pa.table(arrays).select(names)

    with_string_col = df.select("*", F.lit(None).cast("string"))
    return (
        map_arrow_chunks(with_string_col, count_chunk_values, schema)
        .repartition(
            estimate_task_count(df, _CELLS_PER_TASK / len(dtypes)), "at", *value_cols
        )
        .groupBy("at", *value_cols)
        .agg(F.sum("count").alias("count"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per ``column_name``, plus total string length.

    The table is counted, then scanned once. Values are pre-aggregated per chunk before the shuffle,
    and the partition count scales with the table size to keep per-task memory bounded.
    """
    dtypes = dict(df.dtypes)
    value_cols = sorted({*dtypes.values(), "string"})
    value_counts = _value_counts(df)
    is_null = F.least(F.lit(True), *[F.col(name).isNull() for name in value_cols])
    metrics = ["row_count", "null_count", "distinct_count", "text_length"]
    per_value = value_counts.select(
        "at",
        "count",
        F.when(is_null, F.col("count")).otherwise(0),
        (~is_null).cast("bigint"),
        F.length("string") * F.col("count"),
    ).toDF("at", *metrics)
    zeros = df.sparkSession.range(0, len(dtypes), 1, 1).select(
        F.col("id").cast("int").alias("at"),
        *[F.lit(0).alias(metric) for metric in metrics],
    )
    totals = (
        union_all([per_value, zeros])
        .groupBy("at")
        .agg(*[F.sum(m).alias(m) for m in metrics])
    )
    is_string = F.lit([dtype == "string" for dtype in dtypes.values()])[F.col("at")]
    return totals.withColumn(
        "text_length", F.when(is_string, F.col("text_length"))
    ).select(F.lit(list(dtypes))[F.col("at")].alias("column_name"), *metrics)


def profile_numeric_columns(df: DataFrame, display_names: Sequence[str]) -> DataFrame:
    """Compute row and null counts per column, plus the min, max and mean of numeric columns.

    Columns are reported under ``display_names``. Only non-null cells are exploded into rows, so
    this suits wide, sparse tables.
    """
    numeric_flags = [isinstance(field.dataType, NumericType) for field in df.schema]
    cell_exprs = [
        f"double({quoted(name)})" if is_numeric else f"nvl2({quoted(name)}, 0D, NULL)"
        for name, is_numeric in zip(df.columns, numeric_flags)
    ]
    # An extra, non-null sentinel cell provides the row count.
    indices = typed_literal(list(range(len(cell_exprs) + 1)), "array<int>")
    value = F.col("values")[F.col("at")]
    totals = (
        df.selectExpr(f"array({', '.join(cell_exprs)}, 0D) AS values")
        .withColumn(
            "at", F.explode(F.filter(indices, lambda i: F.col("values")[i].isNotNull()))
        )
        .groupBy("at")
        .agg(
            F.count("*").alias("filled"),
            *[f(value).alias(name) for name, f in _NUMERIC_AGGREGATES.items()],
        )
    )
    metadata = [
        *zip(count(), display_names, numeric_flags),
        (len(cell_exprs), None, False),
    ]
    row_count = F.coalesce(F.max("filled").over(Window.partitionBy()), F.lit(0))
    return (
        create_local_dataframe(
            df.sparkSession, metadata, "at int, column_name string, is_number boolean"
        )
        .join(totals, "at", "left")
        .select(
            "column_name",
            row_count.alias("row_count"),
            (row_count - F.coalesce("filled", F.lit(0))).alias("null_count"),
            *[
                F.when(F.col("is_number"), F.col(name)).alias(name)
                for name in _NUMERIC_AGGREGATES
            ],
        )
        .filter(F.col("column_name").isNotNull())
    )


def count_cases(
    index: DataFrame, labels: DataFrame, matrix: DataFrame, label_col: str
) -> DataFrame:
    """Return one row with the case counts of a person index, its labels and its feature matrix."""
    stages = {
        "cases_in_index": index.filter(F.col("is_target") == 1),
        "cases_in_labels": labels.filter(F.col(label_col) == 1),
        "cases_in_matrix": matrix.select(label_col).filter(F.col(label_col) == 1),
    }
    cases = union_all(
        df.select(F.lit(stage).alias("stage")) for stage, df in stages.items()
    )
    return cases.agg(
        *[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]
    )
