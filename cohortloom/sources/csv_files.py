"""Read and write plain or compressed CSV files, matching columns to a schema by header name."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cohortloom.functions.parsing import parse_field
from cohortloom.operators.frames import create_local_dataframe, union_all
from cohortloom.operators.sizing import estimate_input_bytes
from cohortloom.sources.files import HadoopFileSystem, group_files_by_header

# Quotes inside quoted fields are escaped by doubling. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Compressed input expands when read, so use several tasks per split.
_TASKS_PER_SPLIT = 4


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, returning the schema columns present in every file.

    Spark applies a schema by position and casts leniently, accepting ``98.6F`` as a number. Files
    are therefore grouped by header, read as strings and cast strictly. Other columns are ignored
    and empty strings become null. A ragged row, a value invalid for its type, or a null in a
    required non-string column fails the job that reads it. The error names the file and the
    offending row, or column and value.
    """
    if not HadoopFileSystem(spark).exists(path):
        raise FileNotFoundError(path)
    if not (files_by_header := group_files_by_header(spark, path)):
        return create_local_dataframe(spark, [], schema)
    common_fields = [
        field
        for field in schema
        if all(field.name in _parse_header(header) for header in files_by_header)
    ]
    raw_df = union_all(
        _read_as_strings(spark, paths, header, common_fields)
        for header, paths in files_by_header.items()
    )
    # Gzipped and multiline CSV files are not splittable, so repartition large inputs after reading.
    num_partitions = (
        _TASKS_PER_SPLIT
        * estimate_input_bytes(raw_df)
        // spark._jconf.filesMaxPartitionBytes()
    )
    if num_partitions > _TASKS_PER_SPLIT * sum(map(len, files_by_header.values())):
        raw_df = raw_df.repartition(num_partitions)
    return raw_df.select(
        [_cast_field(field).alias(field.name) for field in common_fields]
    )


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a new CSV folder readable by ``read_csv_table``, gzipped if ``path`` ends in ``.gz``."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    if path.endswith(".gz"):
        writer = writer.option("compression", "gzip").option(
            "zlib.compress.level", "BEST_SPEED"
        )
    writer.csv(path)


def _parse_header(header: str) -> list[str]:
    return [name.strip().lower() for name in next(csv.reader([header]))]


def _read_as_strings(
    spark: SparkSession, paths: list[str], header: str, fields: list[StructField]
) -> DataFrame:
    """Read ``fields`` as strings from files sharing a header, with the source path in ``_file``.

    With a CRLF line separator, Spark would also rewrite line endings inside quoted fields. Lines
    are therefore always split on LF, and for CRLF files the CR is stripped from the last field.
    """
    header_names = _parse_header(header)
    positional_cols = [f"_{i}" for i in range(len(header_names))]
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
    schema_ddl = ", ".join(f"{name} string" for name in [*positional_cols, "_ragged"])
    df = reader.csv(paths, schema=schema_ddl, columnNameOfCorruptRecord="_ragged")
    df = df.withColumn("_file", F.col("_metadata.file_path"))
    is_blank = (F.col(positional_cols[0]) == "\r") & ~F.col("_ragged").contains(",")
    row_error = F.raise_error(
        F.format_string("%s: ragged row '%s'", "_file", "_ragged")
    )
    df = df.filter(
        F.when(F.isnull("_ragged"), True).when(is_blank, False).otherwise(row_error)
    )
    if header.endswith("\r"):
        df = df.withColumn(
            positional_cols[-1],
            F.nullif(F.regexp_replace(positional_cols[-1], r"\r\z", ""), F.lit("")),
        )
    return df.select(
        "_file",
        *[
            F.col(positional_cols[header_names.index(f.name)]).alias(f.name)
            for f in fields
        ],
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if field.dataType == StringType():
        return raw_value
    message = f"%s: {field.name} needs a {field.dataType.simpleString()}, not '%s'"
    cast_error = F.raise_error(
        F.format_string(message, "_file", F.coalesce(raw_value, F.lit("")))
    )
    value = F.coalesce(
        parse_field(field.name, field.dataType, compact_dates=False), cast_error
    )
    if field.nullable:
        return F.when(raw_value.isNotNull(), value)
    # The 0 is unreachable. It marks the column as non-nullable, so Spark skips the null check on
    # join keys, which would parse the string a second time.
    return (
        F.coalesce(value, F.lit(0))
        if isinstance(field.dataType, IntegralType)
        else value
    )
