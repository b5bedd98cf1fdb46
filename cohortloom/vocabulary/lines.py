"""Parse the lines of tab-separated vocabulary files into validated, typed rows.

Line 1 of each file is a header listing its columns in any order. Quotes are literal characters.
Empty fields, missing trailing fields and columns absent from the header are all parsed as null.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cohortloom.functions.parsing import parse_field
from cohortloom.operators.frames import (
    collect_bounded,
    create_local_dataframe,
    union_all,
)
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.files import group_files_by_header
from cohortloom.sources.release_files import file_name
from cohortloom.sources.schemas import VOCABULARY_LINES, VOCABULARY_SCHEMAS

# Synonyms are free text and often contain stray tabs. In this table, invalid ids become null and
# lines with extra fields are skipped, so that neither blocks a release.
LENIENT_TABLE = "concept_synonym"

IS_DATA_LINE = "line_no > 1 AND line_text != ''"
_MAX_RELEASES = 100_000


def parse_lines(lines: DataFrame, table: str, only: Column | None = None) -> DataFrame:
    """Parse one table's lines into typed columns, with each line's first error in ``problem``.

    ``problem`` is a struct of ``fault`` and ``column_name``; it is null for valid lines, headers
    and empty lines. ``only`` is a cheap prefilter on ``line_text`` to avoid parsing unneeded lines.
    """
    schema = VOCABULARY_SCHEMAS[table]
    lines = lines.filter(F.col("file_name") == file_name(table))
    headers = (
        lines.filter("line_no = 1")
        .selectExpr("file_id", r"split(lower(line_text), '\t') AS names")
        .selectExpr(
            "file_id",
            "size(names) AS width",
            *[
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in schema.names
            ],
        )
    )
    filtered_lines = lines if only is None else lines.filter(only)
    return parse_fields(join_lookup(filtered_lines, headers, ["file_id"]), table)


def read_file_lines(
    spark: SparkSession, paths_by_header: Mapping[str, list[str]], table: str
) -> DataFrame:
    """Read files grouped by header into the line format that ``parse_fields`` expects.

    Lines include their ``path`` but no real line number: ``line_no`` is 1 for any line that equals
    its file's header, and 2 for all others.
    """

    def read_file_group(header: str, paths: list[str]) -> DataFrame:
        header = header.removesuffix("\r")
        header_cols = header.lower().split("\t")
        return spark.read.text(paths).select(
            F.col("_metadata.file_path").alias("path"),
            F.when(F.col("value") == header, 1).otherwise(2).alias("line_no"),
            F.col("value").alias("line_text"),
            F.lit(len(header_cols)).alias("width"),
            *[
                F.expr(
                    f"{header_cols.index(name) if name in header_cols else -1} AS {name}_at"
                )
                for name in VOCABULARY_SCHEMAS[table].names
            ],
        )

    return union_all(
        read_file_group(header, paths) for header, paths in paths_by_header.items()
    )


def get_repeated_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``read_file_lines`` rows that repeat their file's header, marked as data lines."""
    header_lines = lines.filter("line_no = 1")
    return header_lines.exceptAll(header_lines.distinct()).withColumn(
        "line_no", F.lit(2)
    )


def parse_releases(
    spark: SparkSession, releases: Mapping[date, str], table: str
) -> DataFrame:
    """Parse a table like ``parse_lines``, but from release folders and without line numbers."""
    line_dfs = []
    for release, folder in releases.items():
        if paths_by_header := group_files_by_header(
            spark, f"{folder}/{file_name(table)}"
        ):
            lines = read_file_lines(spark, paths_by_header, table).withColumn(
                "release_date", F.lit(release)
            )
            line_dfs += [lines, get_repeated_header_lines(lines)]
    if not line_dfs:
        return parse_lines(create_local_dataframe(spark, [], VOCABULARY_LINES), table)
    return parse_fields(union_all(line_dfs), table)


def parse_fields(lines: DataFrame, table: str) -> DataFrame:
    """Parse lines annotated with their header's column count (``width``) and column positions."""
    schema = VOCABULARY_SCHEMAS[table]
    passthrough_cols = lines.drop(
        "width", *[f"{name}_at" for name in schema.names]
    ).columns
    text_exprs = [
        f"nullif(get(fields, {name}_at), '') AS {name}_text" for name in schema.names
    ]
    typed_cols = [
        parse_field(f"{f.name}_text", f.dataType).alias(f.name) for f in schema
    ]
    return (
        lines.select("*", _evaluate_once([F.split("line_text", "\t").alias("fields")]))
        .selectExpr(*passthrough_cols, "size(fields) > width AS overlong", *text_exprs)
        .select("*", _evaluate_once(typed_cols))
        .selectExpr(
            *passthrough_cols, *schema.names, f"{_first_error_sql(table)} AS problem"
        )
    )


def _evaluate_once(columns: list[Column]) -> Column:
    """Wrap columns in a generator so Spark does not re-evaluate them in each downstream filter."""
    return F.inline(F.array(F.struct(columns)))


def _first_error_sql(table: str) -> str:
    fields_to_check = [] if table == LENIENT_TABLE else VOCABULARY_SCHEMAS[table].fields
    required_cols = [field.name for field in fields_to_check if not field.nullable]
    non_string_cols = [
        field.name for field in fields_to_check if field.dataType != StringType()
    ]
    rules = [
        ("overlong", "extra_fields", "string(NULL)"),
        *[(f"{c}_text IS NULL", "missing_required", f"'{c}'") for c in required_cols],
        *[
            (f"{c}_text IS NOT NULL AND {c} IS NULL", "bad_value", f"'{c}'")
            for c in non_string_cols
        ],
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{error_type}' AS fault, {column} AS column_name)"
        for condition, error_type, column in rules
    )
    return f"CASE WHEN NOT ({IS_DATA_LINE}) THEN NULL {when_clauses} END"


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their text, ``fault`` and ``column_name``."""
    line_cols = [
        name for name in [*VOCABULARY_LINES.names, "path"] if name in parsed.columns
    ]
    return parsed.filter("problem IS NOT NULL").selectExpr(*line_cols, "problem.*")


def get_valid_rows(parsed: DataFrame, table: str, *leading_cols: str) -> DataFrame:
    """Return the valid data lines as typed rows, with any ``leading_cols`` selected first."""
    valid_lines = parsed.filter(f"{IS_DATA_LINE} AND problem IS NULL")
    return valid_lines.selectExpr(*leading_cols, *VOCABULARY_SCHEMAS[table].names)


def parse_typed_rows(
    lines: DataFrame, table: str, only: Column | None = None
) -> DataFrame:
    """Parse a table's raw lines into the valid, typed rows that a load would store."""
    return get_valid_rows(parse_lines(lines, table, only), table)


def get_release_dates(lines: DataFrame) -> list[date]:
    """Return the distinct release dates, oldest first."""
    dates = lines.select("release_date").distinct()
    return sorted(
        release_date
        for (release_date,) in collect_bounded(dates, _MAX_RELEASES, "releases")
    )


def filter_latest_release(lines: DataFrame) -> DataFrame:
    """Filter to the latest release, collecting its date first to allow predicate pushdown."""
    latest_date = lines.agg(F.max("release_date")).first()[0]
    return lines.filter(F.col("release_date") == latest_date)
