"""Jobs that create, load and replace the stored vocabulary tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.operators.frames import create_local_dataframe, union_all
from cohortloom.operators.profile import count_table_rows
from cohortloom.session import run_concurrently
from cohortloom.sources.files import group_files_by_header
from cohortloom.sources.release_files import (
    file_name,
    find_line_number,
    list_release_folders,
)
from cohortloom.sources.schemas import SCHEMAS, VOCABULARY_SCHEMAS
from cohortloom.sources.store import Snapshot, TableStore, Transaction
from cohortloom.sources.tables import MissingInputError, Source, Tables, open_tables
from cohortloom.vocabulary.lines import (
    IS_DATA_LINE,
    LENIENT_TABLE,
    get_invalid_lines,
    read_file_lines,
    parse_fields,
    parse_lines,
    parse_releases,
    get_repeated_header_lines,
    get_valid_rows,
)

log = logging.getLogger(__name__)

LINE_ERRORS_TABLE = "vocabulary_line_faults"
LOOKUP_TABLES = ("vocabulary", "domain", "concept_class", "relationship")


class ReleaseValidationError(ValueError):
    """A release has a missing file or an invalid line, so none of its tables were published."""


def _count_stored_rows(snapshot: Snapshot) -> DataFrame:
    return count_table_rows(
        {table: snapshot.read(table) for table in sorted(VOCABULARY_SCHEMAS)}
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact row count of each known input table, as a post-load check."""
    tables = open_tables(spark, source)
    available_tables = {
        name: tables[name] for name in sorted(SCHEMAS) if name in tables
    }
    if not available_tables:
        raise MissingInputError("the input holds no known table")
    return count_table_rows(available_tables).drop("column_count")


def create_tables(store: TableStore, installed: Tables | None = None) -> None:
    """Create any vocabulary tables missing from the store, leaving existing tables unchanged.

    Each new table is seeded from ``installed`` if available there, and is otherwise empty.
    """

    def get_initial_rows(table: str) -> DataFrame:
        if installed is not None and table in installed:
            return installed[table]
        return create_local_dataframe(store.spark, [], VOCABULARY_SCHEMAS[table])

    with store.update() as update:
        update.replace_all(
            {t: get_initial_rows(t) for t in VOCABULARY_SCHEMAS if t not in update}
        )


def vocabulary_create_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Create missing tables from the installed vocabulary, and return counts for all nine."""
    store = TableStore(spark, out_dir)
    create_tables(store, open_tables(spark, source))
    return _count_stored_rows(store.snapshot())


def publish_release(store: TableStore, folder: str) -> None:
    """Replace all nine tables with the files in a folder, or raise ``ReleaseValidationError``.

    Each table is validated and converted from text to typed Parquet in a single pass. The tables
    are published only if all nine pass validation.
    """
    with store.update() as update:
        write_tasks = [
            partial(_write_and_validate_table, update, folder, table)
            for table in VOCABULARY_SCHEMAS
        ]
        if errors := list(filter(None, run_concurrently(store.spark, write_tasks))):
            raise ReleaseValidationError("; ".join(errors))


def _write_and_validate_table(
    update: Transaction, folder: str, table: str
) -> str | None:
    """Write one table of a release, and return an error message if it cannot be published."""
    spark = update.spark
    if not (
        paths_by_header := group_files_by_header(spark, f"{folder}/{file_name(table)}")
    ):
        return f"{file_name(table)} is missing"
    line_error = F.when(
        F.isnotnull("problem"), F.struct("path", "line_text", "problem")
    )
    lines = read_file_lines(spark, paths_by_header, table)
    observation = Observation()
    parsed = parse_fields(lines, table).observe(
        observation, F.expr("count_if(line_no = 1)"), F.min(line_error)
    )
    update.replace(table, get_valid_rows(parsed, table))
    header_count, first_error = observation.get.values()
    if header_count > sum(map(len, paths_by_header.values())):
        repeated_headers = parse_fields(get_repeated_header_lines(lines), table)
        if table == LENIENT_TABLE:
            update.append(table, get_valid_rows(repeated_headers, table))
        elif repeated_header := repeated_headers.first():
            return f"{unquote(repeated_header.path)} repeats its header"
    if first_error is None or table == LENIENT_TABLE:
        return None
    path, (error_type, column) = unquote(first_error.path), first_error.problem
    line_no = find_line_number(spark, path, first_error.line_text)
    return f"{path}, line {line_no}: {error_type}" + (f" in {column}" if column else "")


def try_publish_release(store: TableStore, folder: str) -> bool:
    """Try to publish a release, logging any validation errors, and return whether it succeeded."""
    try:
        publish_release(store, folder)
    except ReleaseValidationError as exc:
        log.warning("the release in %s was refused: %s", folder, exc)
        return False
    return True


def vocabulary_refresh(
    spark: SparkSession, releases_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Try to publish each release, oldest first, and report committed row counts per attempt.

    ``releases_dir`` contains either the files of one release or one folder per release, named by
    its date, such as ``2024-02-29``.
    """
    if not (folders := list_release_folders(spark, str(releases_dir))):
        raise MissingInputError(f"{releases_dir} holds no vocabulary release")
    store = TableStore(spark, out_dir)
    create_tables(store)
    attempts = []
    for release, folder in folders.items():
        status_cols = {
            "release_date": F.lit(release),
            "accepted": F.lit(try_publish_release(store, folder)),
        }
        attempts.append(_count_stored_rows(store.snapshot()).withColumns(status_cols))
    return union_all(attempts).select(
        "release_date", "table_name", "accepted", "row_count"
    )


def vocabulary_release_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report file, valid line and invalid line counts and publishability per release and table.

    A table is publishable if it has at least one file and no invalid lines (invalid synonyms are
    tolerated). A release is publishable if all nine tables are.
    """
    lines = open_tables(spark, source)["vocabulary_lines"]
    key_cols = ["release_date", "table_name"]
    has_error = F.col("problem").isNotNull()
    parsed = union_all(
        parse_lines(lines, table).select(
            "release_date",
            F.lit(table).alias("table_name"),
            "line_no",
            "line_text",
            "problem",
        )
        for table in VOCABULARY_SCHEMAS
    )
    counts = parsed.groupBy(key_cols).agg(
        F.count_if(F.col("line_no") == 1).alias("file_count"),
        F.count_if(F.expr(IS_DATA_LINE) & ~has_error).alias("row_count"),
        F.count_if(has_error).alias("faulty_count"),
    )
    passes_validation = (F.col("faulty_count") == 0) | (
        F.col("table_name") == LENIENT_TABLE
    )
    return (
        lines.select("release_date")
        .distinct()
        .withColumn("table_name", F.explode(F.lit(list(VOCABULARY_SCHEMAS))))
        .join(counts, key_cols, "left")
        .fillna(0)
        .withColumn("fit_to_publish", (F.col("file_count") > 0) & passes_validation)
        .withColumn(
            "release_fit",
            F.min("fit_to_publish").over(Window.partitionBy("release_date")),
        )
    )


def vocabulary_line_faults(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Store the lines that a load would reject or skip, and return them without ``line_text``."""
    lines = open_tables(spark, source)["vocabulary_lines"]
    invalid_lines = union_all(
        get_invalid_lines(parse_lines(lines, table)) for table in VOCABULARY_SCHEMAS
    )
    return (
        TableStore(spark, out_dir)
        .replace(LINE_ERRORS_TABLE, invalid_lines)
        .drop("line_text")
    )


def release_table_name(table: str) -> str:
    """Return the name of the stored table holding every loaded release of a vocabulary table."""
    return f"{table}_by_release"


def load_tables(store: TableStore, source: Source, tables: Sequence[str]) -> Snapshot:
    """Store the valid lines of the given tables as typed rows, partitioned by release.

    Releases in ``source`` overwrite their own partitions; other partitions are unchanged. The same
    pass flags releases with invalid lines as unpublishable, as reported by ``get_release_status``.
    """
    inputs = open_tables(store.spark, source)
    if releases := inputs.releases():
        parse = partial(parse_releases, store.spark, releases)
    else:
        parse = partial(parse_lines, inputs["vocabulary_lines"])
    with store.update() as update:
        run_concurrently(
            store.spark,
            [
                partial(_load_parsed_lines, update, parse(table), table)
                for table in tables
            ],
        )
    return store.snapshot()


def _load_parsed_lines(update: Transaction, parsed: DataFrame, table: str) -> None:
    release_col = F.col("release_date")
    observation = Observation()
    blocks_release = F.col("problem").isNotNull() & F.lit(table != LENIENT_TABLE)
    observed = parsed.observe(
        observation,
        F.collect_set(release_col).cast("array<string>").alias("loaded"),
        F.collect_set(F.when(blocks_release, release_col))
        .cast("array<string>")
        .alias("faulty"),
    )
    target_table = release_table_name(table)
    valid_rows = get_valid_rows(observed, table, "release_date")
    written_partitions = update.replace_partitions(
        target_table, valid_rows, "release_date"
    )
    loaded_releases, invalid_releases = map(set, observation.get.values())
    update.drop_partitions(target_table, loaded_releases - written_partitions)
    publishable = {
        release: release not in invalid_releases for release in loaded_releases
    }
    update.note(
        target_table,
        fit_to_publish=update.notes(target_table).get("fit_to_publish", {})
        | publishable,
    )


def get_release_status(snapshot: Snapshot) -> DataFrame:
    """Return whether each release and table stored by ``load_tables`` is publishable."""
    status_rows = [
        (date.fromisoformat(release), table, is_publishable)
        for table in VOCABULARY_SCHEMAS
        for release, is_publishable in snapshot.notes(release_table_name(table))
        .get("fit_to_publish", {})
        .items()
    ]
    schema = "release_date date, table_name string, fit_to_publish boolean"
    return create_local_dataframe(snapshot.spark, sorted(status_rows), schema)


def load_table(
    spark: SparkSession, source: Source, table: str, out_dir: str | None = None
) -> DataFrame:
    """Load one table from the downloaded lines, and return its stored rows for all releases."""
    return load_tables(TableStore(spark, out_dir), source, [table]).read(
        release_table_name(table)
    )


def load_vocabulary(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the lookup table of code systems."""
    return load_table(spark, source, "vocabulary", out_dir)


def load_domain(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the lookup table of domains, such as conditions and measurements."""
    return load_table(spark, source, "domain", out_dir)


def load_concept_class(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the lookup table of concept classes."""
    return load_table(spark, source, "concept_class", out_dir)


def load_relationship(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the lookup table of relationship types, keeping its two flag columns as strings."""
    return load_table(spark, source, "relationship", out_dir)


def load_concept(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the concept table, including deprecated concepts."""
    return load_table(spark, source, "concept", out_dir)


def load_concept_relationship(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the relationships between concepts."""
    return load_table(spark, source, "concept_relationship", out_dir)


def load_concept_ancestor(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the hierarchy as is, without adding ancestor pairs or self-referencing rows."""
    return load_table(spark, source, "concept_ancestor", out_dir)


def load_concept_synonym(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the concept synonyms, tolerating malformed lines."""
    return load_table(spark, source, "concept_synonym", out_dir)


def load_drug_strength(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the strengths of drug ingredients; a missing amount stays null."""
    return load_table(spark, source, "drug_strength", out_dir)


def load_lookup_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load and union the four lookup tables (vocabulary, domain, concept class, relationship)."""
    snapshot = load_tables(TableStore(spark, out_dir), source, LOOKUP_TABLES)

    def read_entries(table: str) -> DataFrame:
        rename_map = {
            f"{table}_{suffix}": f"entry_{suffix}"
            for suffix in ("id", "name", "concept_id")
        }
        other_cols = [
            name for name in VOCABULARY_SCHEMAS[table].names if name not in rename_map
        ]
        entries = snapshot.read(release_table_name(table)).withColumnsRenamed(
            rename_map
        )
        return entries.select(
            "release_date",
            F.lit(table).alias("table_name"),
            *rename_map.values(),
            *other_cols,
        )

    return union_all(map(read_entries, LOOKUP_TABLES))
