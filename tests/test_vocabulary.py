"""Tests for vocabulary releases. All input lines are synthetic, and many are deliberately malformed."""

from datetime import date

import pytest

from cohortloom import TableStore, open_tables
from cohortloom.sources.release_files import file_name, read_releases
from cohortloom.sources.schemas import VOCABULARY_SCHEMAS
from cohortloom.sources.tables import MissingInputError
from cohortloom.vocabulary import agreement, loads, releases
from tests.examples import (
    ALL_EXAMPLE_TABLES,
    ROOT_CONCEPT_ID,
    make_concept_line,
    day,
    make_file_lines,
    make_header_line,
    make_relationship_line,
)
from tests.support import assert_matches_sql, assert_rows, settings

SPRING = date(2023, 3, 1)
AUTUMN = date(2023, 9, 1)

STRENGTH_HEADER = (
    "valid_end_date\tvalid_start_date\tingredient_concept_id\tdrug_concept_id"
)
STRENGTH_LINES = {
    "20991231\t20200229\t2\t1": None,
    " 20991231 \t00010101\t+2\t -1 \t.5e-3\t2147483647": None,
    "20991231\t20200101\t2\t1\t5.": None,
    "": None,
    "20991231\t20200101\t2\t1\t\t\t": ("extra_fields", None),
    "\t": ("missing_required", "drug_concept_id"),
    "\tsoon\t2\tone": ("missing_required", "valid_end_date"),
    "never\t20200230\t2\t1": ("bad_value", "valid_start_date"),
    "2099123\t20200101\t2\t1": ("bad_value", "valid_end_date"),
    "00000101\t20200101\t2\t1": ("bad_value", "valid_end_date"),
    "20991231\t20200101\t2\t1.0": ("bad_value", "drug_concept_id"),
    "20991231\t20200101\t٢\t1": ("bad_value", "ingredient_concept_id"),
    "20991231\t20200101\t2\x0b\t1": ("bad_value", "ingredient_concept_id"),
    "20991231\t20200101\t2\t9223372036854775808": ("bad_value", "drug_concept_id"),
    "20991231\t20200101\t2\t1\t1\t2147483648": ("bad_value", "box_size"),
    "20991231\t20200101\t2\t1\tNaN": ("bad_value", "amount_value"),
    "20991231\t20200101\t2\t1\t1d": ("bad_value", "amount_value"),
    "20991231\t20200101\t2\t1\t1e999": ("bad_value", "amount_value"),
    "20991231\t20200101\t2\t1\t ": ("bad_value", "amount_value"),
}


def write_release(folder, **lines_by_table):
    folder.mkdir(parents=True)
    for table in VOCABULARY_SCHEMAS:
        if lines_by_table.get(table, []) is not None:
            text = "\n".join([make_header_line(table), *lines_by_table.get(table, [])])
            (folder / file_name(table)).write_text(text, encoding="utf-8")
    return str(folder)


def test_reports_first_error_per_line_and_casts_valid_lines(spark, folder_of):
    header = f"{STRENGTH_HEADER}\tamount_value\tbox_size"
    folder = folder_of(
        vocabulary_lines=make_file_lines(
            SPRING, "drug_strength", header, *STRENGTH_LINES
        )
    )
    errors_df = loads.vocabulary_line_faults(spark, folder)
    assert_rows(
        errors_df.select("line_no", "fault", "column_name"),
        [
            (line_no, *error)
            for line_no, error in enumerate(STRENGTH_LINES.values(), 2)
            if error
        ],
    )
    assert_matches_sql(errors_df, folder, "FROM $vocabulary_line_faults")
    loaded_df = loads.load_drug_strength(spark, folder)
    assert_rows(
        loaded_df.select(
            "drug_concept_id", "valid_start_date", "amount_value", "box_size"
        ),
        [
            (1, date(2020, 2, 29), None, None),
            (-1, date(1, 1, 1), 0.0005, 2147483647),
            (1, date(2020, 1, 1), 5.0, None),
        ],
    )


def test_synonym_load_tolerates_malformed_lines(spark, folder_of):
    lines = [
        '1\t5" "nail\t2',
        "2\t short ",
        "x\tbad id\t1.5",
        "3\thas\ttab\t2",
        "",
        '4\t"open\t2',
    ]
    table = "concept_synonym"
    folder = folder_of(
        vocabulary_lines=make_file_lines(SPRING, table, make_header_line(table), *lines)
    )
    assert_rows(
        loads.load_concept_synonym(spark, folder).drop("release_date"),
        [
            (1, '5" "nail', 2),
            (2, " short ", None),
            (None, "bad id", None),
            (4, '"open', 2),
        ],
    )


def test_load_overwrites_only_input_releases_and_flags_invalid_ones(
    spark, folder_of, tmp_path
):
    store = TableStore(spark, tmp_path)

    def load_domain_releases(*releases_with_lines):
        files = [
            make_file_lines(r, "domain", make_header_line("domain"), line)
            for r, line in releases_with_lines
        ]
        snapshot = loads.load_tables(
            store, folder_of(vocabulary_lines=sum(files, [])), ["domain"]
        )
        return snapshot.read(
            loads.release_table_name("domain")
        ), loads.get_release_status(snapshot)

    domain_df, status_df = load_domain_releases(
        (SPRING, "A\ta\t1"), (AUTUMN, "B\tb\t2")
    )
    assert_rows(domain_df, [(SPRING, "A", "a", 1), (AUTUMN, "B", "b", 2)])
    assert_rows(status_df, [(SPRING, "domain", True), (AUTUMN, "domain", True)])
    domain_df, status_df = load_domain_releases((AUTUMN, "C\tc\tthree"))
    assert_rows(domain_df, [(SPRING, "A", "a", 1)])
    assert_rows(status_df, [(SPRING, "domain", True), (AUTUMN, "domain", False)])


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path, either_size):
    lines = [f"{n}\tsynonym {n}\t1" if n % 50 else "" for n in range(2, 600)]
    folder = write_release(tmp_path / "release", concept_synonym=lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_releases(spark, {SPRING: folder}).filter(
            "file_name = 'CONCEPT_SYNONYM.csv'"
        )
        expected = enumerate([make_header_line("concept_synonym"), *lines], 1)
        assert_rows(lines_df.select("line_no", "line_text"), expected)


def test_refresh_replaces_all_nine_tables_atomically(spark, tmp_path, caplog):
    valid_lines = [make_concept_line(1, "One"), make_concept_line(1, "One"), ""]
    synonyms = ["1\tone\t2", "1\ttoo\tmany\t2", make_header_line("concept_synonym")]
    write_release(tmp_path / "in/2023-01-01", concept=valid_lines, domain=None)
    write_release(
        tmp_path / "in/2023-02-01", concept=valid_lines, concept_synonym=synonyms
    )
    write_release(
        tmp_path / "in/2023-03-01", domain=["A\ta\t1"], drug_strength=["1\t2"]
    )
    counts_df = loads.vocabulary_refresh(
        spark, str(tmp_path / "in"), str(tmp_path / "store")
    )
    report = counts_df.collect()
    assert len(report) == 27
    release_statuses = {(row.release_date.month, row.accepted) for row in report}
    assert release_statuses == {(1, False), (2, True), (3, False)}
    assert_rows(
        [
            (r.release_date.month, r.table_name, r.row_count)
            for r in report
            if r.row_count
        ],
        [
            (month, table, 2)
            for month in (2, 3)
            for table in ("concept", "concept_synonym")
        ],
    )
    assert "DOMAIN.csv is missing" in caplog.text
    assert (
        "DRUG_STRENGTH.csv, line 2: missing_required in valid_start_date" in caplog.text
    )


def test_queries_read_lines_from_dated_release_folders(spark, tmp_path):
    write_release(tmp_path / str(SPRING), domain=["A\ta\t1", "B\tb\ttwo"])
    write_release(tmp_path / str(AUTUMN), domain=["C\tc\t3"])
    assert_rows(
        loads.load_domain(spark, tmp_path),
        [(SPRING, "A", "a", 1), (AUTUMN, "C", "c", 3)],
    )


def test_flat_folder_loads_as_single_release_and_missing_release_raises(
    spark, tmp_path
):
    lines = ["1\tone\t2\r", make_header_line("concept_synonym"), "1\ttoo\tlong\t2"]
    folder = write_release(tmp_path / "a download", concept_synonym=lines)
    loaded_df = loads.load_concept_synonym(spark, folder)
    release_date = loaded_df.first().release_date
    assert_rows(
        loaded_df,
        [
            (release_date, 1, "one", 2),
            (release_date, None, "concept_synonym_name", None),
        ],
    )
    errors_df = loads.vocabulary_line_faults(spark, folder)
    assert_rows(errors_df.select("release_date", "line_no"), [(release_date, 4)])
    counts_df = loads.vocabulary_refresh(spark, folder).filter("row_count > 0")
    assert_rows(counts_df, [(release_date, "concept_synonym", True, 2)])
    with pytest.raises(MissingInputError, match="no vocabulary release"):
        loads.vocabulary_refresh(spark, tmp_path)


def test_validation_error_reports_line_number_in_multi_partition_file(spark, tmp_path):
    domains = [f"D{n}\td\t{'bad' if n == 444 else n}" for n in range(2, 600)]
    folder = write_release(
        tmp_path / "a release", domain=domains, concept=[make_header_line("concept")]
    )
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}),
        pytest.raises(
            loads.ReleaseValidationError,
            match="DOMAIN.csv, line 444: bad.*CONCEPT.csv repeats",
        ),
    ):
        loads.publish_release(TableStore(spark, tmp_path / "store"), folder)


def test_release_status_with_missing_files(spark, folder_of):
    lines = make_file_lines(
        SPRING,
        "domain",
        make_header_line("domain"),
        "A\ta\t1",
        "A\ta\t1",
        "",
        "B\tb\tx",
    )
    lines += make_file_lines(
        SPRING, "concept_synonym", make_header_line("concept_synonym"), "1\ta\tb\t2"
    )
    lines += make_file_lines(
        SPRING, "concept_synonym", make_header_line("concept_synonym")
    )
    status_df = loads.vocabulary_release_status(
        spark, folder_of(vocabulary_lines=lines)
    )
    expected_by_table = {"domain": (1, 2, 1, False), "concept_synonym": (2, 0, 1, True)}
    assert_rows(
        status_df,
        [
            (SPRING, t, *expected_by_table.get(t, (0, 0, 0, False)), False)
            for t in VOCABULARY_SCHEMAS
        ],
    )


def test_create_tables_preserves_existing_tables(spark, example, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace(
        "concept", open_tables(spark, example)["concept"].filter("concept_id = 11")
    )
    report = loads.vocabulary_create_tables(spark, example, store.root).collect()
    assert [row.table_name for row in report] == sorted(VOCABULARY_SCHEMAS)
    non_empty_tables = [row for row in report if row.row_count]
    assert non_empty_tables == [("concept", 10, 1), ("concept_ancestor", 4, 8)]
    snapshot_before = store.snapshot()
    loads.create_tables(store)
    assert all(
        store.snapshot().folders(name) == snapshot_before.folders(name)
        for name in snapshot_before.names
    )


@pytest.fixture
def two_releases(folder_of):
    def make_concept_file(release_date, *lines):
        return make_file_lines(
            release_date, "concept", make_header_line("concept"), *lines
        )

    installed_concepts = [(1, "Same"), (2, "Gone"), (3, "Old"), (5, "Live"), (6, "Six")]
    installed_concepts.append((4, "Dead", None, "D"))
    autumn_lines = [
        make_concept_line(1, "Same"),
        make_concept_line(3, "Overruled"),
        make_concept_line(4, "Dead"),
        make_concept_line(5, "Renamed too", invalid="U"),
        make_concept_line(6, "Six", code="other"),
        make_concept_line(7, "Broken", start="20201301"),
    ]
    lines = make_concept_file(
        SPRING, make_concept_line(7, "Seven"), make_concept_line(3, "Spring")
    )
    lines += make_concept_file(AUTUMN, *autumn_lines)
    lines += make_concept_file(
        AUTUMN, make_concept_line(3, "old"), make_concept_line(8, "New")
    )
    return folder_of(concept=installed_concepts, vocabulary_lines=lines)


def test_diff_reports_first_matching_change_type(spark, two_releases):
    assert_rows(
        releases.vocabulary_release_diff(spark, two_releases),
        [
            (2, "absent", "Gone", None),
            (3, "renamed", "Old", "old"),
            (4, "revived", "Dead", "Dead"),
            (5, "deprecated", "Live", "Renamed too"),
            (6, "other", "Six", "Six"),
            (8, "added", None, "New"),
        ],
    )


def test_concept_upsert_is_idempotent(spark, two_releases, tmp_path):
    for _ in range(2):
        merged_df = releases.concept_upsert(spark, two_releases, str(tmp_path))
        assert_rows(
            merged_df.select(
                "concept_id", "concept_name", "invalid_reason", "release_date"
            ),
            [
                (1, "Same", None, AUTUMN),
                (2, "Gone", None, None),
                (3, "old", None, AUTUMN),
                (4, "Dead", None, AUTUMN),
                (5, "Renamed too", "U", AUTUMN),
                (6, "Six", None, AUTUMN),
                (7, "Seven", None, SPRING),
                (8, "New", None, AUTUMN),
            ],
        )
        errors_df = TableStore(spark, tmp_path).read(releases.CONCEPT_ERRORS_TABLE)
        assert_rows(
            errors_df.select("line_text"),
            [(make_concept_line(7, "Broken", start="20201301"),)],
        )


def test_concept_upsert_merges_late_arriving_release(spark, two_releases, tmp_path):
    tables = open_tables(spark, two_releases)
    for release_date in (AUTUMN, SPRING):
        lines_df = tables["vocabulary_lines"].filter(f"release_date = '{release_date}'")
        merged_df = releases.concept_upsert(
            spark, tables.replacing(vocabulary_lines=lines_df), tmp_path
        )
    assert_matches_sql(merged_df, two_releases, "FROM $concept_upsert")


@pytest.fixture
def narrower_outcome(folder_of):
    """Build inputs whose latest release drops the child concept and maps one billing code to it."""
    lines_by_table = {
        "concept": [
            make_concept_line(ROOT_CONCEPT_ID, "Atrial fibrillation"),
            make_concept_line(70, "Billed", system="ICD10", code="04.27"),
            make_concept_line(71, "Billed", system="ICD10", code="I48.0"),
        ],
        "concept_ancestor": [f"{ROOT_CONCEPT_ID}\t{ROOT_CONCEPT_ID}\t0\t0"],
        "concept_relationship": [
            make_relationship_line(70, 11, "Maps to"),
            make_relationship_line(71, 11, "Maps to", "D"),
        ],
        "concept_synonym": [
            "11\tLone ATRIAL fibrillation\t1",
            "?\tatrial fibrillation\t1",
        ],
    }
    files = [
        make_file_lines(AUTUMN, table, make_header_line(table), *lines)
        for table, lines in lines_by_table.items()
    ]
    return folder_of(**ALL_EXAMPLE_TABLES, vocabulary_lines=sum(files, []))


def test_label_drift(spark, narrower_outcome):
    assert_rows(
        releases.vocabulary_label_drift(spark, narrower_outcome),
        [(1, 1, 1, day("03-01"), day("04-01")), (9, 1, None, day("02-02"), None)],
    )


def test_code_set_agreement_and_icd_hierarchy_labels(spark, narrower_outcome):
    assert_rows(
        agreement.code_set_agreement(spark, narrower_outcome),
        [(ROOT_CONCEPT_ID, True, True, False, 1), (11, False, False, True, 2)],
    )
    assert_rows(
        agreement.icd_hierarchy_labels(spark, narrower_outcome),
        [(1, 1, 0, 3), (2, 0, 1, 2), (3, 0, 0, 1)],
    )
