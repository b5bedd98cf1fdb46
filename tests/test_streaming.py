"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortloom import Tables, TableStore, open_tables
from cohortloom.operators.sizing import SMALL_INPUT_BYTES
from cohortloom.scratch import materialize
from cohortloom.sources.files import HadoopFileSystem
from cohortloom.streaming import cohorts, labs
from cohortloom.streaming.feed import Feed
from tests.examples import (
    HOSPITAL_EXAMPLE_TABLES,
    MCHC,
    RDW,
    OMOP_EXAMPLE_TABLES,
    UREA,
    WBC,
    make_arrow_table,
    make_timestamp,
)
from tests.support import assert_matches_sql, assert_rows, get_file_io_bytes, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "inbox"), files_per_batch=1)


def write_to_inbox(feed, **tables):
    for name, rows in tables.items():
        folder = Path(feed.inbox) / name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )


def test_lab_features_use_chart_time_not_arrival_order(spark, example, store, feed):
    lab_events = HOSPITAL_EXAMPLE_TABLES["labevents"]
    for rows in (lab_events[5:], lab_events[3:5], lab_events[:3]):
        write_to_inbox(feed, labevents=rows)
        labs.keep_lab_features(
            store, feed, open_tables(spark, example)
        ).awaitTermination()
    stored_df = store.read(labs.LAB_FEATURES).drop("charttime")
    assert_matches_sql(stored_df, example, "FROM $lookback_lab_features")


def test_diagnosis_is_applied_once_its_admission_arrives(spark, example, store, feed):
    def ingest_and_read_labels(**tables):
        write_to_inbox(feed, **tables)
        cohorts.keep_diagnosis_labels(
            store, feed, open_tables(spark, example)
        ).awaitTermination()
        return store.read(cohorts.DIAGNOSIS_LABELS).drop("index_date")

    assert_rows(ingest_and_read_labels(diagnoses_icd=[(3, 999, "I480", 10)]), [])
    initial_labels_df = ingest_and_read_labels(
        admissions=HOSPITAL_EXAMPLE_TABLES["admissions"]
    )
    assert_rows(initial_labels_df, [(1, 102, 0), (2, 202, 0), (3, 301, 0)])
    updated_labels_df = ingest_and_read_labels(
        admissions=[
            (4, 999, make_timestamp("02-01")),
            (2, 200, make_timestamp("01-01")),
        ],
        diagnoses_icd=[(1, 101, "0427", 9)],
    )
    assert_rows(updated_labels_df, [(1, 102, 1), (2, 202, 0), (3, 301, 1), (4, 999, 0)])


def crash_once(monkeypatch, after_publish):
    """Fail the next micro-batch just before or just after the store publishes it."""
    original_publish = TableStore._publish

    def publish_with_failure(*args):
        monkeypatch.undo()
        if after_publish:
            original_publish(*args)
        raise ConnectionError("cluster lost")

    monkeypatch.setattr(TableStore, "_publish", publish_with_failure)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_patient_index_recovers_from_crash(
    spark, example, store, feed, monkeypatch, published
):
    def ingest_slice(offset):
        table_names = ("visit_occurrence", "condition_occurrence")
        write_to_inbox(
            feed, **{name: OMOP_EXAMPLE_TABLES[name][offset::3] for name in table_names}
        )
        cohorts.keep_patient_index(
            store, feed, open_tables(spark, example)
        ).awaitTermination()

    ingest_slice(1)
    crash_once(monkeypatch, published)
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        ingest_slice(0)
    ingest_slice(2)
    assert_matches_sql(
        store.read(cohorts.PATIENT_INDEX), example, "FROM $patient_index"
    )


def test_redelivered_lab_results_are_deduplicated(example, store, feed, either_size):
    write_to_inbox(feed, labevents=HOSPITAL_EXAMPLE_TABLES["labevents"][3:])
    write_to_inbox(feed, labevents=HOSPITAL_EXAMPLE_TABLES["labevents"][-1:])
    write_to_inbox(feed, labevents=HOSPITAL_EXAMPLE_TABLES["labevents"][:6])
    labs.keep_lab_results(store, feed).awaitTermination()
    assert_matches_sql(
        store.read(labs.LAB_RESULTS), example, "SELECT DISTINCT * FROM labevents"
    )


def test_late_lab_results_are_aggregated_by_chart_date(store, feed):
    early_events = [
        (1, 1, WBC, make_timestamp("01-01 23:59"), 2.0),
        (2, 1, WBC, make_timestamp("09-09"), None),
    ]
    late_events = [
        (3, 2, WBC, make_timestamp("01-01"), 5.0),
        (4, 2, WBC, make_timestamp("01-01"), 8.0),
        (5, 2, WBC, None),
    ]
    for rows in (early_events, late_events + early_events):
        write_to_inbox(feed, labevents=rows)
        labs.keep_daily_density(store, feed).awaitTermination()
    assert_rows(
        store.read(labs.DAILY_DENSITY),
        [
            (WBC, make_timestamp("01-01").date(), 3, 3, 5.0, 2.0, 8.0),
            (WBC, make_timestamp("09-09").date(), 1, 0, None, None, None),
        ],
    )


def test_lab_results_join_admissions_in_any_arrival_order(store, feed, either_size):
    boundary_event = (2, 1, RDW, make_timestamp("01-03 08:00"), None)
    write_to_inbox(
        feed,
        admissions=[(1, 11, make_timestamp("01-01 08:00"))],
        labevents=[boundary_event],
    )
    labs.keep_early_admission_labs(store, feed).awaitTermination()
    write_to_inbox(
        feed,
        admissions=[(1, 12, make_timestamp("01-02")), (2, 21, make_timestamp("01-02"))],
        labevents=[
            boundary_event,
            (1, 1, RDW, make_timestamp("01-01 08:00"), 1.0),
            (3, 1, MCHC, make_timestamp("01-03 08:01"), 1.0),
            (4, 2, UREA, None, 1.0),
        ],
    )
    labs.keep_early_admission_labs(store, feed).awaitTermination()
    assert_rows(
        store.read(labs.EARLY_LABS),
        [
            (11, 1, 2, 1, make_timestamp("01-01 08:00")),
            (12, 1, 2, 2, make_timestamp("01-03 08:00")),
            (21, 2, 0, 0, None),
        ],
    )


def test_micro_batch_of_admissions_and_lab_results_is_read_once(
    spark, store, feed, monkeypatch, either_size
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Feed.read

    @F.udf("boolean", useArrow=False)
    def count_row(_):
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        Feed, "read", lambda *args: original_read(*args).filter(count_row("subject_id"))
    )
    for n in (1, 2):
        write_to_inbox(
            feed,
            admissions=[(1, n, make_timestamp("01-01"))],
            labevents=[(n, 1, n, make_timestamp("01-02"))],
        )
    labs.keep_early_admission_labs(store, feed).awaitTermination()
    assert rows_read.value == 4
    assert_rows(
        store.read(labs.EARLY_LABS),
        [(n, 1, 2, 2, make_timestamp("01-02")) for n in (1, 2)],
    )


def test_redelivered_admissions_are_deduplicated_even_with_nulls(
    store, feed, either_size
):
    admit_time = make_timestamp("01-01")
    chart_time = make_timestamp("01-02")
    admissions = [
        (1, 11, admit_time),
        (None, 12, admit_time),
        (1, 13, None),
        (1, None, admit_time),
    ]
    write_to_inbox(
        feed, admissions=admissions * 2, labevents=[(1, 1, RDW, chart_time)] * 2
    )
    labs.keep_early_admission_labs(store, feed).awaitTermination()
    unmatched_rows = [(12, None, 0, 0, None), (13, 1, 0, 0, None)]
    assert_rows(
        store.read(labs.EARLY_LABS), [(11, 1, 1, 1, chart_time), *unmatched_rows]
    )
    write_to_inbox(
        feed,
        admissions=admissions,
        labevents=[(2, 1, None, chart_time), (3, None, WBC, chart_time)],
    )
    labs.keep_early_admission_labs(store, feed).awaitTermination()
    assert_rows(
        store.read(labs.EARLY_LABS), [(11, 1, 2, 1, chart_time), *unmatched_rows]
    )


def make_large_patients_df(spark, *columns):
    """Select ``columns`` from a large table with one row per patient and a ``moment`` column spanning 136 years."""
    timestamp_expr = (
        "timestampadd(SECOND, hash(id), TIMESTAMP_NTZ '2050-01-01') AS moment"
    )
    return (
        spark.range(0, 400_000, 1, 4)
        .selectExpr("id", timestamp_expr)
        .selectExpr(*columns)
    )


def make_large_admissions_df(spark):
    return make_large_patients_df(
        spark, "id AS subject_id", "id AS hadm_id", "moment AS admittime"
    )


def assert_next_batch_is_cheap(store, feed, start_query, **next_batch):
    """Drain the inbox, then assert that file I/O for the next batch is under 10% of the store's size."""
    spark = store.spark
    with settings(
        spark, {SMALL_INPUT_BYTES: "200000", "parquet.page.row.count.limit": "1000"}
    ):
        start_query().awaitTermination()
        write_to_inbox(feed, **next_batch)
        io_bytes_before = get_file_io_bytes(spark)
        start_query().awaitTermination()
    assert (
        get_file_io_bytes(spark) - io_bytes_before
        < HadoopFileSystem(spark).size(store.root) / 10
    )


def test_single_patient_updates_large_label_state_incrementally(spark, store, feed):
    make_large_admissions_df(spark).write.parquet(f"{feed.inbox}/admissions/first")
    icd_codes_df = spark.createDataFrame(
        make_arrow_table("d_icd_diagnoses", HOSPITAL_EXAMPLE_TABLES["d_icd_diagnoses"])
    )
    patients_df = materialize(make_large_patients_df(spark, "id AS subject_id"), "test")
    static_tables = Tables(patients=patients_df, d_icd_diagnoses=icd_codes_df)
    assert_next_batch_is_cheap(
        store,
        feed,
        lambda: cohorts.keep_diagnosis_labels(store, feed, static_tables),
        admissions=[(7, 400_000, make_timestamp("01-01"))],
        diagnoses_icd=[(7, 7, "I480", 10)],
    )
    cases_df = store.read(cohorts.DIAGNOSIS_LABELS).filter("target_ecg_afib = 1")
    assert_rows(cases_df, [(7, 400_000, make_timestamp("01-01"), 1)])


def test_single_visit_updates_large_patient_index_incrementally(
    spark, example, store, feed
):
    person_df = materialize(spark.range(0, 2_000_000, 1, 4).toDF("person_id"), "test")
    static_tables = open_tables(spark, example).replacing(person=person_df)
    first_visit, *_, last_visit = OMOP_EXAMPLE_TABLES["visit_occurrence"]
    write_to_inbox(feed, visit_occurrence=[first_visit])
    assert_next_batch_is_cheap(
        store,
        feed,
        lambda: cohorts.keep_patient_index(store, feed, static_tables),
        visit_occurrence=[last_visit],
    )
    person_ids = (
        make_arrow_table("visit_occurrence", [first_visit, last_visit])["person_id"]
        .unique()
        .to_pylist()
    )
    indexed_df = store.read(cohorts.PATIENT_INDEX).filter("index_date IS NOT NULL")
    assert_rows(indexed_df.select("person_id"), zip(person_ids))


def write_large_lab_batch(spark, feed):
    columns = [
        "id AS labevent_id",
        "id AS subject_id",
        f"{RDW} AS itemid",
        "moment AS charttime",
    ]
    lab_events_df = make_large_patients_df(spark, *columns, "double(id) AS valuenum")
    lab_events_df.write.parquet(f"{feed.inbox}/labevents/first")


def test_single_lab_result_updates_large_feature_table_incrementally(
    spark, store, feed
):
    admissions_df = materialize(make_large_admissions_df(spark), "test")
    static_tables = Tables(
        patients=admissions_df.select("subject_id"), admissions=admissions_df
    )
    admit_time = admissions_df.filter("subject_id = 7").first().admittime
    write_large_lab_batch(spark, feed)
    assert_next_batch_is_cheap(
        store,
        feed,
        lambda: labs.keep_lab_features(store, feed, static_tables),
        labevents=[(400_000, 7, RDW, admit_time, 99.0)],
    )
    features_df = (
        store.read(labs.LAB_FEATURES).filter("subject_id IN (7, 8)").drop("charttime")
    )
    assert_rows(features_df, [(7, "RDW", 99.0), (8, "RDW", 8.0)])


def test_single_lab_result_updates_large_early_labs_table_incrementally(
    spark, store, feed
):
    make_large_admissions_df(spark).write.parquet(f"{feed.inbox}/admissions/first")
    admit_time = (
        make_large_admissions_df(spark).filter("subject_id = 7").first().admittime
    )
    write_large_lab_batch(spark, feed)
    assert_next_batch_is_cheap(
        store,
        feed,
        lambda: labs.keep_early_admission_labs(store, feed),
        labevents=[(400_000, 7, WBC, admit_time, 1.0)],
    )
    assert_rows(
        store.read(labs.EARLY_LABS).filter("result_count > 1"),
        [(7, 7, 2, 2, admit_time)],
    )
