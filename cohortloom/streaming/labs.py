"""Streaming jobs for lab results, which often arrive late and are sometimes duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators import features
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import lookup_by_keys, prune_by_ranges
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.temporal import (
    INDEX_DATE,
    aggregate_follow_up,
    find_affected_anchors,
    get_latest_per_group,
    point_in_time_join,
    prune_to_anchor_windows,
)
from cohortloom.plans import hospital
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore, Transaction
from cohortloom.sources.tables import Tables
from cohortloom.streaming.feed import Feed, start_merge_stream, read_once
from cohortloom.study import DEFAULT_STUDY, Study

LAB_RESULTS = "labevents"
LAB_FEATURES = "live_lab_features"
DAILY_DENSITY = "lab_daily_density"
EARLY_LABS = "early_admission_labs"

_FIXED_INDEX = f"{LAB_FEATURES}_index"
_COUNTED_RESULTS = f"{DAILY_DENSITY}_results"
_EARLY_ADMISSIONS = f"{EARLY_LABS}_admissions"
_EARLY_RESULTS = f"{EARLY_LABS}_results"


def _append_new_results(txn: Transaction, table: str, batch_df: DataFrame) -> DataFrame:
    """Append and return the results whose ``labevent_id`` is not already in the table.

    Deduplicates against the table itself, because a duplicate can arrive years later and
    streaming state would have to retain every id indefinitely.
    """
    new_results = batch_df.dropDuplicates(["labevent_id"])
    if table in txn:
        id_ranges = batch_df.select("labevent_id", "labevent_id")
        existing_ids = prune_by_ranges(
            txn.read(table).select("labevent_id"), "labevent_id", id_ranges
        )
        new_results = new_results.join(existing_ids, "labevent_id", "left_anti")
    return txn.append(table, new_results.select(batch_df.columns), "labevent_id")


def keep_lab_results(store: TableStore, feed: Feed) -> StreamingQuery:
    """Append each incoming lab result to a stored table exactly once, without transforming it."""

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _append_new_results(txn, LAB_RESULTS, batch_df)

    return start_merge_stream(
        store, LAB_RESULTS, feed, feed.read(store.spark, "labevents"), merge_batch
    )


def keep_lab_features(
    store: TableStore, feed: Feed, static: Tables, study: Study = DEFAULT_STUDY
) -> StreamingQuery:
    """Maintain the latest lab features of a fixed cohort, by event time rather than arrival time.

    The cohort index is persisted on the first run and reused afterwards. Each value is stored
    with its ``charttime`` so that it can be compared with results that arrive later.
    """
    if _FIXED_INDEX not in store:
        store.replace(
            _FIXED_INDEX, hospital.build_admission_index(static).orderBy("subject_id")
        )
    cohort_index = store.read(_FIXED_INDEX)
    feature_keys = ["subject_id", FEATURE_NAME]
    lab_name = F.coalesce(
        *[F.when(F.col("itemid") == lab.itemid, lab.name) for lab in study.labs]
    )
    results = features.filter_panel_results(
        feed.read(store.spark, "labevents"), study.labs
    ).select(
        "subject_id",
        lab_name.alias(FEATURE_NAME),
        F.col("valuenum").alias(FEATURE_VALUE),
        "charttime",
    )

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_index = lookup_by_keys(
            cohort_index, batch_df.select("subject_id").distinct()
        )
        in_window = point_in_time_join(
            batch_df, batch_index, "subject_id", "charttime", study.lookback_days
        )
        candidates = materialize_if_costly(in_window.drop(INDEX_DATE), "results")
        if LAB_FEATURES in txn:
            existing = lookup_by_keys(
                txn.read(LAB_FEATURES), candidates.select(feature_keys).distinct()
            )
            candidates = union_all([candidates, existing])
        latest_features = get_latest_per_group(
            candidates, feature_keys, ["charttime", FEATURE_VALUE]
        )
        txn.upsert(LAB_FEATURES, latest_features, feature_keys)

    return start_merge_stream(store, LAB_FEATURES, feed, results, merge_batch)


def keep_daily_density(store: TableStore, feed: Feed) -> StreamingQuery:
    """Maintain result counts and the mean, min and max value per lab test and chart date."""
    results = feed.read(store.spark, "labevents").filter(F.col("charttime").isNotNull())
    group_keys = ["itemid", "chart_date"]

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        value = F.col("valuenum")
        daily_stats = (
            _append_new_results(txn, _COUNTED_RESULTS, batch_df)
            .groupBy("itemid", F.col("charttime").cast("date").alias("chart_date"))
            .agg(
                F.count("*").alias("result_count"),
                F.count(value).alias("value_count"),
                F.avg(value).alias("mean_value"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
            )
        )
        if DAILY_DENSITY in txn:
            existing_stats = txn.read(DAILY_DENSITY).join(
                daily_stats, group_keys, "left_semi"
            )
            value_sum = F.sum(F.col("mean_value") * F.col("value_count"))
            daily_stats = (
                union_all([existing_stats, daily_stats])
                .groupBy(group_keys)
                .agg(
                    F.sum("result_count").alias("result_count"),
                    F.sum("value_count").alias("value_count"),
                    F.try_divide(value_sum, F.sum("value_count")).alias("mean_value"),
                    F.min("min_value").alias("min_value"),
                    F.max("max_value").alias("max_value"),
                )
            )
        txn.upsert(DAILY_DENSITY, daily_stats, group_keys)

    stream = results.select("labevent_id", "itemid", "charttime", "valuenum")
    return start_merge_stream(store, DAILY_DENSITY, feed, stream, merge_batch)


def keep_early_admission_labs(
    store: TableStore, feed: Feed, days: int = 2
) -> StreamingQuery:
    """Maintain the patient's result and test counts for the first ``days`` days of each admission.

    Admissions and results can arrive in either order. Both are persisted, and each micro-batch
    recomputes the counts for admissions that are new or affected by a new result.
    """
    spark = store.spark
    admissions = feed.read(spark, "admissions").select(
        "hadm_id", "subject_id", F.col("admittime").alias(INDEX_DATE)
    )
    results = feed.read(spark, "labevents").filter(F.col("charttime").isNotNull())
    results = results.select("labevent_id", "subject_id", "itemid", "charttime")

    def merge_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_admissions = batch_df.filter(F.col("hadm_id").isNotNull()).select(
            admissions.columns
        )
        batch_results = batch_df.filter(F.col("hadm_id").isNull()).select(
            results.columns
        )
        existing_admissions = (
            txn.read(_EARLY_ADMISSIONS) if _EARLY_ADMISSIONS in txn else None
        )
        with read_once(batch_df):
            new_admissions, new_results = run_concurrently(
                spark,
                [
                    lambda: txn.append(_EARLY_ADMISSIONS, batch_admissions, INDEX_DATE),
                    lambda: _append_new_results(txn, _EARLY_RESULTS, batch_results),
                ],
            )
        to_recompute = new_admissions
        if existing_admissions is not None:
            affected = find_affected_anchors(
                existing_admissions, new_results, "subject_id", "charttime", days
            )
            to_recompute = materialize(
                union_all([new_admissions, affected]), "admissions"
            )
        history = prune_to_anchor_windows(
            txn.read(_EARLY_RESULTS), "charttime", to_recompute, days_after=days
        )
        counts = aggregate_follow_up(
            to_recompute, history, "subject_id", "charttime", "itemid", days
        ).select(
            "hadm_id",
            "subject_id",
            F.col("event_count").alias("result_count"),
            F.col("kind_count").alias("test_count"),
            F.col("first_time").alias("first_charttime"),
        )
        txn.upsert(EARLY_LABS, counts, ["hadm_id"])

    return start_merge_stream(
        store, EARLY_LABS, feed, union_all([admissions, results]), merge_batch
    )
