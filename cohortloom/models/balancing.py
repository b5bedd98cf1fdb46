"""Balance the hospital cohort against the OMOP cohort by propensity score matching or raking.

Members with the same age, gender and label are interchangeable here, so Spark aggregates both
cohorts to stratum counts: a few hundred rows regardless of the number of patients. Pair allocations
and weights are computed from those counts on the driver, then joined back to individual members.
"""

from __future__ import annotations

import heapq
import logging
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.chance import seeded_hash
from cohortloom.functions.demographics import (
    HOSPITAL_GENDERS,
    OMOP_GENDERS,
    age_at_index,
    decade,
    female,
)
from cohortloom.functions.statistics import moments, sigmoid, standardized_difference
from cohortloom.models.logistic import fit_logistic_to_counts
from cohortloom.operators import cohorts
from cohortloom.operators.frames import (
    collect_bounded,
    create_local_dataframe,
    explode_rows,
    union_all,
)
from cohortloom.operators.ranks import add_random_position
from cohortloom.operators.sizing import materialize_if_costly
from cohortloom.operators.summary import compare_cohort_variables
from cohortloom.plans import hospital, omop
from cohortloom.scratch import materialize
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, Tables, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

MATCHED_PAIRS = "matched_pairs"
MATCHING_BALANCE = "matching_balance"

OMOP, EXTRACT = _COHORTS = "omop", "extract"
MAX_STRATA = 100_000
_COVARIATES = ["age", "female"]


def comparable_members(
    tables: Tables, study: Study, labelled: bool = False
) -> DataFrame:
    """Return ``cohort``, ``member_id``, ``age`` and ``female`` for all eligible members.

    Eligible members have an index date, a recognized gender value and, in the hospital cohort, a
    non-negative age. Billed diagnoses are read, and a ``label`` column added, only when
    ``labelled`` is true.
    """
    persons = omop.build_person_attributes(
        tables, omop.build_listed_index(tables, study), study
    )
    index, label_columns = hospital.build_admission_index(tables), []
    if labelled:
        index, label_columns = hospital.labelled(tables, index, [study.outcome]), [
            study.label
        ]
    patients = index.join(
        cohorts.select_demographics(tables["patients"]).filter("age >= 0"), "subject_id"
    )
    cohort_dfs = [
        persons.select(
            F.lit(OMOP),
            "person_id",
            age_at_index(),
            female(OMOP_GENDERS),
            *label_columns,
        ),
        patients.select(
            F.lit(EXTRACT),
            "subject_id",
            "age",
            female(HOSPITAL_GENDERS),
            *label_columns,
        ),
    ]
    members = union_all(
        df.toDF("cohort", "member_id", *_COVARIATES, *label_columns)
        for df in cohort_dfs
    )
    return members.withColumnRenamed(study.label, "label").dropna()


def _collect_strata(members: DataFrame, columns: Sequence[str]) -> list[Row]:
    sizes = members.groupBy("cohort", *columns).agg(F.count("*").alias("size"))
    return sorted(collect_bounded(sizes, MAX_STRATA, f"strata of {', '.join(columns)}"))


def _fit_propensity_model(strata: list[Row]) -> tuple[Column, np.ndarray]:
    """Fit the log odds of OMOP membership, returning a Column expression and per-stratum values."""
    data = np.array(
        [(s.age, s.female, s.cohort == OMOP, s.size) for s in strata]
    ).reshape(-1, 4)
    features = data[:, :2]
    model = fit_logistic_to_counts(features, data[:, 2], data[:, 3])
    return (
        model.log_odds([F.col(c) for c in _COVARIATES]),
        model.intercept + features @ model.coefficients,
    )


def cohort_propensity_scores(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each member's probability of being in the OMOP cohort from age and gender."""
    members = materialize(
        comparable_members(open_tables(spark, source), study), "members"
    )
    log_odds, _ = _fit_propensity_model(_collect_strata(members, _COVARIATES))
    return members.withColumn("propensity", sigmoid(log_odds))


def allocate_nearest(
    targets: Sequence[tuple[float, int]],
    controls: Sequence[tuple[float, int]],
    caliper: float,
) -> Iterator[tuple[int, int, int]]:
    """Run greedy nearest-neighbor matching between strata given as (score, size) tuples.

    ``controls`` must be sorted by score. Yields (target index, control index, pair count) in order
    of increasing distance.
    """
    unmatched = [size for _, size in targets]
    available = [size for _, size in controls]
    heap: list[tuple[float, int, int, int]] = []

    def push_candidate(target_idx: int, control_idx: int, direction: int) -> None:
        if 0 <= control_idx < len(controls):
            distance = abs(targets[target_idx][0] - controls[control_idx][0])
            if distance <= caliper:
                heapq.heappush(heap, (distance, target_idx, control_idx, direction))

    for target_idx, (score, _) in enumerate(targets):
        insertion_idx = bisect_left(controls, score, key=lambda stratum: stratum[0])
        push_candidate(target_idx, insertion_idx, 1)
        push_candidate(target_idx, insertion_idx - 1, -1)
    while heap:
        _, target_idx, control_idx, direction = heapq.heappop(heap)
        if n_pairs := min(unmatched[target_idx], available[control_idx]):
            unmatched[target_idx] -= n_pairs
            available[control_idx] -= n_pairs
            yield target_idx, control_idx, n_pairs
        if unmatched[target_idx]:
            push_candidate(target_idx, control_idx + direction, direction)


def _assign_pair_numbers(
    spark: SparkSession, strata: list[Row], scores: np.ndarray, caliper_sds: float
) -> DataFrame:
    """Build each stratum's ``runs``: ranges of member positions and their first pair numbers."""
    sizes = np.array([stratum.size for stratum in strata])
    score_sd = math.sqrt(np.cov(scores, fweights=sizes)) if sizes.sum() > 1 else 0.0
    targets, controls = (
        [i for i in np.argsort(scores, kind="stable") if strata[i].cohort == cohort]
        for cohort in (OMOP, EXTRACT)
    )
    scored_strata = (
        [(scores[i], strata[i].size) for i in indices]
        for indices in (targets, controls)
    )
    runs: list[list[dict]] = [[] for _ in strata]
    first_pair = 0
    for target_idx, control_idx, n_pairs in allocate_nearest(
        *scored_strata, caliper_sds * score_sd
    ):
        for stratum_runs in (runs[targets[target_idx]], runs[controls[control_idx]]):
            start = stratum_runs[-1]["stop"] if stratum_runs else 0
            stratum_runs.append(
                {"start": start, "stop": start + n_pairs, "first_pair": first_pair}
            )
        first_pair += n_pairs
    return create_local_dataframe(
        spark,
        [
            (s.cohort, s.age, s.female, stratum_runs)
            for s, stratum_runs in zip(strata, runs)
        ],
        "cohort string, age int, female int, "
        "runs array<struct<start: bigint, stop: bigint, first_pair: bigint>>",
    )


def match_members(members: DataFrame, seed: int, caliper_sds: float = 0.2) -> DataFrame:
    """Match each OMOP member to the nearest hospital member within the caliper.

    Matching is without replacement. Distance is the absolute difference in propensity log odds,
    and the caliper is ``caliper_sds`` standard deviations of the log odds. Each member gets a
    random position within their stratum, which maps to a pair number; grouping by that number
    forms the pairs.
    """
    spark = members.sparkSession
    stratum_keys = ["cohort", *_COVARIATES]
    strata = _collect_strata(members, _COVARIATES)
    log_odds, scores = _fit_propensity_model(strata)
    runs = F.broadcast(_assign_pair_numbers(spark, strata, scores, caliper_sds))
    position = F.col("position")
    run = F.get(F.filter("runs", lambda run: position < run["stop"]), 0)
    numbered_members = (
        add_random_position(
            members, stratum_keys, "member_id", seeded_hash("member_id", seed)
        )
        .join(runs, stratum_keys)
        .withColumn("run", run)
        .withColumn("pair", F.col("run.first_pair") + position - F.col("run.start"))
    )
    is_omop = F.col("cohort") == OMOP
    is_paired = F.col("pair").isNotNull()

    def get_omop_value(value: Column) -> Column:
        return F.max(F.when(is_omop, value))

    def get_hospital_value(value: Column) -> Column:
        return F.max(F.when(~is_omop, value))

    # Give each unmatched OMOP member their own group to avoid skew on the null pair key.
    return (
        numbered_members.filter(is_omop | is_paired)
        .groupBy("pair", F.when(~is_paired, F.col("member_id")).alias("alone"))
        .agg(
            get_omop_value(F.col("member_id")).alias("person_id"),
            sigmoid(get_omop_value(log_odds)).alias("propensity"),
            get_hospital_value(F.col("member_id")).alias("subject_id"),
            F.abs(get_omop_value(log_odds) - get_hospital_value(log_odds)).alias(
                "distance"
            ),
        )
        .drop("pair", "alone")
    )


def covariate_balance(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summarize age and gender by cohort before and after matching, with standardized differences."""
    pair_members = explode_rows(
        {"cohort": cohort, "member_id": F.col(key), "matched": True}
        for cohort, key in ((OMOP, "person_id"), (EXTRACT, "subject_id"))
    )
    matched = pairs.filter(F.col("subject_id").isNotNull()).select(pair_members)
    stage_filters = {"before": F.lit(True), "after": F.col("matched")}
    stats = members.join(matched, ["cohort", "member_id"], "left").agg(
        *[
            agg_expr
            for name, (stage, in_stage), cohort in product(
                _COVARIATES, stage_filters.items(), _COHORTS
            )
            for agg_expr in moments(
                F.when(in_stage & (F.col("cohort") == cohort), F.col(name)),
                f"{name}_{stage}_{cohort}_",
            )
        ]
    )

    def build_stage_columns(name: str, stage: str) -> dict[str, Column]:
        columns = [
            "_".join(parts) for parts in product([stage], _COHORTS, ["mean", "sd"])
        ]
        difference = standardized_difference(
            *[f"{name}_{stage}_{cohort}_" for cohort in _COHORTS]
        )
        return {c: F.col(f"{name}_{c}") for c in columns} | {
            f"{stage}_std_difference": difference
        }

    return stats.select(
        explode_rows(
            {
                "variable_name": name,
                **{
                    f"{cohort}_n": F.col(f"{name}_before_{cohort}_n")
                    for cohort in _COHORTS
                },
                **build_stage_columns(name, "before"),
                "pair_count": F.col(f"{name}_after_{OMOP}_n"),
                **build_stage_columns(name, "after"),
            }
            for name in _COVARIATES
        )
    )


def propensity_matched_cohort(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Propensity-match OMOP persons to hospital patients and write the pairs and balance tables."""
    members = materialize(
        comparable_members(open_tables(spark, source), study), "members"
    )
    with TableStore(spark, out_dir).update() as update:
        pairs = update.replace(MATCHED_PAIRS, match_members(members, study.seed))
        balance = update.replace(MATCHING_BALANCE, covariate_balance(members, pairs))
    for row in balance.select(
        "variable_name", balance.colRegex("`.*std_difference`")
    ).collect():
        log.info("standardised difference in %s: %s before matching, %s after", *row)
    return pairs


def matching_balance(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report age and gender balance between the cohorts before and after propensity matching."""
    members = materialize(
        comparable_members(open_tables(spark, source), study), "members"
    )
    return covariate_balance(members, match_members(members, study.seed))


def matched_cohort_comparison(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare outcome and labs between the matched cohorts, using equivalent lookback windows.

    Remaining differences are not explained by age or gender; both are included as a balance check.
    """
    tables = open_tables(spark, source)
    members = materialize(comparable_members(tables, study), "members")
    pairs = materialize(match_members(members, study.seed).dropna(), "pairs")

    def get_matched_features(
        cohort: str, join_key: str, matrix: DataFrame
    ) -> DataFrame:
        cohort_members = members.filter(F.col("cohort") == cohort).withColumnRenamed(
            "member_id", join_key
        )
        return cohort_members.join(pairs, join_key, "left_semi").join(matrix, join_key)

    return compare_cohort_variables(
        get_matched_features(
            OMOP, "person_id", omop.omop_lookback_lab_matrix(spark, tables, study)
        ),
        get_matched_features(
            EXTRACT, "subject_id", hospital.lab_feature_matrix(spark, tables, study)
        ),
        {name: name for name in (*_COVARIATES, study.label)} | study.lab_columns,
    )


def rake(
    categories: np.ndarray,
    sizes: np.ndarray,
    target_sizes: np.ndarray,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> np.ndarray:
    """Compute stratum weights that match the target marginals by iterative proportional fitting.

    ``categories`` has one row per stratum and one column per variable. ``sizes`` and
    ``target_sizes`` are the stratum counts in the cohort being weighted and in the target cohort.
    """
    margins = []
    for variable in categories.T:
        codes = np.unique(variable, return_inverse=True)[1]
        target_proportions = np.bincount(codes, target_sizes) / target_sizes.sum()
        margins.append((codes, target_proportions * sizes.sum()))
    weights = (sizes > 0).astype(float)
    for _ in range(max_iterations):
        previous_weights = weights
        for codes, target_totals in margins:
            totals = np.bincount(codes, weights * sizes)[codes]
            normalized = np.divide(
                weights, totals, out=np.zeros_like(weights), where=totals > 0
            )
            weights = normalized * target_totals[codes]
        if np.abs(weights - previous_weights).max() <= tolerance:
            break
    return weights


def cohort_raking_weights(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute weights that rake the hospital cohort to the OMOP age, gender and outcome marginals.

    Weights are null if the OMOP cohort is empty.
    """
    members = comparable_members(open_tables(spark, source), study, labelled=True)
    members = materialize_if_costly(
        members.withColumn("age", decade(F.col("age"))), "members"
    )
    variables = [*_COVARIATES, "label"]
    strata = _collect_strata(members, variables)
    categories = [[stratum[name] for name in variables] for stratum in strata]
    sizes = np.array([s.size if s.cohort == EXTRACT else 0 for s in strata])
    target_sizes = np.array([s.size if s.cohort == OMOP else 0 for s in strata])
    weights = (
        rake(np.array(categories), sizes, target_sizes) if target_sizes.any() else []
    )
    stratum_weights = create_local_dataframe(
        spark,
        [
            (*values, weight)
            for values, weight, size in zip(categories, weights, sizes)
            if size
        ],
        "age int, female int, label int, weight double",
    )
    return (
        members.filter(F.col("cohort") == EXTRACT)
        .join(F.broadcast(stratum_weights), variables, "left")
        .select(F.col("member_id").alias("subject_id"), "weight")
    )
