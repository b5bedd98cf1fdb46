"""Test propensity scoring, matching and raking against person-level reference calculations."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortloom import Tables, TableStore, open_tables
from cohortloom.models import balancing
from cohortloom.operators.frames import create_local_dataframe
from cohortloom.plans import omop
from tests.support import (
    assert_rows,
    data_dir,
    fit_reference_logistic_regression,
    run_sql,
)


def with_log_odds(members):
    *weights, intercept = fit_reference_logistic_regression(
        members[["age", "female"]], members.cohort == "omop"
    )
    return members.assign(log_odds=members[["age", "female"]] @ weights + intercept)


@pytest.fixture(scope="module")
def members():
    return with_log_odds(run_sql(data_dir("sf0.01"), "FROM $comparable_members").df())


def assert_nearest_matching(members, pairs):
    omop_scores, extract_scores = (
        members[members.cohort == cohort].set_index("member_id").log_odds
        for cohort in ("omop", "extract")
    )
    caliper = 0.2 * members.log_odds.std()
    matched_ids = [pair.subject_id for pair in pairs if pair.subject_id is not None]
    assert sorted(pair.person_id for pair in pairs) == sorted(omop_scores.index)
    assert len(set(matched_ids)) == len(matched_ids)
    unmatched_scores = extract_scores.drop(matched_ids).to_numpy()
    for pair in pairs:
        log_odds = omop_scores[pair.person_id]
        min_unmatched_distance = np.abs(unmatched_scores - log_odds).min(initial=np.inf)
        assert pair.propensity == pytest.approx(1 / (1 + np.exp(-log_odds)))
        if pair.subject_id is None:
            assert pair.distance is None and min_unmatched_distance > caliper
        else:
            assert pair.distance == pytest.approx(
                abs(log_odds - extract_scores[pair.subject_id]), abs=1e-9
            )
            assert pair.distance <= min(caliper, min_unmatched_distance) + 1e-9


def test_propensity_scores_match_maximum_likelihood_fit(spark, members):
    scored = balancing.cohort_propensity_scores(spark, data_dir("sf0.01")).toPandas()
    joined = members.merge(
        scored, on=["cohort", "member_id", "age", "female"], validate="1:1"
    )
    assert len(joined) == len(members) == len(scored)
    assert list(joined.propensity) == pytest.approx(
        list(1 / (1 + np.exp(-joined.log_odds))), rel=1e-9
    )


def test_matching_selects_nearest_neighbors_and_improves_balance(
    spark, members, tmp_path
):
    pairs_df = balancing.propensity_matched_cohort(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    assert_nearest_matching(members, pairs_df.collect())
    balance = TableStore(spark, tmp_path).read(balancing.MATCHING_BALANCE).collect()
    assert_rows(balancing.matching_balance(spark, data_dir("sf0.01")), balance)
    (age_balance,), matched = [
        row for row in balance if row[0] == "age"
    ], pairs_df.dropna().toPandas()
    members_by_id = members.set_index(["cohort", "member_id"])
    omop_members = members_by_id.loc["omop"]
    extract_members = members_by_id.loc["extract"]
    omop_ages = omop_members.age[matched.person_id]
    extract_ages = extract_members.age[matched.subject_id]
    std_difference = (omop_ages.mean() - extract_ages.mean()) / np.sqrt(
        (omop_ages.var() + extract_ages.var()) / 2
    )
    assert (age_balance.omop_n, age_balance.extract_n, age_balance.pair_count) == (
        len(omop_members),
        len(extract_members),
        len(matched),
    )
    assert age_balance.before_omop_mean == pytest.approx(omop_members.age.mean())
    assert age_balance[-5:] == pytest.approx(
        (
            omop_ages.mean(),
            omop_ages.std(),
            extract_ages.mean(),
            extract_ages.std(),
            std_difference,
        )
    )
    assert abs(age_balance.after_std_difference) < abs(
        age_balance.before_std_difference
    )


@pytest.mark.parametrize(
    "query",
    [
        balancing.cohort_propensity_scores,
        balancing.propensity_matched_cohort,
        balancing.matching_balance,
    ],
)
def test_matching_does_not_require_billed_diagnoses_or_lab_results(
    spark, example, query
):
    tables = open_tables(spark, example)
    required_tables = {*omop.INPUT_COLUMNS, "patients", "admissions"} - {"measurement"}
    assert query(
        spark, Tables(**{name: tables[name] for name in required_tables})
    ).collect()


def test_matched_cohort_comparison_uses_only_matched_pairs(spark):
    input_dir = data_dir("sf0.001")
    pairs = balancing.propensity_matched_cohort(spark, input_dir).dropna().toPandas()
    report = balancing.matched_cohort_comparison(spark, input_dir).collect()
    rows_by_variable = {row.variable_name: row for row in report}
    assert len(rows_by_variable) == 7
    assert (
        rows_by_variable["age"].omop_n
        == rows_by_variable["age"].extract_n
        == len(pairs)
    )
    for cohort, join_key, query_name in [
        ("omop", "person_id", "omop_lookback_lab_matrix"),
        ("extract", "subject_id", "lab_feature_matrix"),
    ]:
        matched = (
            run_sql(input_dir, f"FROM ${query_name}").df().merge(pairs, on=join_key)
        )
        for variable, column in (
            ("RDW", "rdw"),
            ("target_ecg_afib", "target_ecg_afib"),
        ):
            assert rows_by_variable[variable][f"{cohort}_mean"] == pytest.approx(
                matched[column].mean()
            )


def test_small_candidate_pool_leaves_persons_unmatched(spark):
    rng = np.random.default_rng(4)
    rows = [
        ("omop", n, int(rng.choice([60, 60, rng.integers(40, 80)])), n % 2)
        for n in range(300)
    ]
    rows += [
        ("extract", n, int(rng.integers(20, 70)), int(n % 3 == 0)) for n in range(200)
    ]
    members_df = create_local_dataframe(
        spark, rows, "cohort string, member_id bigint, age int, female int"
    )
    pairs = balancing.match_members(members_df, seed=1).collect()
    assert 0 < sum(pair.subject_id is None for pair in pairs) < 300
    assert_nearest_matching(with_log_odds(members_df.toPandas()), pairs)


strata = st.lists(st.tuples(st.integers(0, 20), st.integers(1, 4)), max_size=8)


@given(strata, strata.map(sorted), st.integers(0, 5))
def test_allocation_prefers_nearest_stratum_with_remaining_capacity(
    targets, candidates, caliper
):
    unmatched_counts = [size for _, size in targets]
    capacities = [size for _, size in candidates]
    max_distances = [0] * len(targets)
    for target_index, candidate_index, pair_count in balancing.allocate_nearest(
        targets, candidates, caliper
    ):
        unmatched_counts[target_index] -= pair_count
        capacities[candidate_index] -= pair_count
        max_distances[target_index] = abs(
            targets[target_index][0] - candidates[candidate_index][0]
        )
    assert (
        min(unmatched_counts + capacities, default=0) >= 0
        and max(max_distances, default=0) <= caliper
    )
    for (score, _), unmatched_count, max_distance in zip(
        targets, unmatched_counts, max_distances
    ):
        nearest_distance = min(
            (abs(score - s) for (s, _), n in zip(candidates, capacities) if n),
            default=np.inf,
        )
        assert (
            nearest_distance > caliper
            if unmatched_count
            else nearest_distance >= max_distance
        )


def test_stratum_level_raking_matches_patient_level_raking(spark, members):
    members = members.assign(age=members.age // 10)
    target = members[members.cohort == "omop"]
    patients = members[members.cohort == "extract"]
    weights = patients.age * 0 + 1.0
    for _ in range(1000):
        previous_weights = weights
        for column in ("age", "female", "label"):
            target_totals = patients[column].map(
                target[column].value_counts(normalize=True)
            ) * len(patients)
            weights = (
                weights
                * target_totals
                / weights.groupby(patients[column]).transform("sum")
            ).fillna(0)
        if (weights - previous_weights).abs().max() <= 1e-10:
            break
    actual_weights = dict(
        balancing.cohort_raking_weights(spark, data_dir("sf0.01")).collect()
    )
    assert actual_weights == pytest.approx(
        dict(zip(patients.member_id, weights)), abs=1e-9
    )
