"""Test models against a reference logistic regression and check their out-of-sample accuracy."""

import numpy as np
import pandas as pd
import pytest

from cohortloom import Study, TableStore
from cohortloom.models import labs, logistic, selection, sparse
from cohortloom.operators.frames import create_local_dataframe
from tests.support import (
    auc_by_ranks,
    data_dir,
    fit_reference_logistic_regression,
    run_sql,
)

STUDY = Study()
LAB_COLUMNS = list(STUDY.lab_columns.values())
TERMS = [*STUDY.lab_columns, "intercept"]
MATRIX_SCHEMA = ", ".join(
    [f"{STUDY.label} int", *[f"{lab} double" for lab in LAB_COLUMNS]]
)
CELL_SCHEMA = "person_id bigint, feature_name string, feature_value double"


@pytest.fixture(scope="module")
def matrices():
    folder = data_dir("sf0.01")
    query_names = {"omop": "omop_lookback_lab_matrix", "extract": "lab_feature_matrix"}
    return {
        cohort: run_sql(folder, f"FROM ${name}").df()
        for cohort, name in query_names.items()
    }


def standardize_labs(matrix_df, reference_df):
    return (
        (matrix_df[LAB_COLUMNS] - reference_df[LAB_COLUMNS].mean())
        / reference_df[LAB_COLUMNS].std()
    ).fillna(0)


def best_single_feature_auc(features: pd.DataFrame, labels) -> float:
    return max(
        abs(auc_by_ranks(features[name], labels) - 0.5) + 0.5 for name in features
    )


def test_lab_models_match_maximum_likelihood_reference(spark, matrices):
    model_df = labs.lab_outcome_model(spark, data_dir("sf0.01")).toPandas()
    assert len(model_df) == 10
    for cohort, matrix_df in matrices.items():
        terms_df = model_df[model_df.cohort == cohort].set_index("term").loc[TERMS]
        expected = fit_reference_logistic_regression(
            standardize_labs(matrix_df, matrix_df), matrix_df[STUDY.label]
        )
        assert list(terms_df.coefficient) == pytest.approx(expected, abs=1e-8)
        assert list(terms_df.lab_mean[:4]) == pytest.approx(
            list(matrix_df[LAB_COLUMNS].mean())
        )
        assert list(terms_df.lab_sd[:4]) == pytest.approx(
            list(matrix_df[LAB_COLUMNS].std())
        )


def test_validation_scores_both_cohorts_with_omop_trained_model(spark, matrices):
    train_df = matrices["omop"]
    *weights, intercept = fit_reference_logistic_regression(
        standardize_labs(train_df, train_df), train_df[STUDY.label]
    )
    report = labs.portable_model_validation(spark, data_dir("sf0.01")).collect()
    assert {row.cohort for row in report} == set(matrices)
    for cohort, *metrics in report:
        labels = matrices[cohort][STUDY.label]
        log_odds = (standardize_labs(matrices[cohort], train_df) * weights).sum(
            axis=1
        ) + intercept
        scores = 1 / (1 + np.exp(-log_odds))
        brier = ((scores - labels) ** 2).mean()
        auc = auc_by_ranks(scores, labels)
        assert metrics == pytest.approx(
            [len(labels), labels.sum(), scores.mean(), brier, auc]
        )


@pytest.mark.parametrize("labels", [[0, 1, 0, 1, 1], [0, 0, 1, 1, 1], [1] * 5], ids=str)
def test_fit_handles_constant_null_and_duplicate_labs(spark, labels):
    rows = [(label, 0.1, None, float(n), float(n)) for n, label in enumerate(labels)]
    matrix_df = create_local_dataframe(spark, rows, MATRIX_SCHEMA)
    model = labs.fit_lab_model(matrix_df, STUDY)
    assert [term.coefficient for term in model[:2]] == [0, 0]
    scores = [score for (score,) in matrix_df.select(labs.risk(model, STUDY)).collect()]
    assert sum(scores) == pytest.approx(sum(labels), abs=1e-3)


@pytest.mark.parametrize("passes", [2, 100])
def test_stored_model_records_convergence_status(spark, tmp_path, monkeypatch, passes):
    monkeypatch.setattr(logistic, "_MAX_PASSES", passes)
    labs.portable_risk_scores(spark, data_dir("sf0.001"), str(tmp_path))
    model = labs.model_from_dataframe(
        TableStore(spark, tmp_path).read(labs.PORTABLE_MODEL)
    )
    assert {term.converged for term in model} == {passes == 100}


def test_fit_converges_with_extreme_sentinel_values(spark):
    # With this seed, undamped Newton steps overshoot and diverge.
    rng = np.random.default_rng(22)
    labs_df = pd.DataFrame(rng.normal(20, 3, (120, 4)), columns=LAB_COLUMNS)
    labels = (rng.random(120) < 1 / (1 + np.exp(2.5 - (labs_df.rdw - 20) / 2))).astype(
        int
    )
    for name in LAB_COLUMNS:
        labs_df.loc[rng.integers(0, 120, 2), name] = rng.choice([999999, -999, 3000], 2)
    rows = [
        (label, *row) for label, row in zip(labels, labs_df.itertuples(index=False))
    ]
    model = labs.fit_lab_model(
        create_local_dataframe(spark, rows, MATRIX_SCHEMA), STUDY
    )
    design_matrix = standardize_labs(labs_df, labs_df).assign(intercept=1)
    risk = (1 + np.tanh(design_matrix @ [term.coefficient for term in model] / 2)) / 2
    assert list(design_matrix.T @ (labels - risk)) == pytest.approx([0] * 5, abs=1e-7)


def test_portable_model_auc_is_at_least_best_single_lab_on_external_cohort(
    spark, matrices, tmp_path
):
    scores_df = labs.portable_risk_scores(
        spark, data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    patients_df = matrices["extract"].merge(
        scores_df, on=["subject_id", STUDY.label], validate="1:1"
    )
    assert len(patients_df) == len(scores_df) == len(matrices["extract"])
    assert patients_df.score.between(0, 1).all()
    labs_df = patients_df[LAB_COLUMNS]
    labels = patients_df[STUDY.label]
    imputed_df = labs_df.fillna(labs_df.mean())
    assert auc_by_ranks(patients_df.score, labels) >= best_single_feature_auc(
        imputed_df, labels
    )
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert snapshot.names == [labs.PORTABLE_MODEL, labs.PORTABLE_SCORES]


def test_held_out_auc_is_at_least_best_single_feature(spark, tmp_path):
    folder = data_dir("sf0.01")
    scores_df = sparse.omop_outcome_scores(spark, folder, str(tmp_path)).toPandas()
    scores_df = scores_df.set_index("person_id")
    tall_df = run_sql(folder, "FROM $omop_matrix_build").df()
    assert sorted(scores_df.index) == sorted(tall_df.person_id.unique())
    wide_df = tall_df.pivot_table("feature_value", "person_id", "feature_name").reindex(
        scores_df.index
    )
    imputed_df = wide_df.fillna(
        {c: 0 if c.startswith("condition_") else wide_df[c].mean() for c in wide_df}
    )
    auc = auc_by_ranks(scores_df.score, scores_df[STUDY.label])
    assert auc >= best_single_feature_auc(imputed_df, scores_df[STUDY.label])
    assert scores_df.fold.value_counts(normalize=True).between(0.1, 0.3).all()

    snapshot = TableStore(spark, tmp_path).snapshot()
    assert snapshot.notes(sparse.OUTCOME_MODEL)["held_out_auc"] == pytest.approx(auc)
    assert snapshot.notes(sparse.OUTCOME_MODEL)["converged"]
    assert {
        row.feature_name for row in snapshot.read(sparse.OUTCOME_MODEL).collect()
    } >= set(wide_df)


def make_sparse_matrix(spark, labels, features):
    cells = [
        (person_id, name, float(value))
        for name, values in features.items()
        for person_id, value in enumerate(values)
        if not np.isnan(value)
    ]
    persons_df = create_local_dataframe(
        spark, enumerate(map(int, labels)), "person_id bigint, label int"
    )
    return sparse.SparseMatrix.build(
        persons_df, create_local_dataframe(spark, cells, CELL_SCHEMA), seed=1
    )


def test_cross_validation_does_not_leak_held_out_data(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 60)
    values = rng.normal(10, 1, 60)

    def compute_scores():
        scores_df, _ = sparse.cross_validate(
            make_sparse_matrix(spark, labels, {"lab": values})
        )
        return scores_df.toPandas().set_index("person_id").sort_index()

    baseline_df = compute_scores()
    labels[0], values[0] = 1 - labels[0], 500
    score_diff = (compute_scores().score - baseline_df.score).abs()[1:]
    same_fold = baseline_df.fold[1:] == baseline_df.fold[0]
    assert score_diff[same_fold].max() < 1e-9 < score_diff[~same_fold].min()


def test_selection_prefers_weak_independent_feature_over_redundant_feature(spark):
    rng = np.random.default_rng(1)
    strong, weak, noise = rng.normal(size=(3, 2000))
    labels = rng.random(2000) < 1 / (1 + np.exp(-1.5 * strong + 0.7 * weak))
    features = {
        "strong": 50 + strong,
        "strong, again": 50 + strong + rng.normal(0, 0.3, 2000),
        "weak": np.where(rng.random(2000) < 0.3, np.nan, 20 + weak),
        "noise": noise,
        "constant": np.full(2000, 0.1),
    }
    first, second = selection.forward_selection(
        make_sparse_matrix(spark, labels, features), 2
    ).collect()
    assert (first.feature_name, second.feature_name) == ("strong", "weak")
    assert first.coefficient > 0 > second.coefficient
    assert second.person_count == (~np.isnan(features["weak"])).sum()
    assert (
        second.auc > first.auc == pytest.approx(auc_by_ranks(strong, labels), abs=1e-4)
    )


def test_selection_finds_all_four_panel_labs(spark):
    selected = selection.informative_lab_selection(spark, data_dir("sf0.1")).collect()
    assert {row.feature_name for row in selected} == {
        f"measurement_{n}" for n in STUDY.lab_columns
    }
