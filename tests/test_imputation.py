"""Test lab imputation against a row-by-row expectation-maximisation (EM) reference."""

import numpy as np
import pytest

from cohortloom import Study, TableStore
from cohortloom.models import imputation
from cohortloom.plans import stages
from tests.examples import HOSPITAL_EXAMPLE_TABLES
from tests.support import data_dir, run_sql

COLUMNS = ["age", *Study().lab_columns.values()]


def impute_row_by_row(values):
    mean = np.nanmean(values, axis=0)
    covariance = np.diag(np.nanvar(values, axis=0))
    for _ in range(300):
        imputed = values.copy()
        residual_cov_sum = np.zeros_like(covariance)
        for row in imputed:
            missing, observed = np.isnan(row), ~np.isnan(row)
            slopes = np.linalg.solve(
                covariance[observed][:, observed], covariance[observed][:, missing]
            ).T
            row[missing] = mean[missing] + slopes @ (row[observed] - mean[observed])
            residual_cov = covariance[missing] - slopes @ covariance[observed]
            residual_cov_sum[np.ix_(missing, missing)] += residual_cov[:, missing]
        mean = imputed.mean(axis=0)
        covariance = np.cov(imputed.T, bias=True) + residual_cov_sum / len(values)
    return imputed


def test_imputed_values_match_reference_em(spark, tmp_path):
    folder = data_dir("sf0.001")
    input_df = run_sql(folder, "FROM $demographic_filter ORDER BY subject_id").df()
    imputed_df = imputation.lab_matrix_imputation(spark, folder, str(tmp_path))
    imputed_df = imputed_df.orderBy("subject_id").toPandas()
    values = input_df[COLUMNS].to_numpy(float)
    errors = (imputed_df[COLUMNS].to_numpy() - impute_row_by_row(values)) / np.nanstd(
        values, axis=0
    )
    assert np.abs(errors).max() < 1e-6 and not errors[~np.isnan(values)].any()
    assert list(imputed_df.missing_count) == list(np.isnan(values).sum(axis=1))
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert all(
        row.converged for row in snapshot.read(imputation.IMPUTATION_MODEL).collect()
    )
    assert snapshot.read(stages.FILTERED_MATRIX).dropna().count() < len(imputed_df)


@pytest.mark.parametrize(
    ("patients", "rows"), [(HOSPITAL_EXAMPLE_TABLES["patients"], 2), ([], 0)]
)
def test_only_labs_with_no_observations_remain_null(spark, folder_of, patients, rows):
    folder = folder_of(
        **HOSPITAL_EXAMPLE_TABLES
        | {"patients": patients, "labevents": HOSPITAL_EXAMPLE_TABLES["labevents"][:9]}
    )
    imputed_df = imputation.lab_matrix_imputation(spark, folder)
    assert imputed_df.where("mchc IS NULL").drop("mchc").dropna().count() == rows
