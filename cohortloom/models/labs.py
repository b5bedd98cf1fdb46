"""Outcome models trained on the lab panel, and their validation across cohorts."""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sigmoid, signed_log, standardize
from cohortloom.models.logistic import fit_logistic
from cohortloom.operators.frames import create_local_dataframe, union_all
from cohortloom.operators.ranks import area_under_curve
from cohortloom.operators.summary import describe_variables
from cohortloom.plans.hospital import lab_feature_matrix
from cohortloom.plans.omop import omop_lookback_lab_matrix
from cohortloom.scratch import materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

LAB_MODELS = "lab_outcome_models"
PORTABLE_MODEL = "portable_model"
PORTABLE_SCORES = "portable_scores"

INTERCEPT = "intercept"
_MODEL_SCHEMA = (
    "term string, lab_mean double, lab_sd double, coefficient double, robust boolean, "
    "converged boolean"
)
_COHORT_MATRICES = {"omop": omop_lookback_lab_matrix, "extract": lab_feature_matrix}


@dataclass(frozen=True)
class ModelTerm:
    """A model term: either a lab with its scaling parameters and coefficient, or the intercept.

    If ``robust`` is set, the lab is log-transformed and clipped so that a misplaced decimal
    point cannot dominate a score. ``converged`` records whether the fit converged.
    """

    term: str
    lab_mean: float | None = None
    lab_sd: float | None = None
    coefficient: float = 0.0
    robust: bool = False
    converged: bool = True

    def feature(self, study: Study) -> Column:
        """Return the standardised lab value (0 if missing), or 1 for the intercept."""
        if self.term == INTERCEPT:
            return F.lit(1.0)
        value = _transform_lab(study.lab_columns[self.term], self.robust)
        return standardize(value, F.lit(self.lab_mean), F.lit(self.lab_sd), self.robust)


def _transform_lab(column: str, robust: bool) -> Column:
    return signed_log(F.col(column)) if robust else F.col(column)


def fit_lab_model(
    matrix: DataFrame, study: Study, robust: bool = False
) -> list[ModelTerm]:
    """Fit a logistic regression on the standardised labs. Zero-variance labs get coefficient 0.

    The matrix is scanned several times, so it should be materialized first.
    """
    transformed = matrix.withColumns(
        {c: _transform_lab(c, robust) for c in study.lab_columns.values()}
    )
    terms = {
        lab.variable_name: ModelTerm(lab.variable_name, lab.mean, lab.sd, robust=robust)
        for lab in describe_variables(transformed, study.lab_columns).collect()
    }
    varying_terms = [term for term in terms.values() if term.lab_sd]
    fit = fit_logistic(
        matrix, [term.feature(study) for term in varying_terms], study.label
    )
    for term, coefficient in zip(varying_terms, fit.coefficients):
        terms[term.term] = replace(term, coefficient=coefficient)
    model = [*terms.values(), ModelTerm(INTERCEPT, coefficient=fit.intercept)]
    return [replace(term, converged=fit.converged) for term in model]


def model_to_dataframe(spark: SparkSession, model: list[ModelTerm]) -> DataFrame:
    return create_local_dataframe(spark, map(astuple, model), _MODEL_SCHEMA).coalesce(1)


def model_from_dataframe(table: DataFrame) -> list[ModelTerm]:
    """Load model terms, sorted by name, from the output of ``model_to_dataframe``."""
    return sorted(
        (ModelTerm(**row.asDict()) for row in table.collect()),
        key=lambda term: term.term,
    )


def risk(model: list[ModelTerm], study: Study) -> Column:
    """Return the predicted outcome probability as an expression over the lab columns."""
    return sigmoid(sum(term.feature(study) * term.coefficient for term in model))


def lab_outcome_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Fit and store a lab model for each cohort to compare the labs' adjusted effects."""
    tables = open_tables(spark, source)

    def fit_cohort(cohort: str) -> DataFrame:
        matrix = materialize(_COHORT_MATRICES[cohort](spark, tables, study), "matrix")
        model = model_to_dataframe(spark, fit_lab_model(matrix, study))
        return model.select(F.lit(cohort).alias("cohort"), "*")

    models = run_concurrently(
        spark, [partial(fit_cohort, cohort) for cohort in _COHORT_MATRICES]
    )
    stored_models = TableStore(spark, out_dir).replace(LAB_MODELS, union_all(models))
    return stored_models.drop("robust", "converged")


def portable_model_validation(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate discrimination and calibration of the OMOP-trained lab model on both cohorts.

    The hospital cohort is only scored; it is not used for training or even for standardisation.
    """
    tables = open_tables(spark, source)
    training_matrix = materialize(
        omop_lookback_lab_matrix(spark, tables, study), "matrix"
    )
    score = risk(fit_lab_model(training_matrix, study), study).alias("score")
    matrices = {
        "omop": training_matrix,
        "extract": lab_feature_matrix(spark, tables, study),
    }
    scored = union_all(
        matrix.select(F.lit(cohort).alias("cohort"), study.label, score)
        for cohort, matrix in matrices.items()
    )
    scored = materialize(scored, "scores")
    calibration = scored.groupBy("cohort").agg(
        F.count("*").alias("patient_count"),
        F.sum(study.label).alias("case_count"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") - F.col(study.label)) ** 2).alias("brier"),
    )
    return (
        create_local_dataframe(
            spark, [[cohort] for cohort in matrices], "cohort string"
        )
        .join(calibration, "cohort", "left")
        .join(
            area_under_curve(scored, ["cohort"], "score", study.label), "cohort", "left"
        )
        .fillna(0, ["patient_count", "case_count"])
    )


def portable_risk_scores(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Train on the OMOP cohort, store the model, and score every hospital patient.

    Lab missingness is not a feature: it reflects local testing practice and does not generalise.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    training_matrix = materialize(
        omop_lookback_lab_matrix(spark, tables, study), "matrix"
    )
    model_df = model_to_dataframe(
        spark, fit_lab_model(training_matrix, study, robust=True)
    )
    with store.update() as update:
        score = risk(
            model_from_dataframe(update.replace(PORTABLE_MODEL, model_df)), study
        ).alias("score")
        patients = lab_feature_matrix(spark, tables, study)
        return update.replace(
            PORTABLE_SCORES, patients.select("subject_id", study.label, score)
        )
