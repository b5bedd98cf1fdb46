"""Forward feature selection of a small set of measurements that jointly predict the outcome."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.statistics import sigmoid
from cohortloom.models.logistic import LogisticFit, fit_logistic
from cohortloom.models.sparse import FULL_TRAINING_SET, SparseMatrix
from cohortloom.operators.frames import create_local_dataframe, explode_rows
from cohortloom.operators.ranks import area_under_curve
from cohortloom.plans import omop
from cohortloom.scratch import materialize
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

_PANEL_SCHEMA = "rank int, position bigint, score_statistic double, coefficient double"
_COLLINEARITY_TOLERANCE = 1e-9


def forward_selection(matrix: SparseMatrix, size: int) -> DataFrame:
    """Greedily select up to ``size`` features for a logistic model.

    Each step ranks all candidates in a single pass using Rao's score test, which needs no
    per-candidate fit and adjusts for the features already selected. Missing values are
    mean-imputed. Returns one row per selected feature with its ``rank``, person count, score
    statistic at entry, coefficient in the final model, and the in-sample ``auc`` of the model
    up to and including that feature.
    """
    rows = materialize(
        matrix.rows.withColumn("values", F.col("values")[FULL_TRAINING_SET]), "scaled"
    )
    person_count, case_count = rows.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    fit = LogisticFit(
        float(np.log(max(case_count, 1) / max(person_count - case_count, 1))), []
    )
    selected: dict[int, float] = {}
    step_scores: list[Column] = []
    while len(selected) < size and 0 < case_count < person_count:
        statistics = _compute_score_statistics(rows, list(selected), fit, matrix.width)
        if not (best := statistics.orderBy(F.desc("statistic"), "position").first()):
            break
        selected[best.position] = best.statistic
        inputs = [_value_at(position) for position in selected]
        warm_start = LogisticFit(fit.intercept, [*fit.coefficients, 0.0])
        fit = fit_logistic(rows, inputs, "label", start=warm_start)
        step_scores.append(fit.log_odds(inputs))

    panel = [
        (rank, position, selected[position], coefficient)
        for rank, (position, coefficient) in enumerate(
            zip(selected, fit.coefficients), 1
        )
    ]
    report = (
        create_local_dataframe(rows.sparkSession, panel, _PANEL_SCHEMA)
        .join(matrix.features, "position")
        .select(
            "rank", "feature_name", "person_count", "score_statistic", "coefficient"
        )
    )
    if not panel:
        return report.withColumn("auc", F.lit(None).cast("double"))
    scores = explode_rows(
        {"rank": rank, "score": score} for rank, score in enumerate(step_scores, 1)
    )
    auc_by_rank = area_under_curve(
        rows.select("label", scores), ["rank"], "score", "label"
    )
    return report.join(auc_by_rank, "rank").orderBy("rank")


def _value_at(position: int) -> Column:
    array_index = F.array_position("positions", position).cast("int") - 1
    return F.coalesce(F.get("values", array_index), F.lit(0.0))


def _compute_score_statistics(
    rows: DataFrame, selected: Sequence[int], fit: LogisticFit, num_features: int
) -> DataFrame:
    """Return the score statistic (about twice the log-likelihood gain) per informative candidate."""
    inputs = [_value_at(position) for position in selected]
    risk, value = F.col("risk"), F.col("values")
    weight = risk * (1 - risk)
    term_indices = range(len(selected) + 1)
    # Append the intercept as an extra feature so that the same aggregation also yields the
    # information matrix of the current model.
    aggregated = (
        rows.select(
            "label",
            sigmoid(fit.log_odds(inputs)).alias("risk"),
            F.array(*inputs, F.lit(1.0)).alias("inputs"),
            F.array_append("positions", num_features).alias("positions"),
            F.array_append("values", 1.0).alias("values"),
        )
        .select(
            "label", "risk", "inputs", F.inline(F.arrays_zip("positions", "values"))
        )
        .groupBy(F.col("positions").alias("position"))
        .agg(
            F.sum(value * (F.col("label") - risk)).alias("gradient"),
            F.sum(weight * value * value).alias("information"),
            F.array(
                [F.sum(weight * value * F.col("inputs")[i]) for i in term_indices]
            ).alias("shared"),
        )
    )
    sums = materialize(aggregated, "score-sums")
    in_model = F.col("position").isin(*selected, num_features)
    model_info = dict(sums.filter(in_model).select("position", "shared").collect())
    inverse = np.linalg.pinv([model_info[i] for i in (*selected, num_features)])
    cross_info = F.col("shared")
    explained_info = sum(
        cross_info[i] * cross_info[j] * float(inverse[i, j])
        for i in term_indices
        for j in term_indices
    )
    residual_info = F.col("information") - explained_info
    return sums.filter(
        ~in_model
        & (residual_info > _COLLINEARITY_TOLERANCE * F.col("information"))
        & (F.col("gradient") != 0)
    ).select("position", (F.col("gradient") ** 2 / residual_info).alias("statistic"))


def informative_lab_selection(
    spark: SparkSession, source: Source, study: Study = DEFAULT_STUDY, size: int = 4
) -> DataFrame:
    """Select the measurements that jointly best predict the outcome, for use in another cohort.

    Uses only measured values, not missingness, since testing practice differs between hospitals.
    """
    tables = open_tables(spark, source)
    index = omop.build_listed_index(tables, study)
    labels = index.select("person_id", F.col("is_target").alias("label"))
    cells = omop.build_measurement_cells(tables, index.drop("is_target"))
    return forward_selection(SparseMatrix.build(labels, cells, study.seed), size)
