"""Models trained on the full OMOP feature matrix, which is wide and sparse.

The matrix is never pivoted to columns here. Each person has one row with only their observed cells.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.chance import seeded_hash, uniform_choice
from cohortloom.functions.statistics import sigmoid, signed_log, standardize
from cohortloom.operators.features import aggregate_feature_cells
from cohortloom.operators.frames import create_local_dataframe, explode_rows, union_all
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.ranks import area_under_curve, add_random_position
from cohortloom.operators.reshape import FEATURE_NAME, FEATURE_VALUE
from cohortloom.operators.sizing import is_large
from cohortloom.plans import omop
from cohortloom.scratch import new_intermediate_folder, materialize
from cohortloom.session import run_concurrently
from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Source, open_tables
from cohortloom.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

OUTCOME_MODEL = "omop_outcome_model"
OUTCOME_SCORES = "omop_outcome_scores"

NUM_FOLDS = 5
# Training sets are identified by their held-out fold; this id matches no fold, so it uses all rows.
FULL_TRAINING_SET = NUM_FOLDS
TRAINING_SETS = range(NUM_FOLDS + 1)

# The solver caches its training set, so limit the number of concurrent fits on a large matrix.
_MAX_CONCURRENT_LARGE_FITS = 2
_TOLERANCE = 1e-4
_WEIGHT_COLUMNS = ["presence_weight", "value_weight"]


@dataclass(frozen=True)
class SparseMatrix:
    """A materialized sparse feature matrix with cross-validation folds.

    ``rows`` has columns ``person_id``, ``label``, ``fold``, ``positions`` and ``values``.
    ``features`` has ``width`` rows, each with a feature's name, ``position``, ``person_count`` and
    the ``mean`` and ``sd`` of its log values. Both statistics and the standardised ``values`` are
    arrays indexed by training set, which prevents data leakage from the held-out fold.
    """

    rows: DataFrame
    features: DataFrame
    width: int

    @classmethod
    def build(cls, labels: DataFrame, cells: DataFrame, seed: int) -> SparseMatrix:
        """Build the matrix from a ``label`` per ``person_id`` and a value per person and feature."""
        fold = uniform_choice("person_id", NUM_FOLDS, seed).cast("int").alias("fold")
        log_value = signed_log(F.col(FEATURE_VALUE)).alias("value")
        cells = materialize(cells.select("person_id", FEATURE_NAME, log_value), "cells")
        train_values = [
            F.when(fold != held_out, F.col("value")) for held_out in TRAINING_SETS
        ]
        features = cells.groupBy(FEATURE_NAME).agg(
            F.count("*").alias("person_count"),
            F.array([F.avg(values) for values in train_values]).alias("mean"),
            F.array(
                [F.when(F.min(v) < F.max(v), F.stddev_pop(v)) for v in train_values]
            ).alias("sd"),
        )
        features = materialize(features, "features")
        features = add_random_position(
            features, [], FEATURE_NAME, seeded_hash(FEATURE_NAME, seed)
        )
        features = materialize(features, "features")

        z_scores = F.zip_with(
            "mean", "sd", lambda mean, sd: standardize(cells.value, mean, sd, True)
        )
        cell = F.struct("position", z_scores.alias("z"))
        cells_by_person = (
            join_lookup(cells, features, [FEATURE_NAME])
            .groupBy("person_id")
            .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
        )

        def get_z_scores(training: int) -> Column:
            return F.coalesce(F.transform("cells.z", lambda z: z[training]), F.array())

        rows = labels.join(cells_by_person, "person_id", "left").select(
            "person_id",
            "label",
            fold,
            F.coalesce("cells.position", F.array())
            .cast("array<int>")
            .alias("positions"),
            F.array([get_z_scores(training) for training in TRAINING_SETS]).alias(
                "values"
            ),
        )
        return cls(materialize(rows, "sparse-matrix"), features, features.count())

    def vectors(self) -> DataFrame:
        """Materialize a row per person with a ``vector_<n>`` per training set, shared by all fits.

        Each feature has two entries: a presence indicator and its value. Spark SQL has no sparse
        vector constructor, so the underlying struct is written out and read back as ``VectorUDT``.
        """
        spark = self.rows.sparkSession
        person_columns = ["person_id", "label", "fold"]
        indices = F.concat(
            "positions", F.transform("positions", lambda pos: pos + self.width)
        )
        indicators = F.array_repeat(F.lit(1.0), F.size("positions"))
        vector_structs = {
            f"vector_{training}": F.struct(
                F.lit(0).cast("tinyint").alias("type"),
                F.lit(2 * self.width).alias("size"),
                indices.alias("indices"),
                F.concat(indicators, F.col("values")[training]).alias("values"),
            )
            for training in TRAINING_SETS
        }
        folder = new_intermediate_folder(spark, "vectors")
        self.rows.withColumns(vector_structs).select(
            *person_columns, *vector_structs
        ).write.parquet(folder)
        schema = self.rows.select(person_columns).schema
        for name in vector_structs:
            schema = schema.add(name, VectorUDT())
        return spark.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class SparseModel:
    """A model fitted on one ``training`` set; intercept-only if it has one class or no features."""

    training: int
    intercept: float
    coefficients: np.ndarray
    iterations: int = 0

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the presence weight and value weight for each feature ``position``."""
        presence_weights, value_weights = np.split(self.coefficients, 2)
        columns = [np.arange(len(value_weights)), presence_weights, value_weights]
        return spark.createDataFrame(pa.table(columns, ["position", *_WEIGHT_COLUMNS]))

    def table(self, matrix: SparseMatrix) -> DataFrame:
        """Return one row per feature, plus an intercept row with a null feature name."""
        spark = matrix.rows.sparkSession
        terms = matrix.features.join(self.weights(spark), "position").select(
            FEATURE_NAME,
            *[
                F.col(name)[self.training].alias(f"log_{name}")
                for name in ("mean", "sd")
            ],
            *_WEIGHT_COLUMNS,
        )
        intercept = create_local_dataframe(
            spark, [(self.intercept,)], "presence_weight double"
        )
        return union_all([terms, intercept]).fillna(0.0)


def fit_sparse_model(
    matrix: SparseMatrix, vectors: DataFrame, training: int, max_iterations: int
) -> SparseModel:
    """Fit an elastic-net logistic regression on one training set.

    The regularisation strength is ``1 / sqrt(n)``, roughly the size of a chance association. It
    suppresses most of the noise in a small cohort and decreases as the cohort grows.
    """
    train_df = vectors.filter(F.col("fold") != training)
    person_count, case_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not (0 < case_count < person_count and matrix.width):
        base_log_odds = float(
            np.log((case_count + 0.5) / (person_count - case_count + 0.5))
        )
        return SparseModel(training, base_log_odds, np.zeros(2 * matrix.width))
    model = LogisticRegression(
        featuresCol=f"vector_{training}",
        regParam=person_count**-0.5,
        elasticNetParam=0.5,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(train_df)
    coefficients = model.coefficients.toArray()
    return SparseModel(
        training, model.intercept, coefficients, model.summary.totalIterations
    )


def cross_validate(
    matrix: SparseMatrix, max_iterations: int = 1000
) -> tuple[DataFrame, list[SparseModel]]:
    """Return each person's out-of-fold ``score`` and the models for all training sets."""
    vectors = matrix.vectors()
    tasks = [
        partial(fit_sparse_model, matrix, vectors, n, max_iterations)
        for n in TRAINING_SETS
    ]
    max_concurrency = _MAX_CONCURRENT_LARGE_FITS if is_large(vectors) else None
    models = run_concurrently(vectors.sparkSession, tasks, max_concurrency)
    return _score_out_of_fold(matrix, models[:NUM_FOLDS]), models


def _score_out_of_fold(matrix: SparseMatrix, models: list[SparseModel]) -> DataFrame:
    spark = matrix.rows.sparkSession
    person_columns = ["person_id", "label", "fold"]
    weights = union_all(
        m.weights(spark).withColumn("fold", F.lit(m.training)) for m in models
    )
    fold_values = F.col("values")[F.col("fold")]
    cells = F.inline_outer(F.arrays_zip("positions", fold_values)).alias(
        "position", "value"
    )
    weighted_sum = F.coalesce(
        F.sum(F.expr("presence_weight + value_weight * value")), F.lit(0.0)
    )
    intercept = F.lit([model.intercept for model in models])[F.col("fold")]
    return (
        join_lookup(
            matrix.rows.select(*person_columns, cells),
            weights,
            ["fold", "position"],
            "left",
        )
        .groupBy(person_columns)
        .agg(sigmoid(intercept + weighted_sum).alias("score"))
    )


def omop_outcome_scores(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    max_iterations: int = 1000,
) -> DataFrame:
    """Compute each person's cross-validated risk from all their features, birth year and gender.

    The scores are stored with a final model trained on the full cohort. Its metadata records the
    held-out ROC AUC, the ``iterations`` of each fit, and whether all fits ``converged`` within
    ``max_iterations``.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, out_dir)
    persons = omop.build_person_attributes(
        tables, omop.build_listed_index(tables, study), study
    )
    persons = materialize(persons, "persons")
    demographics = explode_rows(
        [
            {
                FEATURE_NAME: "year_of_birth",
                FEATURE_VALUE: F.col("year_of_birth").cast("double"),
            },
            {FEATURE_NAME: F.concat(F.lit("gender_"), "gender"), FEATURE_VALUE: 1.0},
        ]
    )
    history = omop.build_all_features(
        tables, persons.select("person_id", "index_date"), study
    )
    cells = union_all(
        [
            aggregate_feature_cells(history),
            persons.select("person_id", demographics).dropna(),
        ]
    )
    labels = persons.select("person_id", F.col(study.label).alias("label"))
    matrix = SparseMatrix.build(labels, cells, study.seed)
    scores, models = cross_validate(matrix, max_iterations)
    iterations = [model.iterations for model in models]
    with store.update() as update:
        update.replace_all(
            {
                OUTCOME_SCORES: scores.withColumnRenamed("label", study.label),
                OUTCOME_MODEL: models[FULL_TRAINING_SET].table(matrix),
            }
        )
        auc = (
            area_under_curve(update.read(OUTCOME_SCORES), [], "score", study.label)
            .first()
            .auc
        )
        converged = max(iterations) < max_iterations
        update.note(
            OUTCOME_MODEL, held_out_auc=auc, iterations=iterations, converged=converged
        )
    log.info("held-out area under the ROC curve: %s", auc)
    return store.read(OUTCOME_SCORES)
