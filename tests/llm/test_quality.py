import numpy as np
import pytest

from cohortloom.llm import quality, queries
from cohortloom.llm.svm import SparseRows, fit_hinge
from cohortloom.operators.frames import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import auc_by_ranks, data_dir

# Three ways to generate synthetic low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " > "),
    lambda text: " ".join(text.split()[:1] * 60),
]


def make_example_text(doc_id: int) -> str:
    text = generate_text(doc_id, 60, 300)
    return TEXT_CORRUPTIONS[doc_id % 3](text) if doc_id % 4 == 0 else text


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark, either_size):
    docs = documents(
        spark, [(n, make_example_text(n)) for n in range(160)] + make_edge_case_rows()
    )
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (1, 1),
        (None, 0),
        (120, None),
        (121, 7),
    ]
    scored_rows = quality.with_scores(
        docs, quality.train(docs, make_labels_df(spark, labels))
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 160 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all((scores[n] >= 0.5) == (n % 4 > 0) for n in range(100, 160))
    assert scores[1000] == scores[1001] == scores[1002]


def test_sampled_training_is_independent_of_partitioning(spark):
    rows = [(n, make_example_text(n)) for n in range(80)]
    labels = [(n, int(n % 4 > 0)) for n in range(80)]
    config = quality.TrainingConfig(max_rows=50, max_bytes=12_000)
    single_partition_model, multi_partition_model = (
        quality.train(
            documents(spark, rows, num_partitions),
            make_labels_df(spark, labels),
            config,
        )
        for num_partitions in (1, 5)
    )
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    assert np.count_nonzero(single_partition_model.weights) < 0.7 * np.count_nonzero(
        single_partition_model.ratios
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_filter_keeps_all_rows_without_training_labels(spark, rows):
    docs = documents(spark, rows)
    filtered_df = quality.filter_by_quality(
        docs, quality.train(docs, make_labels_df(spark, [])), 0.5
    )
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_training_class(spark, label):
    docs = documents(spark, [(n, generate_text(n, 9)) for n in range(6)])
    model = quality.train(docs, make_labels_df(spark, [(n, label) for n in range(4)]))
    assert {round(row.score) for row in quality.with_scores(docs, model).collect()} == {
        label
    }


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2)).astype(np.float32)
    labels = np.where(features @ [1, -2] + rng.normal(size=60) > 0.5, 1, -1)
    rows = SparseRows(np.tile([0, 1], 60), features.ravel(), np.arange(0, 121, 2))
    weights, bias = fit_hinge(rows, labels > 0, 2, cost=0.5)

    def compute_loss(params):
        margins = labels * (params[:, :2] @ features.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    grid = np.stack(np.meshgrid(*[np.linspace(-2.5, 2.5, 51)] * 3), axis=-1).reshape(
        -1, 3
    )
    assert (
        compute_loss(np.array([[*weights, bias]]))[0]
        <= 1.005 * compute_loss(grid).min()
    )


def test_held_out_accuracy_on_synthetic_corpus(spark):
    input_dir = data_dir("sf0.01")
    scores_df = queries.quality_scores(spark, input_dir).filter("held_out")
    rows = scores_df.join(queries.quality_labels(spark, input_dir), "doc_id").collect()
    assert auc_by_ranks([r.score for r in rows], [r.label for r in rows]) > 0.99
    assert np.mean([row.predicted == row.label for row in rows]) > 0.97
