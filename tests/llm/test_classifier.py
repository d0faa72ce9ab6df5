"""Test classifier components on worked examples and the trained model on held-out documents."""

import math

import numpy as np
import pytest

from chainloom.llm.classifier import (
    TrainingConfig,
    dual_coordinate_descent,
    features,
    fit,
    compute_log_count_ratios,
    score_documents,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support.results import values


def make_document_text(doc_id):
    """Generate prose for even ids and synthetic spam from the same vocabulary for odd ids."""
    words = generate_text(doc_id, 20 + doc_id % 200).split()
    return " ".join(words) if doc_id % 2 == 0 else " buy-now!! ".join(words[::3])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 400)]
    )


@pytest.fixture(scope="module")
def known(spark):
    return labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(100, 300)])


def test_log_count_ratios_use_smoothed_frequencies():
    examples = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = compute_log_count_ratios(examples, np.array([1, 1, -1]), smoothing=1)
    frequencies = [(3 / 6, 1 / 5), (2 / 6, 2 / 5), (1 / 6, 2 / 5), (1, 1)]
    assert ratios[:4] == pytest.approx(
        [math.log(pos / neg) for pos, neg in frequencies], abs=1e-6
    )


def test_dual_coordinate_descent_maximizes_margin():
    points = [(3, 5), (3, -5), (9, 1), (1, 5), (1, -5), (-4, 2)]
    rows = [(np.arange(2), np.array(point, np.float32)) for point in points]
    weights, bias = dual_coordinate_descent(
        rows, np.repeat([1, -1], 3), cost=100, seed=0
    )
    assert [*weights[:2], bias] == pytest.approx([1, 0, -2], abs=0.25)


def test_classifies_held_out_documents_deterministically(docs, known):
    scores = values(score_documents(docs, fit(docs, known)))
    assert all(
        (score >= 0.7) == (doc_id % 2 == 0) for doc_id, score in scores if doc_id >= 300
    )
    assert (
        values(score_documents(docs, fit(docs.repartition(5), known.repartition(3))))
        == scores
    )


def test_training_sample_respects_example_and_feature_limits(docs, known):
    max_doc_features = max(
        len(features(make_document_text(doc_id).encode())) for doc_id in range(100, 300)
    )
    example_limited_model = fit(docs, known, TrainingConfig(max_examples=3))
    feature_limited_model = fit(docs, known, TrainingConfig(max_features=2000))
    assert 0 < np.count_nonzero(example_limited_model.ratios) <= 3 * max_doc_features
    assert 0 < np.count_nonzero(feature_limited_model.ratios) <= 2000


def test_fits_and_scores_edge_case_documents(spark):
    edge_cases = documents(spark, make_edge_case_documents())
    label_rows = [
        (1, 0),
        (2, 0),
        (3, None),
        (4, 0),
        (4, 1),
        (6, 1),
        (7, 7),
        (9, 1),
        (9, 1),
        (None, 1),
    ]
    scores = values(
        score_documents(edge_cases, fit(edge_cases, labels(spark, label_rows)))
    )
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[1] == scores_by_id[2] < scores_by_id[9]


def test_empty_training_set_yields_neutral_scores(spark, docs):
    model = fit(documents(spark, []), labels(spark, []))
    assert set(values(score_documents(docs, model), "score")) == {0.5}
    assert score_documents(documents(spark, []), model).isEmpty()
