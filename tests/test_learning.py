"""Tests for the train/test split, classifiers and PCA, using NumPy references and holdout accuracy."""

from collections import Counter

import numpy as np
import pytest

from ringlink.plans import learning
from ringlink.plans.features import COUNT_COLUMNS
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.queries import learning as queries
from ringlink.queries.defaults import RUN_DAY
from tests.support import assert_rows_equal, rows_of

pytestmark = pytest.mark.usefixtures("shared_stages")


def generate_labelled_rows(spark, num_rows, label_expr="id % 3 = 0"):
    """Generate rows where n_device predicts the label, n_name is constant and the other features are noise."""
    feature_exprs = {name: f"pmod(xxhash64(id, '{name}'), 9)" for name in COUNT_COLUMNS}
    feature_exprs |= {"n_device": f"if({label_expr}, 12, 1) + id % 2", "n_name": "1L"}
    return spark.range(num_rows).selectExpr(
        "id AS member_id",
        *(f"string(NULL) AS {column}" for column in IDENTITY_COLUMNS[1:]),
        f"int({label_expr}) AS label",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )


def join_count_features(spark, data_dir, df):
    joined = df.toPandas().merge(queries.labelled_features(spark, data_dir).toPandas())
    assert len(joined) == df.count()
    return joined


def test_holdout_split_samples_ten_percent_of_each_label(spark, data_dir):
    split_counts = Counter(
        rows_of(queries.holdout_split(spark, data_dir), "label", "is_test")
    )
    for label in (0, 1):
        num_rows = split_counts[label, True] + split_counts[label, False]
        assert abs(split_counts[label, True] - num_rows / 10) <= 1 + 1.2 * num_rows**0.5


def test_split_and_forest_are_row_order_independent_with_low_test_error(spark):
    df = generate_labelled_rows(spark, 600)
    predictions = learning.LabelledDataset(df).forest().predictions
    reordered = df.orderBy("n_ip").repartition(5)
    assert_rows_equal(
        learning.LabelledDataset(reordered).forest().predictions, rows_of(predictions)
    )
    assert learning.evaluate("forest", predictions).first().test_error < 0.05


@pytest.mark.parametrize(
    ("count", "label", "chance"),
    [(40, "true", 1.0), (40, "false", 0.0), (0, "true", 0.0)],
)
def test_classifiers_predict_observed_label_with_fewer_than_two_classes(
    spark, count, label, chance
):
    dataset = learning.LabelledDataset(generate_labelled_rows(spark, count, label))
    for fitted in (dataset.logistic(), dataset.forest()):
        assert (
            rows_of(fitted.predictions, "probability", "prediction")
            == [(chance, int(chance))] * count
        )


def test_logistic_regression_loss_is_within_one_percent_of_optimum(spark, data_dir):
    training = join_count_features(
        spark, data_dir, queries.ring_logistic_model(spark, data_dir)
    ).query("not is_test")
    features = training[list(COUNT_COLUMNS)].to_numpy(float)
    labels = training.label.to_numpy()
    design = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / features.std(axis=0, ddof=1),
        ]
    )

    def compute_loss(weights):
        margins = design @ weights
        coefficients = weights[1:]
        penalty = 0.24 * np.abs(coefficients).sum() + 0.03 * coefficients @ coefficients
        return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty

    ref_weights = np.zeros(design.shape[1])
    step_size = 0.3
    for _ in range(3000):
        ref_weights -= (
            step_size
            * design.T
            @ (1 / (1 + np.exp(-design @ ref_weights)) - labels)
            / len(labels)
        )
        ref_weights[1:] = (
            np.sign(ref_weights[1:])
            * np.maximum(np.abs(ref_weights[1:]) - step_size * 0.24, 0)
            / (1 + step_size * 0.06)
        )
    fitted_weights, residual, *_ = np.linalg.lstsq(
        design, np.log(training.probability / (1 - training.probability))
    )
    assert residual.sum() < 1e-12
    assert compute_loss(fitted_weights) <= 1.01 * compute_loss(ref_weights)
    assert (training.prediction == (training.probability > 0.9)).all()


def test_forest_is_comparable_to_best_stump_and_matches_job_reports(
    spark, data_dir, tmp_path
):
    predictions = join_count_features(
        spark, data_dir, queries.ring_forest_model(spark, data_dir)
    )
    training = predictions.query("not is_test")
    test = predictions.query("is_test")
    stump_predictions = (
        training[name] > threshold
        for name in COUNT_COLUMNS
        for threshold in set(predictions[name])
    )
    stump_errors = [
        (predicted != training.label).mean() for predicted in stump_predictions
    ]
    assert (training.prediction != training.label).mean() <= min(stump_errors) + 0.03

    metrics = {
        row.model_name: row
        for row in queries.train_ring_classifiers(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    outcomes = Counter(zip(test.label, test.prediction))
    confusion = outcomes[1, 1], outcomes[0, 1], outcomes[0, 0], outcomes[1, 0]
    assert metrics["forest"][1:7] == (len(training), len(test), *confusion)
    assert metrics["logistic"][1:3] == (len(training), len(test))
    assert metrics["forest"].test_error < test.label.mean()
    reports = {
        part.parent.name: part.read_text()
        for part in (tmp_path / "reports" / str(RUN_DAY)).glob("*/*.tsv")
    }
    assert reports.keys() == {"logistic_coefficients", "logistic_loss", "forest_trees"}
    assert (
        "intercept" in reports["logistic_coefficients"]
        and "If (n_" in reports["forest_trees"]
    )


def test_principal_components_match_covariance_eigendecomposition(spark, data_dir):
    result = join_count_features(
        spark, data_dir, queries.count_principal_components(spark, data_dir)
    )
    features = result[list(COUNT_COLUMNS)].to_numpy(float)
    axes = np.linalg.eigh(np.cov(features.T)).eigenvectors[:, :-6:-1]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(5)])
    np.testing.assert_allclose(
        result[[f"pc{number}" for number in range(1, 6)]], features @ axes, atol=1e-6
    )


def test_principal_components_are_null_for_single_row(spark):
    assert rows_of(
        learning.principal_components(generate_labelled_rows(spark, 1), 2), "pc1", "pc2"
    ) == [(None, None)]
