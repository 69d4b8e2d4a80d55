"""Train and evaluate classifiers that predict ring membership from the eleven members-per-key counts alone."""

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ringlink.operators.joins import with_match_flag
from ringlink.plans.features import COUNT_COLUMNS
from ringlink.plans.identities import IDENTITY_COLUMNS
from ringlink.sources.literals import literal_table
from ringlink.sources.scratch import materialise, collect_aggregates

SEED = 1234
TEST_SHARE = 0.1
# Decision thresholds: the probability a row must exceed to be classified as a ring member.
LOGISTIC_THRESHOLD = 0.9
FOREST_THRESHOLD = 0.5

# Training partition count and size both scale with sqrt(rows): one partition up to this many rows, 1,000 at 10 billion.
_SINGLE_TASK_MAX_ROWS = 10_000


def labelled_features(features: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return each feature row's counts, with ``label`` 1 if its member is in ``flagged`` and 0 otherwise."""
    with_flag = with_match_flag(features, flagged, "member_id", "is_flagged")
    return with_flag.selectExpr(
        *IDENTITY_COLUMNS, "int(is_flagged) AS label", *COUNT_COLUMNS
    )


def with_holdout(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` by hashing the identity columns, so the split is stable across reordering and task retries."""
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in IDENTITY_COLUMNS)
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({seed}, {hash_args}), 1000000) < {round(test_share * 1e6)} AS is_test",
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(COUNT_COLUMNS), outputCol="features"
    ).transform(df)


def _format_tree_rules(tree: DecisionTreeClassificationModel) -> str:
    """Format the tree as nested conditions, replacing feature indices with count column names."""
    _, _, rules = tree.toDebugString.partition("\n")
    return re.sub(r"feature (\d+)", lambda match: COUNT_COLUMNS[int(match[1])], rules)


@dataclass(frozen=True)
class ClassificationResult:
    """Per-row ``probability`` and ``prediction``, plus summary tables for the fitted model keyed by name."""

    predictions: DataFrame
    descriptions: dict[str, DataFrame]


class LabelledDataset:
    """A labelled dataset with a fixed train/test split for fitting classifiers."""

    def __init__(self, labelled: DataFrame):
        self._spark = labelled.sparkSession
        self._rows = materialise(with_holdout(labelled))
        self._training = collect_aggregates(
            self._rows.where("NOT is_test"),
            rows="count(*)",
            positives="count_if(label = 1)",
        )

    def logistic(self) -> ClassificationResult:
        """Fit an elastic-net logistic regression on standardised counts; report its coefficients and loss history."""
        model = self._fit(
            LogisticRegression(
                maxIter=10, regParam=0.3, elasticNetParam=0.8, family="binomial"
            )
        )
        coefficients = (
            [
                *zip(COUNT_COLUMNS, model.coefficients.toArray()),
                ("intercept", model.intercept),
            ]
            if model
            else []
        )
        losses = enumerate(model.summary.objectiveHistory) if model else []
        descriptions = {
            "logistic_coefficients": literal_table(
                self._spark, coefficients, "term string, coefficient double"
            ),
            "logistic_loss": literal_table(
                self._spark, losses, "iteration int, loss double"
            ),
        }
        return ClassificationResult(
            self._predict(model, LOGISTIC_THRESHOLD), descriptions
        )

    def forest(self) -> ClassificationResult:
        """Fit a random forest of three shallow trees; report each tree's rules as text."""
        model = self._fit(
            RandomForestClassifier(
                numTrees=3,
                maxDepth=4,
                maxBins=32,
                impurity="gini",
                featureSubsetStrategy="4",
                seed=SEED,
            )
        )
        trees = enumerate(map(_format_tree_rules, model.trees)) if model else []
        descriptions = {
            "forest_trees": literal_table(self._spark, trees, "tree int, rules string")
        }
        return ClassificationResult(
            self._predict(model, FOREST_THRESHOLD), descriptions
        )

    def _fit(self, estimator: Estimator) -> Model | None:
        """Fit ``estimator`` on the training set, or return ``None`` if either class is missing.

        Random forest sampling depends on row position, so rows are partitioned and sorted by value to make the result
        reproducible on any cluster.
        """
        if not 0 < self._training["positives"] < self._training["rows"]:
            return None
        num_partitions = math.ceil(
            math.sqrt(self._training["rows"] / _SINGLE_TASK_MAX_ROWS)
        )
        training = self._rows.where("NOT is_test").selectExpr(
            f"xxhash64({', '.join(IDENTITY_COLUMNS)}) AS place", "label", *COUNT_COLUMNS
        )
        return estimator.fit(
            _with_feature_vector(
                training.repartition(num_partitions, "place").sortWithinPartitions(
                    training.columns
                )
            )
        )

    def _predict(self, model: Model | None, threshold: float) -> DataFrame:
        if model:
            scored = model.transform(_with_feature_vector(self._rows)).withColumn(
                "chance", vector_to_array("probability")[1]
            )
        else:
            scored = self._rows.withColumn(
                "chance", lit(float(self._training["positives"] > 0))
            )
        return scored.selectExpr(
            *IDENTITY_COLUMNS,
            "label",
            "is_test",
            "chance AS probability",
            f"int(chance > {threshold}D) AS prediction",
        )


def evaluate(model_name: str, predictions: DataFrame) -> DataFrame:
    """Return one row with the train/test sizes and the test set's confusion matrix, error rate and precision."""
    outcomes = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "true_negatives": (0, 0),
        "false_negatives": (1, 0),
    }
    counts = predictions.selectExpr(
        f"'{model_name}' AS model_name",
        "count_if(NOT is_test) AS train_rows",
        "count_if(is_test) AS test_rows",
        *(
            f"count_if(is_test AND label = {label} AND prediction = {prediction}) AS {name}"
            for name, (label, prediction) in outcomes.items()
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(false_positives + false_negatives, test_rows) AS test_error",
        "try_divide(true_positives, true_positives + false_positives) AS ring_precision",
    )


def principal_components(key_counts: DataFrame, num_components: int) -> DataFrame:
    """Project uncentred counts onto the top principal axes, making each axis's largest-magnitude loading positive."""
    df = materialise(key_counts)
    projections = ["double(NULL)"] * num_components
    if df.count() > 1:
        axes = (
            PCA(k=num_components, inputCol="features")
            .fit(_with_feature_vector(df))
            .pc.toArray()
            .T
        )
        oriented_axes = (
            (axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes
        )
        projections = [
            " + ".join(
                f"{weight!r}D * {column}" for weight, column in zip(axis, COUNT_COLUMNS)
            )
            for axis in oriented_axes
        ]
    return df.selectExpr(
        *IDENTITY_COLUMNS,
        *(f"{expr} AS pc{index}" for index, expr in enumerate(projections, 1)),
    )
