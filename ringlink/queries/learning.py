"""Queries that build training datasets and fit models on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringlink.jobs.training import export_model, train_classifiers
from ringlink.plans import behaviour, investigation, learning
from ringlink.plans.features import COUNT_COLUMNS
from ringlink.plans.snapshot import Snapshot
from ringlink.queries.defaults import RUN_DAY, WINDOW_START
from ringlink.queries.rings import detect_rings
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse


def labelled_features(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each feature row's eleven key counts, labelled by whether its member is in a ring."""
    model = Snapshot.open(spark, source_dir).model(run_day)
    return learning.labelled_features(model.features, model.rings)


def holdout_split(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Flag a reproducible random 10% of the labelled dataset as the test set."""
    return learning.with_holdout(
        labelled_features(spark, source_dir, run_day).drop(*COUNT_COLUMNS)
    )


def ring_logistic_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Fit a regularised logistic regression for ring membership and export its coefficients and losses."""
    fitted_model = learning.LabelledDataset(
        labelled_features(spark, source_dir, run_day)
    ).logistic()
    return export_model(Warehouse(spark, output_dir), run_day, fitted_model)


def ring_forest_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Fit a small random forest for ring membership and export its trees and test error."""
    warehouse = Warehouse(spark, output_dir)
    fitted_model = learning.LabelledDataset(
        labelled_features(spark, source_dir, run_day)
    ).forest()
    warehouse.export(
        f"{run_day}/forest_evaluation",
        learning.evaluate("forest", fitted_model.predictions),
    )
    return export_model(warehouse, run_day, fitted_model)


def train_ring_classifiers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run ring detection, train both classifiers on its stored outputs, and return their holdout results."""
    warehouse = Warehouse(spark, output_dir)
    detect_rings(spark, source_dir, warehouse.folder, run_day)
    return train_classifiers(warehouse, run_day)


def count_principal_components(
    spark: SparkSession,
    source_dir: str,
    window_start: date = WINDOW_START,
    components: int = 5,
) -> DataFrame:
    """Apply PCA to reduce each feature row's eleven correlated key counts to a few uncorrelated components."""
    key_counts_df = Snapshot.open(spark, source_dir).counted_identities(window_start)
    return learning.principal_components(key_counts_df, components)


def coupon_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's coupon claim delay and claim count; bots claim coupons within seconds of issue."""
    return behaviour.coupon_intervals(Snapshot.open(spark, source_dir).coupons)


def regression_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table of numeric regression features describing buyers' purchase and coupon behaviour."""
    snapshot = Snapshot.open(spark, source_dir)
    features_df = behaviour.regression_features(
        snapshot.orders, snapshot.members, snapshot.coupons
    )
    return Warehouse(spark, output_dir).replace(tables.REGRESSION_FEATURES, features_df)


def component_regression_rows(
    spark: SparkSession, source_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return strongly linked members' regression features by connected component, for comparing components."""
    snapshot = Snapshot.open(spark, source_dir)
    features_df = behaviour.regression_features(
        snapshot.orders, snapshot.members, snapshot.coupons
    )
    return investigation.component_regression_rows(
        snapshot.model(run_day).linked_members, features_df
    )
