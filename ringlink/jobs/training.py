"""Training job: fit both classifiers on a stored model run and evaluate them."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from ringlink.concurrency import run_concurrently
from ringlink.jobs.detection import read_daily_result
from ringlink.plans import learning
from ringlink.sources import tables
from ringlink.sources.warehouse import Warehouse


def export_model(
    warehouse: Warehouse, run_day: date, result: learning.ClassificationResult
) -> DataFrame:
    """Export a fitted model's summary tables alongside the daily reports, and return its predictions."""
    for name, summary in result.descriptions.items():
        warehouse.export(f"{run_day}/{name}", summary.coalesce(1))
    return result.predictions


def train_classifiers(warehouse: Warehouse, run_day: date) -> DataFrame:
    """Train on stored features labelled by the run day's result; return one row of held-out metrics per classifier."""
    labelled = learning.labelled_features(
        warehouse.read(tables.MEMBER_FEATURES), read_daily_result(warehouse, run_day)
    )
    dataset = learning.LabelledDataset(labelled)
    classifiers = {"logistic": dataset.logistic, "forest": dataset.forest}

    def train(name: str) -> DataFrame:
        return learning.evaluate(
            name, export_model(warehouse, run_day, classifiers[name]())
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, *(partial(train, name) for name in classifiers)
        ),
    )
