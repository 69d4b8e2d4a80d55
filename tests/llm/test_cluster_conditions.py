"""Test jobs under cluster conditions: skewed keys, lost shuffle outputs, and executors without the package installed."""

import random
import subprocess
import sys
from threading import Event, Thread

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ringlink.llm.chosen_path import near_duplicate_groups
from ringlink.llm.frames import materialise_to_parquet
from ringlink.llm.pieces import PieceModel
from ringlink.llm.queries import VOCABULARY
from ringlink.llm.suffix_arrays import remove_repeated_bytes
from tests.llm.support import create_documents_df, generate_words
from tests.support import assert_rows_equal, rows_of, settings


def test_skewed_join_key_is_split_when_session_does_not_force_skew_optimisation(spark):
    skew_config = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_config):
        skewed = spark.range(0, 30_000, numPartitions=6).selectExpr(
            "id", "if(id < 9, id, 0) AS node"
        )
        joined = skewed.join(spark.range(9).toDF("node"), "node").withColumn(
            "task", spark_partition_id()
        )
        nodes = joined.groupBy("node").agg(
            expr("max(task) > min(task) AS is_split"), F.max("id").alias("last")
        )
        assert (0, False, 29_999) in rows_of(nodes)
        assert (0, True, 29_999) in rows_of(materialise_to_parquet(nodes))


@pytest.mark.parametrize("operator", [remove_repeated_bytes, near_duplicate_groups])
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    rng = random.Random(1)
    passages = [generate_words(rng, 100) for _ in range(20)]
    docs = create_documents_df(
        spark,
        [
            (doc_id, " ".join(rng.choice(passages) + generate_words(rng, 3)))
            for doc_id in range(200)
        ],
    )
    expected = rows_of(operator(docs))
    spark_env = spark.sparkContext._jsc.sc().env()
    done = Event()

    def remove_shuffle_outputs():
        for delay in (0.4, 0.8, 1.0):
            if not done.wait(delay):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=remove_shuffle_outputs)
    fault_injector.start()
    try:
        assert_rows_equal(operator(docs), expected)
    finally:
        done.set()
        fault_injector.join()


def test_task_code_runs_without_package_installed():
    model = PieceModel(VOCABULARY)
    pickled_task = cloudpickle.dumps(
        lambda: model.decode(model.encode(pa.array(["there and back"])))[0]
    )
    worker_script = "import pickle, sys; sys.modules['ringlink'] = None; print(pickle.load(sys.stdin.buffer)())"
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"there and back"
