"""Base class for streaming jobs: a checkpointed file stream over one source table that updates an output table."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringlink.sources.files import ManagedFolder
from ringlink.sources.raw import SOURCE_SCHEMAS
from ringlink.sources.scratch import scratch_scope
from ringlink.sources.versions import (
    is_complete,
    new_version_name,
    write_with_success_marker,
)
from ringlink.sources.warehouse import Warehouse
from ringlink.streaming.batch_table import BatchTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in the warehouse folder ``name``.

    Restarting the job on the same warehouse resumes from the checkpoint.
    """

    name: str
    source_table: str
    table: BatchTable

    def __init__(self, warehouse: Warehouse):
        self.spark: SparkSession = warehouse.spark
        self.folder = warehouse.path(self.name)

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Clean, filter and project the raw stream. Doing this here, not per batch, allows pushdown to the scan."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``input_dir`` at the trigger interval ``every``, or ``availableNow`` if unset."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[self.source_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.prepare(reader.parquet(input_dir)).writeStream.foreachBatch(
            self._process_in_scope
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def drain(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have landed since the last run and return the job's table."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.table.read()

    def replay(self, history_df: DataFrame, num_batches: int) -> DataFrame:
        """Replay a materialised source table in roughly ``num_batches`` micro-batches and return the job's table."""
        landing_dir = f"{self.folder}/replayed"
        if not is_complete(self.spark, landing_dir):
            staging = ManagedFolder(
                self.spark, f"{self.folder}/_staging-{new_version_name()}"
            )
            write_with_success_marker(
                history_df,
                staging.path,
                maxRecordsPerFile=math.ceil(history_df.count() / num_batches),
            )
            staging.keep_as(landing_dir)
        file_count = len(
            self.spark.read.schema(history_df.schema).parquet(landing_dir).inputFiles()
        )
        return self.drain(landing_dir, math.ceil(file_count / num_batches))

    def _process_in_scope(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
