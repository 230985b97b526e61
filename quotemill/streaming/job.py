"""Base class for streaming jobs, handling warehouse checkpoints and query execution."""

from abc import ABC, abstractmethod
from datetime import timedelta
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.bars import BAR_KEY, CLOSE_PRECEDENCE, filter_valid_rows
from quotemill.sources.files import read_json, write_json
from quotemill.sources.schemas import STOCKS, Feed
from quotemill.sources.tables import AppendTable, KeyedTable, SnapshotTable
from quotemill.warehouse import Warehouse

LAYER = "live"

# The output schema of ``StreamJob.arriving_closes``.
CLOSE_SCHEMA = "ticker string, date date, ingested_at timestamp, close double"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config on start, so jobs must not modify it concurrently.
_START_LOCK = Lock()


class CheckpointMismatchError(RuntimeError):
    """The table was written under another checkpoint, whose batch IDs refer to different data."""


class StreamJob(ABC):
    """A streaming job that applies each micro-batch to stored tables.

    Corrections may arrive weeks after a bar, so no job sets a watermark or drops late data. The
    state store therefore holds only time-bounded state; anything that grows with the number of
    stocks is kept in tables. On restart, Spark replays the unfinished batch with the same batch
    ID, so ``apply`` must be idempotent.

    A new checkpoint restarts batch IDs at 0, which the table would skip as already applied. The
    table therefore records the ID of the query that owns it, and any other fails before writing.
    """

    table: AppendTable | KeyedTable | SnapshotTable
    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    # A stateful query commits one state store per shuffle partition in every micro-batch. Jobs with
    # little state set this to avoid inheriting thousands of partitions on a large cluster.
    state_partitions: ClassVar[int | None] = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.checkpoint = warehouse.path("checkpoints", self.name)

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream, filtered and projected: ``apply`` gets no pushdown."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, trigger_interval: timedelta | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without an interval, process the available data and stop."""
        writer = (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._apply_to_own_table)
        )
        if trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{trigger_interval.total_seconds()} seconds"
            )

        conf = self.warehouse.spark.conf
        with _START_LOCK:
            original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
            conf.set(
                _SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
            )
            try:
                return writer.start()
            finally:
                conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def run(self, trigger_interval: timedelta | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(trigger_interval).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.run()
        return self.result()

    def arriving_closes(self, feed: Feed = STOCKS) -> DataFrame:
        """Stream a raw table's valid rows, with only the columns needed to deduplicate closes."""
        valid_rows = filter_valid_rows(self.warehouse.raw(feed).stream(), feed)
        return valid_rows.select(*BAR_KEY, *CLOSE_PRECEDENCE)

    def _apply_to_own_table(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        owner_file = self.table.folder.path_of("_stream.json")
        query_metadata = read_json(spark, f"{self.checkpoint}/metadata")
        if not (owner_metadata := read_json(spark, owner_file)):
            write_json(spark, owner_file, query_metadata)
        elif owner_metadata["id"] != query_metadata["id"]:
            raise CheckpointMismatchError(
                f"{self.table.folder.path} was filled under another checkpoint than "
                f"{self.checkpoint}. Restore that one, or start the table anew too."
            )
        self.apply(batch, batch_id)
