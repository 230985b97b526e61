"""Maintain rolling metrics for each stock and date, including when rows arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame

from quotemill.maintenance.metrics import (
    compute_metric_updates,
    get_metrics_table,
    read_metrics,
)
from quotemill.operators.partitions import short_scans
from quotemill.sources.schemas import STOCKS
from quotemill.streaming.job import LAYER, StreamJob
from quotemill.warehouse import Warehouse


class LiveMetrics(StreamJob):
    """Compares each batch with the stored bars and upserts the affected metric rows."""

    name = "rolling_metrics"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = get_metrics_table(warehouse, LAYER)

    def source(self) -> DataFrame:
        return self.warehouse.raw(STOCKS).stream()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(compute_metric_updates(self.table, batch), batch_id)

    def result(self) -> DataFrame:
        return read_metrics(self.table)

    def run(self, trigger_interval: timedelta | None = None) -> None:
        """Run the query with small input splits.

        A backlog is sorted within its scan tasks, which Spark plans before ``apply`` is called.
        """
        with short_scans(self.warehouse.spark):
            super().run(trigger_interval)
