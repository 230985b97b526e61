"""Ingest vendor files into the raw table as they arrive."""

from pyspark.sql import DataFrame

from quotemill.dataset import Dataset
from quotemill.sources.schemas import INPUT_SCHEMAS, STOCKS
from quotemill.sources.tables import AppendTable
from quotemill.sources.vendor_bars import as_raw_rows, unplaceable_rows
from quotemill.streaming.job import StreamJob
from quotemill.warehouse import Warehouse


class VendorLanding(StreamJob):
    """Appends every vendor row exactly once, to the raw stock table or to the quarantine table.

    It replaces the daily load and the backfill: progress is tracked by file rather than by date,
    so late-arriving bars for earlier dates are also ingested.
    """

    name = "vendor_landing"

    def __init__(self, warehouse: Warehouse, landing: Dataset) -> None:
        super().__init__(warehouse)
        self.landing = landing
        self.table = warehouse.raw(STOCKS)
        self.quarantine = AppendTable(
            warehouse.spark,
            warehouse.path("quarantine", STOCKS.vendor_table),
            f"{INPUT_SCHEMAS[STOCKS.vendor_table]}, reason string",
        )

    def source(self) -> DataFrame:
        return self.landing.stream(STOCKS.vendor_table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tracked_stocks = self.landing.read(STOCKS.tracked_table)
        load_name = f"stream-{batch_id:09d}"
        self.table.append(as_raw_rows(batch, tracked_stocks, STOCKS), load_name)
        self.quarantine.append(unplaceable_rows(batch, tracked_stocks), load_name)

    def result(self) -> DataFrame:
        return self.table.read()
