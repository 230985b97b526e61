"""Streaming load monitors. Rows are aggregated by time slot, so state grows only with time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit

from quotemill.functions.dates import elapsed, floor_time, utc_date
from quotemill.operators.bars import has_bar_key, has_valid_prices
from quotemill.operators.joins import union_by_name
from quotemill.session import cached
from quotemill.sources.schemas import FEEDS, STOCKS
from quotemill.streaming.job import LAYER, StreamJob
from quotemill.warehouse import Warehouse

# An inactivity gap longer than this ends a loader run.
RUN_GAP = timedelta(minutes=30)

_HOURLY_SCHEMA = (
    "window_start timestamp, row_count bigint, rejected_rows bigint, keyless_rows bigint, "
    "late_rows bigint, max_date date"
)
_RUN_SCHEMA = (
    "table_name string, started_at timestamp, ended_at timestamp, row_count bigint, "
    "min_date date, max_date date"
)


class HourlyLoadMonitor(StreamJob):
    """Counts total, rejected, missing-key and late stock rows per UTC hour of ingestion."""

    name = "hourly_load"
    output_mode = "update"
    state_partitions = 4

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.keyed(LAYER, self.name, _HOURLY_SCHEMA, ["window_start"])

    def source(self) -> DataFrame:
        ingested_at = col("ingested_at")
        raw_df = self.warehouse.raw(STOCKS).stream()
        return raw_df.groupBy(
            floor_time(ingested_at, timedelta(hours=1)).alias("window_start")
        ).agg(
            count("*").alias("row_count"),
            (count("*") - count_if(has_valid_prices())).alias("rejected_rows"),
            count_if(~has_bar_key()).alias("keyless_rows"),
            count_if(col("date") < utc_date(ingested_at)).alias("late_rows"),
            F.max("date").alias("max_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize every batch, even one already applied, or the state store won't commit.
        with cached(batch_df) as hourly_df:
            hourly_df.count()
            self.table.upsert(hourly_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LoadRuns(StreamJob):
    """Sessionizes the ingestion timestamps of both raw tables into loader runs.

    A session window keyed by table would send all of a table's rows to one task. Instead, rows are
    pre-aggregated into ``RUN_GAP``-long slots, which can't span two runs, and the slots are merged.
    """

    name = "load_runs"
    output_mode = "complete"
    state_partitions = 4

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.snapshot(LAYER, self.name, _RUN_SCHEMA)

    def source(self) -> DataFrame:
        raw_df = union_by_name(
            self.warehouse.raw(feed)
            .stream()
            .select(lit(feed.raw_table).alias("table_name"), "ingested_at", "date")
            for feed in FEEDS
        )
        slot = floor_time(col("ingested_at"), RUN_GAP).alias("slot")
        return raw_df.groupBy("table_name", slot).agg(
            F.min("ingested_at").alias("started_at"),
            F.max("ingested_at").alias("ended_at"),
            count("*").alias("row_count"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slot_window = Window.partitionBy("table_name").orderBy("slot")
        gap_ratio = elapsed(
            lag("ended_at").over(slot_window), col("started_at"), RUN_GAP
        )
        runs_df = (
            batch_df.withColumn("starts_run", gap_ratio > 1)
            .withColumn("run", count_if("starts_run").over(slot_window))
            .groupBy("table_name", "run")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("row_count").alias("row_count"),
                F.min("min_date").alias("min_date"),
                F.max("max_date").alias("max_date"),
            )
        )
        self.table.replace(runs_df.drop("run"))

    def result(self) -> DataFrame:
        return self.table.read()
