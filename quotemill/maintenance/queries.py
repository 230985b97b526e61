"""Named queries that maintain a table in a working copy of the input tables, and return it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.dataset import Dataset, Tables
from quotemill.defaults import KNOWN_AT, METRICS_CUTOFFS
from quotemill.maintenance import metrics, revisions
from quotemill.sources.schemas import STOCKS
from quotemill.warehouse import Warehouse


def incremental_metrics_refresh(
    spark: SparkSession,
    tables: Tables,
    *,
    cutoffs: Sequence[datetime] = METRICS_CUTOFFS
) -> DataFrame:
    """Return the rolling metrics after refreshing at each cutoff and then with no cutoff."""
    warehouse = Warehouse.working_copy(Dataset.of(spark, tables))
    table = metrics.get_metrics_table(warehouse)
    for cutoff in (*cutoffs, None):
        metrics.refresh_metrics(table, warehouse.raw(STOCKS), cutoff)
    return metrics.read_metrics(table)


def closes_as_known_then(
    spark: SparkSession, tables: Tables, *, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return closes as of ``known_at``, flagging late arrivals and later corrections."""
    return revisions.compare_close_revisions(Dataset.of(spark, tables).raw(), known_at)
