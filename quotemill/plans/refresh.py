"""The scheduled job: load the day's bars, rebuild the marts and test them."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from quotemill.dataset import Dataset
from quotemill.functions.dates import as_utc
from quotemill.ingest.daily import LoadReport, ingest
from quotemill.ingest.responses import append_responses
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.plans.build import build
from quotemill.quality.expectations import run_tests
from quotemill.quality.freshness import check_table_freshness
from quotemill.sources.schemas import STOCKS
from quotemill.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Load reports, freshness per raw table, data test results and the rebuilt relations."""

    loads: list[LoadReport]
    freshness: list[Row]
    tests: list[Row]
    relations: dict[str, DataFrame]

    @property
    def problems(self) -> list[Row]:
        return [
            check for check in (*self.freshness, *self.tests) if check.status != "pass"
        ]


def refresh(
    landing: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    sectors: DataFrame | None = None,
    benchmarks: Mapping[str, str] = BENCHMARKS,
) -> RefreshReport:
    """Run the daily pipeline. It is safe to rerun after an interruption at any point.

    Stale sources and failing tests are logged and stored in the audit layer. They don't block
    publishing: a mart with a few stocks missing from the seed is more useful than a stale one.
    """
    return _rebuild(
        ingest(landing, warehouse, run_time), warehouse, run_time, sectors, benchmarks
    )


def refresh_from_responses(
    landing: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    sectors: DataFrame | None = None,
    benchmarks: Mapping[str, str] = BENCHMARKS,
) -> tuple[DataFrame, RefreshReport]:
    """Refresh from the second vendor's stock bars; return per-bar load outcomes and the report."""
    responses = landing.read("vendor_responses")
    tracked = landing.read(STOCKS.tracked_table)
    outcomes = append_responses(responses, tracked, warehouse, run_time)
    return outcomes, _rebuild([], warehouse, run_time, sectors, benchmarks)


def _rebuild(
    loads: list[LoadReport],
    warehouse: Warehouse,
    run_time: datetime,
    sectors: DataFrame | None,
    benchmarks: Mapping[str, str],
) -> RefreshReport:
    freshness = check_table_freshness(warehouse.raw_tables(), [run_time])
    freshness_results = warehouse.publish_table(
        "audit", "source_freshness", freshness
    ).collect()
    relations = build(warehouse, as_utc(run_time).year, sectors, benchmarks)
    test_results = warehouse.publish_table(
        "audit", "data_tests", run_tests(relations)
    ).collect()

    report = RefreshReport(loads, freshness_results, test_results, relations)
    log.info(
        "Checked %d sources and ran %d data tests",
        len(freshness_results),
        len(test_results),
    )
    for failed_check in report.problems:
        log.warning("Check did not pass: %s", failed_check.asDict())
    return report
