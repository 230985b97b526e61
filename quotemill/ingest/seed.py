"""Load a new version of the company list into the seed table."""

import logging

from pyspark.sql import DataFrame

from quotemill.sources import sector_csv
from quotemill.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_sectors(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the seed table with the well-formed CSV lines and quarantine malformed ones."""
    quarantine = warehouse.snapshot("quarantine", "sector_csv_lines")
    malformed_lines = quarantine.replace(sector_csv.find_malformed_lines(lines))
    log.info(
        "Set aside %d malformed lines in %s",
        malformed_lines.count(),
        quarantine.location(),
    )
    return warehouse.publish_table("seed", "sectors", sector_csv.companies(lines))
