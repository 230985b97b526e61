"""Default parameter values for the named queries.

Queries never read the system clock, which keeps reports reproducible. Each default can be
overridden with a keyword argument; scheduled jobs pass the actual time.
"""

from datetime import UTC, date, datetime

# Run time of the daily load, and the year used for year-to-date metrics.
RUN_TIME = datetime(2025, 9, 12, 17, tzinfo=UTC)
CURRENT_YEAR = RUN_TIME.year

# Run time of the first daily load from the second vendor.
SECOND_VENDOR_RUN_TIME = datetime(2025, 8, 29, 21, tzinfo=UTC)

# Evaluation times for the freshness checks.
FRESHNESS_CHECKS = (
    datetime(2025, 8, 31, 12, tzinfo=UTC),
    datetime(2025, 9, 4, 12, tzinfo=UTC),
)

# Load-time cutoffs for the initial build and first refresh of the stored rolling metrics.
METRICS_CUTOFFS = (datetime(2025, 8, 25, tzinfo=UTC), datetime(2025, 8, 28, tzinfo=UTC))

# As-of timestamp for point-in-time closes.
KNOWN_AT = datetime(2025, 3, 3, tzinfo=UTC)

# End date for calendar returns, and the date on which all chart series are rebased to 100.
AS_OF_DAY = date(2025, 8, 29)
REBASE_DAY = date(2024, 12, 31)

# Default ticker for the single-stock view.
SELECTED_TICKER = "VELQ.ZQ"
