from dataclasses import replace

import pytest
from quotemill.maintenance.metrics import (
    compute_metric_updates,
    get_metrics_table,
    refresh_metrics,
    read_metrics,
)
from quotemill.operators.bars import get_latest_bars
from tests.measure import get_max_input_rows
from tests.rows import (
    bar,
    make_df,
    history,
)


def test_unchanged_tickers_are_filtered_before_windows_without_broadcast(
    large_spark, warehouse
):
    table = get_metrics_table(replace(warehouse, spark=large_spark))
    existing_rows = [row for i in range(900) for row in history(f"T{i}", [1, 2, 3])]
    table.upsert(compute_metric_updates(table, make_df(large_spark, existing_rows)), 0)

    for num_tickers in (1, 300):
        batch_df = make_df(
            large_spark, [bar(f"T{i}", 3, 4) for i in range(num_tickers)]
        )
        updates_df = compute_metric_updates(table, batch_df)
        assert len(updates_df.collect()) == num_tickers
        assert get_max_input_rows(updates_df, "Window") == 4 * num_tickers
