"""Compare each query with its reference SQL, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quotemill import catalog
from quotemill.dataset import Dataset
from tests.compare import assert_same_rows, run_sql

QUERIES = catalog.get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in catalog.load_sql_files()]


@pytest.fixture(scope="module")
def results(
    request, spark, odd_dir, sample_dir, empty_dir
) -> dict[tuple[str, str], Future]:
    """Run the selected (query, dataset) pairs concurrently, since small jobs mostly wait."""
    data_dirs = {"odd_dir": odd_dir, "sample_dir": sample_dir, "empty_dir": empty_dir}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (params["name"], params["data"]): pool.submit(run_query, **params)
            for params in selected_params
        }


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, name, data
):
    assert results[name, data].result().num_rows == 0


@pytest.mark.parametrize(
    "name", ["load_audit_by_day", "source_freshness", "closes_as_known_then"]
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        result = QUERIES[name](spark, odd_dir).toArrow()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(result, run_sql(odd_dir, catalog.build_standalone_sql(name)))


@pytest.fixture(scope="module")
def partitioned_dirs(spark, odd_dir, tmp_path_factory) -> tuple[str, str]:
    """Write recent raw rows to two directories: unpartitioned and partitioned by year and date."""
    flat_dir, partitioned_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("flat", "partitioned")
    )
    dataset = Dataset(spark, odd_dir)
    for output_dir, partition_cols in {
        flat_dir: [],
        partitioned_dir: ["year", "date"],
    }.items():
        dataset.sectors().write.parquet(f"{output_dir}/sectors.parquet")
        for feed, raw_df in dataset.raw_tables().items():
            recent_df = raw_df.filter("date > '2025-08-20' OR date IS NULL")
            recent_df = (
                recent_df.selectExpr("*", "year(date) AS year")
                if partition_cols
                else recent_df
            )
            recent_df.write.parquet(
                f"{output_dir}/{feed.raw_table}.parquet", partitionBy=partition_cols
            )
    return flat_dir, partitioned_dir


@pytest.mark.parametrize("name", ["stream_join_benchmark"])
def test_queries_support_partitioned_raw_tables(spark, partitioned_dirs, name):
    flat_dir, partitioned_dir = partitioned_dirs
    assert_same_rows(
        QUERIES[name](spark, partitioned_dir),
        run_sql(flat_dir, catalog.build_standalone_sql(name)),
    )


@pytest.mark.parametrize("name", ["stream_load_sessions"])
def test_warehouse_and_directory_sources_give_same_results(
    spark, warehouse, odd_dir, empty_dir, name
):
    dataset = Dataset(spark, odd_dir)
    warehouse.publish_table("seed", "sectors", dataset.sectors())
    for feed, raw_df in dataset.raw_tables().items():
        warehouse.raw(feed).append(raw_df, "everything")

    result = QUERIES[name](spark, warehouse.as_dataset(Dataset(spark, empty_dir)))

    assert_same_rows(result, run_sql(odd_dir, catalog.build_standalone_sql(name)))


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
