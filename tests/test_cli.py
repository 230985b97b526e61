import pytest

from quotemill import catalog
from quotemill.cli import main
from tests.rows import add_file, collect_column, vendor_bar


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    add_file(
        landing_dir, "vendor_bars", [vendor_bar("A", day, 10 + day) for day in range(4)]
    )
    add_file(
        landing_dir,
        "vendor_index_bars",
        [vendor_bar("^X", day, 50 + day) for day in range(4)],
    )
    add_file(landing_dir, "tracked_stocks", [{"ticker": "A", "company_name": "Alpha"}])
    add_file(
        landing_dir,
        "tracked_indices",
        [{"ticker": "^X", "index_name": "Example Index"}],
    )
    (landing_dir / "sectors.csv").write_text("header\nA,Alpha,Energy,Oil,North,EUR\n")
    return str(landing_dir)


@pytest.fixture
def run(warehouse):
    def run_command(command: str, *args: str) -> int:
        return main(
            [command, "--warehouse", warehouse.root, "--name", warehouse.name, *args]
        )

    return run_command


def test_second_vendor_pipeline_populates_adjusted_mart_and_charts(
    warehouse, landing, odd_dir, run
):
    history_args = ["--history", odd_dir]
    run("seed", "--csv", f"{landing}/sectors.csv")
    run(
        "refresh",
        "--second-vendor",
        *history_args,
        "--landing",
        odd_dir,
        "--at",
        "2025-08-29T21:00",
    )
    run("adjust", *history_args, "--landing", odd_dir)
    run("extracts", "--ticker", " s00.x", "--name", f"{warehouse.name}_later")

    assert not warehouse.snapshot("audit", "second_vendor_outcomes").read().isEmpty()
    assert not warehouse.relation("marts", "adjusted_stock_performance").isEmpty()
    chart_df = warehouse.snapshot("dashboard", "deep_dive_chart").read()
    assert set(collect_column(chart_df, "ticker")) == {"S00.X"}


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("backfill", "raw/raw_daily_prices"),
        ("responses", "staging/second_vendor_bars"),
        ("merge", "curated/corrected_bars"),
        ("rejects", "quarantine/price_rows"),
    ],
)
def test_commands_continue_from_existing_raw_tables(
    spark, warehouse, odd_dir, run, command, table
):
    landing_args = [] if command == "rejects" else ["--landing", odd_dir]
    assert run(command, "--history", odd_dir, *landing_args) == 0
    assert not spark.read.parquet(warehouse.path(table, "*")).isEmpty()


@pytest.mark.parametrize(
    ("query", "setting", "measure", "expected"),
    [
        (
            "source_freshness",
            "checks=2025-09-01,2025-09-02T08:00Z,2026-01-01",
            "count(*)",
            6,
        ),
        ("top_movers_by_day", "places=2", "max(place)", 2),
        (
            "benchmark_levels_by_date",
            "benchmarks=small=^SMALL",
            "count(small_close)",
            30,
        ),
    ],
)
def test_named_query_accepts_options(
    spark, odd_dir, tmp_path, query, setting, measure, expected
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                query,
                "--data",
                odd_dir,
                "--set",
                setting,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).selectExpr(measure).first()[0] == expected


def test_unknown_option_error_lists_valid_options(odd_dir):
    with pytest.raises(SystemExit, match="places"):
        main(["query", "top_movers_by_day", "--data", odd_dir, "--set", "top=2"])


def test_all_queries_are_listed(capsys):
    main(["queries"])
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_names == list(catalog.get_named_queries())


def test_benchmark_without_ticker_is_rejected(run):
    with pytest.raises(SystemExit):
        run("build", "--benchmark", "local")
