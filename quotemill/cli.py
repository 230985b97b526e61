"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Every command that writes is safe to rerun after an interruption. Failed checks exit with status 1.
"""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from quotemill import catalog
from quotemill.dataset import Dataset
from quotemill.defaults import SELECTED_TICKER
from quotemill.functions.dates import as_utc
from quotemill.functions.text import as_ticker
from quotemill.ingest.backfill import backfill
from quotemill.ingest.daily import ingest
from quotemill.ingest.responses import load_responses
from quotemill.ingest.seed import load_sectors
from quotemill.layers.benchmarks import BENCHMARKS
from quotemill.maintenance.current import compact, compacted, merge_vendor_batch
from quotemill.plans.build import attach, build, build_adjusted_mart, inventory
from quotemill.plans.extracts import publish_charts, publish_extracts
from quotemill.plans.refresh import refresh, refresh_from_responses
from quotemill.quality.expectations import run_tests
from quotemill.quality.freshness import check_table_freshness
from quotemill.quality.raw_audits import quarantine_rejected_rows
from quotemill.session import build_session
from quotemill.sources.files import FORMATS
from quotemill.sources.schemas import STOCKS
from quotemill.sources.sector_csv import read_lines
from quotemill.streaming.alerts import DrawdownAlerts
from quotemill.streaming.benchmark_join import BenchmarkJoin
from quotemill.streaming.boards import QuoteBoard, RiskBoard
from quotemill.streaming.landing import VendorLanding
from quotemill.streaming.metrics import LiveMetrics
from quotemill.streaming.monitors import HourlyLoadMonitor, LoadRuns
from quotemill.warehouse import Warehouse

_LIVE_JOBS = (
    QuoteBoard,
    RiskBoard,
    LiveMetrics,
    DrawdownAlerts,
    BenchmarkJoin,
    HourlyLoadMonitor,
    LoadRuns,
)
_LIVE_TABLES = {job.name: job for job in _LIVE_JOBS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    return args.command(args) or 0


def _ingest(args: Namespace) -> None:
    """Append the vendor's new stock and index bars to the raw tables."""
    ingest(_open_landing_dataset(args), _warehouse(args), args.at)


def _backfill(args: Namespace) -> None:
    """Backfill historical stock bars missed by the daily load."""
    backfill(
        _warehouse(args).raw(STOCKS), *_open_landing_dataset(args).offer(), args.at
    )


def _responses(args: Namespace) -> None:
    """Rebuild the second vendor's bars from its stored JSON responses."""
    load_responses(
        _open_landing_dataset(args).read("vendor_responses"), _warehouse(args)
    )


def _seed(args: Namespace) -> None:
    """Overwrite the company seed table from CSV files."""
    warehouse = _warehouse(args)
    load_sectors(read_lines(warehouse.spark, args.csv), warehouse)


def _build(args: Namespace) -> None:
    """Rebuild the staging, intermediate and mart layers."""
    relations = build(_warehouse(args), args.at.year, benchmarks=_get_benchmarks(args))
    inventory(relations).show(truncate=False)


def _test(args: Namespace) -> int:
    """Run the declared data tests on the latest build."""
    warehouse = _warehouse(args)
    results = warehouse.publish_table(
        "audit", "data_tests", run_tests(attach(warehouse))
    )
    results.show(results.count(), truncate=False)
    return int(not results.filter("status = 'fail'").isEmpty())


def _freshness(args: Namespace) -> int:
    """Check the freshness of the raw tables. A warning doesn't fail the command."""
    results = check_table_freshness(_warehouse(args).raw_tables(), [args.at]).collect()
    for row in results:
        print(f"{row.table_name}: {row.status}, {row.age_hours} hours old")
    return int(any(row.status == "error" for row in results))


def _rejects(args: Namespace) -> None:
    """Quarantine the raw rows rejected by staging."""
    quarantine_rejected_rows(_warehouse(args))


def _refresh(args: Namespace) -> None:
    """Run the weekday pipeline: ingest, check freshness, build and test."""
    job = refresh_from_responses if args.second_vendor else refresh
    job(
        _open_landing_dataset(args),
        _warehouse(args),
        args.at,
        benchmarks=_get_benchmarks(args),
    )


def _extracts(args: Namespace) -> None:
    """Rebuild the dashboard tables from the latest build."""
    warehouse = _warehouse(args)
    publish_extracts(warehouse)
    publish_charts(warehouse, args.ticker)


def _adjust(args: Namespace) -> None:
    """Rebuild the daily mart with prices adjusted for splits and dividends."""
    warehouse = _warehouse(args)
    sectors = warehouse.attach_table("seed", "sectors")
    build_adjusted_mart(
        warehouse, _open_landing_dataset(args).actions(), sectors, _get_benchmarks(args)
    )


def _compact(args: Namespace) -> None:
    """Write a compacted table with one current bar per stock and day."""
    compact(_warehouse(args), args.buckets)


def _merge(args: Namespace) -> None:
    """Merge the vendor's corrections into the table of corrected bars."""
    merge_vendor_batch(_warehouse(args), *_open_landing_dataset(args).offer())


def _land(args: Namespace) -> None:
    """Stream the vendor's files into the raw stock table."""
    VendorLanding(_warehouse(args), _open_landing_dataset(args)).start(
        args.every
    ).awaitTermination()


def _follow(args: Namespace) -> None:
    """Run the streaming job that updates a live table from the raw tables."""
    job_cls = _LIVE_TABLES[args.table]
    job_kwargs = (
        {"benchmarks": _get_benchmarks(args)} if job_cls is BenchmarkJoin else {}
    )
    job_cls(_warehouse(args), **job_kwargs).run(args.every)


def _superseded(args: Namespace) -> None:
    """List the superseded snapshots that a retention policy may remove."""
    for path in _warehouse(args).superseded_paths():
        print(path)


def _query(args: Namespace) -> None:
    """Run a named query against a directory of input tables or a warehouse."""
    query = catalog.get_named_queries()[args.query]
    query_kwargs = _parse_kwargs(args.set, query.__kwdefaults__ or {})
    dataset = Dataset(build_session(), args.data, args.format)
    if args.warehouse:
        warehouse = _warehouse(args)
        bars = compacted(warehouse, args.buckets) if args.buckets else None
        dataset = replace(warehouse.as_dataset(dataset), current_bars=bars)
    result_df = query(dataset.spark, dataset, **query_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in catalog.get_named_queries().items():
        print(f"{name:29}{inspect.getdoc(query)}")


def _warehouse(args: Namespace) -> Warehouse:
    spark = build_session()
    history = Dataset(spark, args.history) if args.history else None
    return Warehouse(spark, args.warehouse, args.name, history)


def _open_landing_dataset(args: Namespace) -> Dataset:
    return Dataset(build_session(), args.landing, args.format)


def _get_benchmarks(args: Namespace) -> dict[str, str]:
    return dict(args.benchmark or BENCHMARKS)


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _benchmark(text: str) -> tuple[str, str]:
    prefix, _, ticker = text.partition("=")
    if not (prefix.isidentifier() and ticker):
        raise ArgumentTypeError(f"expected COLUMN_PREFIX=TICKER, got {text!r}")
    return prefix, as_ticker(ticker)


def _parse_kwargs(
    settings: Sequence[str], defaults: Mapping[str, object]
) -> dict[str, object]:
    raw_values = {
        name: text for name, _, text in (setting.partition("=") for setting in settings)
    }
    if not raw_values.keys() <= defaults.keys():
        raise SystemExit(
            f"The options of this query are: {', '.join(defaults) or 'none'}."
        )
    return {
        name: _parse_as_type_of(defaults[name], text)
        for name, text in raw_values.items()
    }


def _parse_as_type_of(default: object, text: str) -> object:
    match default:
        case None:
            return text
        case tuple():
            return tuple(
                _parse_as_type_of(default[0], part) for part in text.split(",")
            )
        case dict():
            return dict(map(_benchmark, text.split(",")))
        case date():
            return type(default).fromisoformat(text)
    return type(default)(text)


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "--warehouse": {"required": True, "help": "the folder that holds the layers"},
        "--name": {
            "default": "quotemill",
            "help": "the prefix of the catalog namespaces",
        },
        "--history": {
            "help": "a folder of earlier raw tables, which are read in place"
        },
        "--landing": {
            "required": True,
            "help": "the folder of vendor bars and tracked tickers",
        },
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "of the landed files",
        },
        "--at": {
            "type": _moment,
            "default": datetime.now(UTC),
            "help": "ISO time; default: now",
        },
        "--benchmark": {
            "type": _benchmark,
            "action": "append",
            "metavar": "COLUMN_PREFIX=TICKER",
        },
        "--second-vendor": {
            "action": "store_true",
            "help": "load stock bars from its answers",
        },
        "--ticker": {
            "default": SELECTED_TICKER,
            "help": "the stock of the deep dive chart",
        },
        "--csv": {"required": True, "help": "a CSV file, or a folder of them"},
        "--every": {
            "type": _seconds,
            "help": "keep running, a batch every so many seconds",
        },
        "--buckets": {
            "type": int,
            "help": "keep the current bars in so many buckets by ticker",
        },
        "--data": {"required": True, "help": "the folder of input tables"},
        "--set": {"action": "append", "default": [], "metavar": "OPTION=VALUE"},
        "--output": {
            "help": "a new folder for the whole result; default: show the first rows"
        },
        "table": {"choices": _LIVE_TABLES},
        "query": {"choices": catalog.get_named_queries(), "metavar": "QUERY"},
    }
    warehouse_args = ("--warehouse", "--name", "--history")
    landing_args = ("--landing", "--format")
    command_args = {
        _ingest: (*warehouse_args, *landing_args, "--at"),
        _backfill: (*warehouse_args, *landing_args, "--at"),
        _responses: (*warehouse_args, *landing_args),
        _seed: (*warehouse_args, "--csv"),
        _build: (*warehouse_args, "--at", "--benchmark"),
        _test: warehouse_args,
        _freshness: (*warehouse_args, "--at"),
        _rejects: warehouse_args,
        _refresh: (
            *warehouse_args,
            *landing_args,
            "--at",
            "--benchmark",
            "--second-vendor",
        ),
        _extracts: (*warehouse_args, "--ticker"),
        _adjust: (*warehouse_args, *landing_args, "--benchmark"),
        _compact: (*warehouse_args, "--buckets"),
        _merge: (*warehouse_args, *landing_args),
        _land: (*warehouse_args, *landing_args, "--every"),
        _follow: ("table", *warehouse_args, "--every", "--benchmark"),
        _superseded: warehouse_args,
        _query: (
            "query",
            "--data",
            "--format",
            "--set",
            "--output",
            *warehouse_args,
            "--buckets",
        ),
        _queries: (),
    }
    parser = ArgumentParser(prog="quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in command_args.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__[1:], help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            argument = subparser.add_argument(name, **arg_specs[name])
            if command is _query and name == "--warehouse":
                argument.required = False
    return parser
