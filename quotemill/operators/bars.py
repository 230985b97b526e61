"""Deduplicate raw rows, which may have any number of duplicates, to one bar per ticker and day.

This step protects all downstream steps from skew. Duplicates are partially aggregated in each scan
task and then shuffled by ticker *and* date, so a hot ticker is spread across partitions and
shuffles at most one row per task and day. Each ticker's row count is then bounded by the number of
days, and fits in one window partition.

Full bars are wide, and shuffling them twice is much of the cost of storing them by ticker. Jobs
that do so pre-aggregate only the hot tickers, and repartition all other rows directly by ticker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    lead,
    lit,
    percentile_approx,
    struct,
    unix_date,
)

from quotemill.functions.numeric import finite_or_null
from quotemill.functions.text import (
    clean_ticker,
    clean_ticker_sql,
    trim_whitespace,
    trim_whitespace_sql,
)
from quotemill.operators.joins import build_key_filter
from quotemill.operators.partitions import repartition_by_ticker
from quotemill.sources.schemas import PRICES, STOCKS, Feed

BAR_KEY = ["ticker", "date"]

# Keep the most recently ingested row. Values break ties, so the result is independent of row order.
CLOSE_PRECEDENCE = ("ingested_at", "close")
BAR_PRECEDENCE = (*CLOSE_PRECEDENCE, "open", "high", "low", "volume")

# A ticker with more rows than this (about two centuries of daily bars) is treated as a hot key.
_FLOOD_ROWS = 50_000
_LISTED_FLOODS = 1000


def valid_prices_sql(feed: Feed, limit: str = "double('inf')") -> str:
    """Build the feed's price checks as simple SQL comparisons that can be pushed down to Parquet.

    NaN fails the upper limit, since Spark orders it above every number.
    """
    return " AND ".join(
        f"{price} > {0 if price in feed.positive_prices else f'-{limit}'} AND {price} < {limit}"
        for price in feed.required_prices
    )


def has_valid_prices(feed: Feed = STOCKS) -> Column:
    """True if the required prices are finite and positive where they must be; may be null."""
    return expr(valid_prices_sql(feed))


def has_bar_key() -> Column:
    return col("ticker").isNotNull() & col("date").isNotNull()


def filter_valid_rows(raw: DataFrame, feed: Feed = STOCKS) -> DataFrame:
    """Keep rows with a non-null key and valid prices, and clean tickers. Does not deduplicate."""
    return raw.filter(has_bar_key() & has_valid_prices(feed)).withColumn(
        "ticker", clean_ticker()
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return each key's greatest ``precedence`` tuple (nulls lowest) and its ``versions`` count."""
    deduplicated = rows.groupBy(*keys).agg(
        F.max(struct(*precedence)).alias("winner"), count("*").alias("versions")
    )
    return deduplicated.select(*keys, "winner.*", "versions")


def deduplicate_bars(rows: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Keep the greatest row by ``precedence`` (nulls lowest) for each ticker and date.

    Each ticker goes to one task, so none may be a hot key. Later windows by date reuse the sort.
    """
    next_date = lead("date").over(
        Window.partitionBy("ticker").orderBy("date", *precedence)
    )
    flagged = rows.withColumn("_wins", ~next_date.eqNullSafe(col("date")))
    return flagged.filter("_wins").drop("_wins")


def deduplicate_closes(rows: DataFrame) -> DataFrame:
    """Return the latest close per ticker and date from valid or previously deduplicated rows."""
    return deduplicate_by_key(rows, BAR_KEY, CLOSE_PRECEDENCE).drop("versions")


def get_latest_closes(
    raw: DataFrame, feed: Feed = STOCKS, partitions: int | None = None
) -> DataFrame:
    """Return deduplicated ``ticker, date, ingested_at, close`` rows, which is all most jobs need.

    ``partitions`` works as in ``get_latest_bars``, but only hot tickers are sorted pre-shuffle.
    """
    if not partitions:
        return deduplicate_closes(filter_valid_rows(raw, feed))

    is_hot = _is_hot_ticker(raw)
    hot_closes = deduplicate_closes(filter_valid_rows(raw.filter(is_hot), feed))
    other_closes = filter_valid_rows(raw.filter(~is_hot), feed).select(
        hot_closes.columns
    )
    return deduplicate_bars(
        repartition_by_ticker(other_closes.unionByName(hot_closes), partitions),
        CLOSE_PRECEDENCE,
    )


def get_latest_bars(
    raw: DataFrame,
    feed: Feed = STOCKS,
    named: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Return full deduplicated bars with raw column names. ``named`` adds the wide name column.

    With ``partitions``, a single shuffle splits the bars into that many partitions by ticker. This
    also eagerly counts the rows per ticker to detect hot keys.
    """
    optional_prices = [price for price in PRICES if price not in feed.required_prices]
    cleaned_columns = {price: finite_or_null(col(price)) for price in optional_prices}
    precedence = BAR_PRECEDENCE
    if named:
        cleaned_columns[feed.name_column] = trim_whitespace(feed.name_column)
        precedence = (*precedence, feed.name_column)

    def clean_rows(rows: DataFrame) -> DataFrame:
        return (
            filter_valid_rows(rows, feed)
            .withColumns(cleaned_columns)
            .select(*BAR_KEY, *precedence)
        )

    if not partitions:
        return deduplicate_by_key(clean_rows(raw), BAR_KEY, precedence)

    is_hot = _is_hot_ticker(raw)
    hot_bars = deduplicate_by_key(clean_rows(raw.filter(is_hot)), BAR_KEY, precedence)
    candidates = (
        clean_rows(raw.filter(~is_hot))
        .withColumn("versions", lit(1))
        .unionByName(hot_bars)
    )
    # Sorted rows compress much better in the shuffle.
    repartitioned = repartition_by_ticker(
        candidates.sortWithinPartitions(BAR_KEY), partitions
    )
    version_count = F.sum("versions").over(Window.partitionBy(BAR_KEY))
    return deduplicate_bars(
        repartitioned.withColumn("versions", version_count), precedence
    )


def latest_stock_bars_query(raw_table: str, partitions: int) -> str:
    """Return the SQL version of ``get_latest_bars`` for stocks, with names, to define a view.

    Hot tickers are deduplicated by row number, which Spark also applies map-side. Unlike a max over
    structs, this lets a query over two such views reuse one shuffle for both.
    """
    name_column = STOCKS.name_column
    select_list = ", ".join(
        [*BAR_PRECEDENCE, f"{trim_whitespace_sql(name_column)} AS {name_column}"]
    )
    precedence = ", ".join([*BAR_PRECEDENCE, name_column])
    return f"""
        WITH usable AS (
            SELECT {clean_ticker_sql()} AS ticker, date, {select_list} FROM {raw_table}
            WHERE ticker IS NOT NULL AND date IS NOT NULL AND {valid_prices_sql(STOCKS)}
        ), sizes AS (
            SELECT {clean_ticker_sql()} AS flooding, sum(spelled) AS total
            FROM (SELECT ticker, count(*) AS spelled FROM {raw_table} GROUP BY ticker)
            GROUP BY ALL
        ), floods AS (
            SELECT flooding FROM sizes WHERE total > {_FLOOD_ROWS}
            ORDER BY total DESC, flooding LIMIT {_LISTED_FLOODS}
        ), ranked AS (
            SELECT /*+ BROADCAST(floods) */ *,
                row_number() OVER (PARTITION BY ticker, date ORDER BY ({precedence}) DESC) AS place
            FROM usable LEFT SEMI JOIN floods ON ticker = flooding
        ), candidates AS (
            SELECT /*+ BROADCAST(floods) */ * FROM usable LEFT ANTI JOIN floods ON ticker = flooding
            UNION ALL SELECT ticker, date, {precedence} FROM ranked WHERE place = 1
        ), gathered AS (
            SELECT /*+ REPARTITION({partitions}, ticker) */ *
            FROM (SELECT * FROM candidates SORT BY ticker, date)
        ), followed AS (
            SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date, {precedence}) AS next_date
            FROM gathered
        )
        SELECT ticker, date, {precedence} FROM followed WHERE next_date IS DISTINCT FROM date
    """


def get_closes_for_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the latest closes from valid ``rows`` for at least the tickers and dates in ``keys``.

    Most tickers need only a few recent days, which a pushed-down date filter selects. Older rows
    are kept only for the tickers that need a longer history. ``keys`` is read twice.
    """
    day, start_day = col("date"), col("since")
    start_days = keys.groupBy("ticker").agg(unix_date(F.min(day)).alias("since"))
    cutoff_day = lit(start_days.agg(percentile_approx(start_day, 0.25)).first()[0])
    history_filter = build_key_filter(
        start_days.filter(start_day < cutoff_day).select("ticker")
    )
    is_recent = day >= date_from_unix_date(cutoff_day)
    return deduplicate_closes(
        rows.filter(is_recent).unionByName(history_filter(rows.filter(~is_recent)))
    )


def rename_price_columns(bars: DataFrame) -> DataFrame:
    """Rename ``close`` to ``close_price`` and so on, to match the published schemas."""
    return bars.withColumnsRenamed(
        {name: f"{name}_price" for name in (*PRICES, "prev_close")}
    )


def _is_hot_ticker(raw: DataFrame) -> Column:
    """Return a predicate matching hot tickers in ``raw``, or all rows if too many are hot to list.

    It matches the raw ticker variants, so a scan can apply it without cleaning every row's ticker.
    """
    variant_counts = raw.dropna(subset="ticker").groupBy("ticker").count()
    ticker_counts = variant_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy(clean_ticker()))
    )
    hot_tickers = ticker_counts.filter(col("total") > _FLOOD_ROWS).take(
        _LISTED_FLOODS + 1
    )
    if len(hot_tickers) > _LISTED_FLOODS:
        return lit(True)
    return (
        col("ticker").isin([row.ticker for row in hot_tickers])
        if hot_tickers
        else lit(False)
    )
