"""Exact pairwise correlations within groups of stocks, without materializing a row per pair.

Each group's correlation matrix is split into tiles, one per pair of stock blocks. A task computes
a tile with a few matrix products and reduces it to a few rows per stock. A typical group fits in
one tile; a large group is distributed over one task per tile.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, least, lit, sequence

from quotemill.models.histories import (
    BLOCK_SIZE,
    MIN_RETURNS,
    best_per_row,
    best_per_ticker,
    calendar_of,
    return_histories,
    return_matrix,
    with_blocks,
)
from quotemill.operators.components import find_component_roots
from quotemill.operators.joins import join_lookup
from quotemill.operators.sectors import classifications
from quotemill.session import checkpoint_dataframe

LINK_CORRELATION = 0.7

# Variance below this fraction of the sum of squares is rounding error; the series is constant.
_NOISE_FLOOR = 1e-12


class Tile(NamedTuple):
    """A correlation submatrix, where ``rows`` and ``columns`` are indices into ``stocks``."""

    stocks: pa.Table
    rows: np.ndarray
    columns: np.ndarray
    correlation: np.ndarray
    shared_days: np.ndarray

    def sides(self) -> list["Tile"]:
        """Return this tile and, unless it is on the diagonal, its transpose."""
        if self.rows is self.columns:
            return [self]
        transposed = Tile(
            self.stocks, self.columns, self.rows, self.correlation.T, self.shared_days.T
        )
        return [self, transposed]


def closest_peers(
    closes: DataFrame, sectors: DataFrame, places: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each stock's ``places`` most correlated peers in the same sector and country."""
    candidates = _map_tiles(
        closes,
        sectors,
        ["sector", "country"],
        block_size,
        partial(_find_top_peers, places=places),
        "ticker string, peer_ticker string, shared_days bigint, correlation double",
    )
    return best_per_ticker(candidates, "correlation", "peer_ticker", places)


def linked_clusters(
    closes: DataFrame,
    sectors: DataFrame,
    threshold: float = LINK_CORRELATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster each country's stocks into connected components of highly correlated pairs.

    Each tile emits a stock's degree and the smallest ticker in its tile-local component, so even
    a fully connected group yields only one edge per stock per tile.
    """
    local_clusters = checkpoint_dataframe(
        _map_tiles(
            closes,
            sectors,
            ["country"],
            block_size,
            partial(_find_local_clusters, threshold=threshold),
            "ticker string, country string, reached string, links bigint",
        )
    )
    roots = find_component_roots(local_clusters.select("ticker", "reached")).toDF(
        "ticker", "root"
    )
    stocks = (
        local_clusters.groupBy("ticker")
        .agg(F.min("country").alias("country"), F.sum("links").alias("links"))
        .join(roots, "ticker", "left")
        .withColumn("cluster_id", coalesce("root", "ticker"))
    )
    non_root_counts = roots.groupBy(col("root").alias("cluster_id")).count()
    cluster_size = coalesce("count", lit(0)) + 1
    return join_lookup(stocks, non_root_counts, "cluster_id", "left").select(
        "ticker", "country", "cluster_id", cluster_size.alias("cluster_size"), "links"
    )


def _map_tiles(
    closes: DataFrame,
    sectors: DataFrame,
    group_cols: Sequence[str],
    block_size: int,
    summarize: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    members = with_blocks(
        classifications(sectors).dropna(subset=group_cols), group_cols, block_size
    )
    return (
        return_histories(closes)
        .join(members, "ticker")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("row_block", least("block", "partner"))
        .withColumn("column_block", greatest("block", "partner"))
        .groupBy(*group_cols, "row_block", "column_block")
        .applyInArrow(
            lambda stocks: summarize(
                _compute_correlation_tile(stocks.sort_by("ticker"))
            ),
            schema,
        )
    )


def _compute_correlation_tile(stocks: pa.Table) -> Tile:
    """Compute the Pearson correlation of each pair over its overlapping days.

    The result is NaN for self-pairs, constant series and overlaps shorter than ``MIN_RETURNS``.
    """
    block_ids = stocks["block"].to_numpy()
    rows = np.flatnonzero(block_ids == stocks["row_block"].to_numpy())
    on_diagonal = stocks["row_block"][0] == stocks["column_block"][0]
    columns = (
        rows
        if on_diagonal
        else np.flatnonzero(block_ids == stocks["column_block"].to_numpy())
    )

    returns = return_matrix(stocks, calendar_of(stocks), missing=np.nan)
    present = 1.0 - np.isnan(returns)
    returns = np.nan_to_num(returns)
    x = returns[rows]
    has_x = present[rows]
    y = returns[columns].T
    has_y = present[columns].T
    n_days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = (x * x) @ has_y
    sum_sq_y = has_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)
    has_variance = (sq_dev_x > _NOISE_FLOOR * sum_sq_x) & (
        sq_dev_y > _NOISE_FLOOR * sum_sq_y
    )
    correlation = np.where(
        has_variance & (n_days >= MIN_RETURNS), correlation.clip(-1, 1), np.nan
    )
    if on_diagonal:
        correlation = (correlation + correlation.T) / 2
        np.fill_diagonal(correlation, np.nan)
    return Tile(stocks, rows, columns, correlation, n_days.astype(np.int64))


def _find_top_peers(tile: Tile, places: int) -> pa.Table:
    tables = []
    for side in tile.sides():
        stock_idx, peer_idx = best_per_row(side.correlation, places)
        top_peers = {
            "ticker": tile.stocks["ticker"].take(side.rows[stock_idx]),
            "peer_ticker": tile.stocks["ticker"].take(side.columns[peer_idx]),
            "shared_days": side.shared_days[stock_idx, peer_idx],
            "correlation": side.correlation[stock_idx, peer_idx],
        }
        tables.append(pa.table(top_peers))
    return pa.concat_tables(tables)


def _find_local_clusters(tile: Tile, threshold: float) -> pa.Table:
    """Return each stock's component root and degree within the tile.

    Diagonal tiles emit every stock; other tiles emit only stocks with at least one edge.
    """
    degrees = np.zeros(tile.stocks.num_rows, dtype=np.int64)
    for side in tile.sides():
        degrees[side.rows] = (side.correlation >= threshold).sum(axis=1)
    stock_idx, peer_idx = np.nonzero(tile.correlation >= threshold)
    roots = _label_connected_components(
        len(degrees), tile.rows[stock_idx], tile.columns[peer_idx]
    )
    clusters = pa.table(
        {
            "ticker": tile.stocks["ticker"],
            "country": tile.stocks["country"],
            "reached": tile.stocks["ticker"].take(roots),
            "links": degrees,
        }
    )
    return clusters if tile.rows is tile.columns else clusters.filter(degrees > 0)


def _label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes with their component's smallest index, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        min_roots, max_roots = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
