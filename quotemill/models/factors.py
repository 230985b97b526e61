"""The first principal component of each country's standardized returns.

With Z as a country's stocks-by-days matrix, the loadings are the top eigenvector of ZZ'. A country
that fits into one block is solved in one task. A larger one is solved through Z'Z, which has the
same top eigenvalue, is only days by days, and can be summed over the country's blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    lit,
    sequence,
    size,
)

from quotemill.models.histories import (
    BLOCK_SIZE,
    MIN_RETURNS,
    calendar_of,
    return_histories,
    return_matrix,
    with_blocks,
)
from quotemill.operators.sectors import classifications
from quotemill.session import checkpoint_dataframe

_LOADINGS_SCHEMA = (
    "ticker string, country string, loading double, explained_share double"
)
_PRODUCTS_SCHEMA = "country string, blocks bigint, day int, other_day int, product double, day_total double"
_FACTOR_SCHEMA = "country string, blocks bigint, days array<int>, weights array<double>, explained_share double"


def compute_factor_loadings(
    closes: DataFrame, sectors: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each stock's country factor ``loading`` and the factor's explained variance ratio."""
    ticker_countries = classifications(sectors).select("ticker", "country").dropna()
    block_assignments = with_blocks(ticker_countries, ["country"], block_size)
    stocks = (
        return_histories(closes)
        .filter(size("returns") >= MIN_RETURNS)
        .filter(array_min("returns") < array_max("returns"))
        .join(block_assignments, "ticker")
    )
    is_multi_block = col("blocks") > 1
    if block_assignments.filter(is_multi_block).isEmpty():
        return _compute_loadings_single_task(stocks)
    stocks = checkpoint_dataframe(stocks)
    small = stocks.filter(~is_multi_block)
    large = stocks.filter(is_multi_block)
    return _compute_loadings_single_task(small).unionByName(
        _compute_loadings_blockwise(large)
    )


def _compute_loadings_single_task(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy("country").applyInArrow(
        _compute_country_loadings, _LOADINGS_SCHEMA
    )


def _compute_loadings_blockwise(stocks: DataFrame) -> DataFrame:
    """Compute loadings per block, replicating each country's daily factor weights to its blocks."""
    factors = (
        stocks.groupBy("country", "block")
        .applyInArrow(_compute_partial_gram, _PRODUCTS_SCHEMA)
        .groupBy("country", "blocks", "day", "other_day")
        .agg(F.sum("product").alias("product"), F.sum("day_total").alias("day_total"))
        .groupBy("country")
        .applyInArrow(_compute_factor_weights, _FACTOR_SCHEMA)
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    by_block = stocks.groupBy("country", "block").cogroup(
        factors.groupBy("country", "block")
    )
    return by_block.applyInArrow(_compute_block_loadings, _LOADINGS_SCHEMA)


def _standardize_returns(stocks: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Return Z, the z-scores of each stock's returns, with missing days filled with 0."""
    returns = return_matrix(stocks, calendar, missing=np.nan)
    centered = returns - np.nanmean(returns, axis=1, keepdims=True)
    return np.nan_to_num(centered / np.nanstd(centered, axis=1, ddof=1, keepdims=True))


def _top_eigenpair(gram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its eigenvector. Only the lower triangle is read."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvalues[-1], eigenvectors[:, -1]


def _build_loadings_table(
    stocks: pa.Table, loadings: np.ndarray, explained_share: float
) -> pa.Table:
    return pa.table(
        {
            "ticker": stocks["ticker"],
            "country": stocks["country"],
            "loading": loadings,
            "explained_share": np.full(len(loadings), explained_share),
        }
    )


def _compute_country_loadings(stocks: pa.Table) -> pa.Table:
    stocks = stocks.sort_by("ticker")
    z_scores = _standardize_returns(stocks, calendar_of(stocks))
    gram = z_scores @ z_scores.T
    eigenvalue, loadings = _top_eigenpair(gram)
    return _build_loadings_table(
        stocks, loadings * np.copysign(1, loadings.sum()), eigenvalue / np.trace(gram)
    )


def _compute_block_loadings(block: pa.Table, factors: pa.Table) -> pa.Table:
    (factor,) = factors.to_pylist()
    z_scores = _standardize_returns(block, np.array(factor["days"]))
    return _build_loadings_table(
        block, z_scores @ factor["weights"], factor["explained_share"]
    )


def _compute_partial_gram(block: pa.Table) -> pa.Table:
    """Compute one block's contribution to the lower triangle of Z'Z and the daily z-score sums."""
    calendar = calendar_of(block)
    z_scores = _standardize_returns(block, calendar)
    row_idx, col_idx = np.tril_indices(len(calendar))
    return pa.table(
        {
            "country": pa.repeat(block["country"][0], len(row_idx)),
            "blocks": pa.repeat(block["blocks"][0], len(row_idx)),
            "day": calendar[row_idx],
            "other_day": calendar[col_idx],
            "product": (z_scores.T @ z_scores)[row_idx, col_idx],
            "day_total": np.where(
                row_idx == col_idx, z_scores.sum(axis=0)[row_idx], 0.0
            ),
        }
    )


def _compute_factor_weights(gram_entries: pa.Table) -> pa.Table:
    """Compute daily weights, scaled and signed so that ``Z @ weights`` gives the loadings."""
    calendar, row_idx = np.unique(gram_entries["day"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(calendar, gram_entries["other_day"].to_numpy())
    gram = np.zeros((len(calendar), len(calendar)))
    gram[row_idx, col_idx] = gram_entries["product"].to_numpy()
    eigenvalue, eigenvector = _top_eigenpair(gram)
    day_totals = np.bincount(row_idx, weights=gram_entries["day_total"].to_numpy())
    return pa.table(
        {
            "country": gram_entries["country"][:1],
            "blocks": gram_entries["blocks"][:1],
            "days": [calendar],
            "weights": [
                eigenvector
                * np.copysign(1 / np.sqrt(eigenvalue), day_totals @ eigenvector)
            ],
            "explained_share": [eigenvalue / np.trace(gram)],
        }
    )
