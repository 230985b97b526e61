"""A GARCH(1,1) model per stock, with its long-run variance fixed at the mean squared return.

The variance recursion must be evaluated sequentially by day, so each step is vectorized across a
block of stocks and all of their candidate parameters.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, size

from quotemill.functions.numeric import TRADING_DAYS_PER_YEAR
from quotemill.models.histories import in_blocks, return_histories

MIN_OBSERVATIONS = 250

# Upper bound on alpha + beta, which keeps the variance mean-reverting.
MAX_PERSISTENCE = 0.999

# Initial (alpha, beta) candidates: the typical range for daily stock returns, plus low-persistence
# values that fit histories with a few extreme days.
_INITIAL_GUESSES = (
    *product((0.0, 0.03, 0.06, 0.09), (0.6, 0.8, 0.9)),
    *((0.02, 0.97), (0.2, 0.6), (0.1, 0.1), (0.5, 0.1)),
)

# Search over alpha and ln(1 - alpha - beta), since the likelihood ridge aligns with those axes.
_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=2)))
_INITIAL_STEP = np.array([0.02, 0.5])
_SEARCH_STEPS = 20

_SCHEMA = (
    "ticker string, observations bigint, alpha double, beta double, log_likelihood double, "
    "next_volatility double"
)


def fit_garch(closes: DataFrame, min_observations: int = MIN_OBSERVATIONS) -> DataFrame:
    """Fit each stock's GARCH(1,1) parameters and forecast its annualized next-day volatility."""
    return (
        return_histories(closes)
        .filter(size("returns") >= min_observations)
        .filter(exists("returns", lambda value: value != 0))
        .select("ticker", "returns")
        .mapInArrow(_fit_batches, _SCHEMA)
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in in_blocks(batches):
        lengths = pc.list_value_length(block["returns"]).to_numpy().astype(np.int64)
        squared_returns = np.zeros((len(lengths), lengths.max()))
        is_observed = np.arange(lengths.max()) < lengths[:, None]
        squared_returns[is_observed] = pc.list_flatten(block["returns"]).to_numpy() ** 2

        alpha, beta = _to_alpha_beta(
            _run_pattern_search(squared_returns, lengths)[:, None]
        )
        log_likelihood, variance = _run_garch_recursion(
            squared_returns, lengths, alpha, beta
        )
        yield pa.record_batch(
            {
                "ticker": block["ticker"],
                "observations": lengths,
                "alpha": alpha[:, 0],
                "beta": beta[:, 0],
                "log_likelihood": log_likelihood[:, 0],
                "next_volatility": np.sqrt(TRADING_DAYS_PER_YEAR * variance[:, 0]),
            }
        )


def _run_pattern_search(squared_returns: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Maximize the likelihood by pattern search. Steps grow on axes that move, else they halve."""
    stock_idx = np.arange(len(lengths))

    def find_best_index(candidates: np.ndarray) -> np.ndarray:
        return _run_garch_recursion(
            squared_returns, lengths, *_to_alpha_beta(candidates)
        )[0].argmax(axis=1)

    initial_points = np.array(
        [(alpha, np.log(1 - alpha - beta)) for alpha, beta in _INITIAL_GUESSES]
    )
    points = initial_points[
        find_best_index(np.tile(initial_points, (len(stock_idx), 1, 1)))
    ]
    step_sizes = np.tile(_INITIAL_STEP, (len(stock_idx), 1))
    for _ in range(_SEARCH_STEPS):
        candidates = _clip_to_bounds(
            points[:, None] + _DIRECTIONS * step_sizes[:, None]
        )
        best_idx = find_best_index(candidates)
        points = candidates[stock_idx, best_idx]
        step_sizes *= np.where(_DIRECTIONS[best_idx] == 0, 0.5, 1.5)
    return points


def _clip_to_bounds(points: np.ndarray) -> np.ndarray:
    """Clip to the feasible region, with a margin so rounding can't exceed ``MAX_PERSISTENCE``."""
    log_slack = points[..., 1].clip(np.log(1 - MAX_PERSISTENCE) + 1e-9, 0)
    return np.stack([points[..., 0].clip(0, 1 - np.exp(log_slack)), log_slack], axis=-1)


def _to_alpha_beta(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    alpha = points[..., 0].copy()
    return alpha, np.maximum(1 - np.exp(points[..., 1]) - alpha, 0)


def _run_garch_recursion(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and next-day variance for each stock and candidate."""
    long_run_variance = (squared_returns.sum(axis=1) / lengths)[:, None]
    omega = long_run_variance * (1 - alpha - beta)
    variance = long_run_variance * np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    log_likelihood = np.empty_like(alpha)
    next_variance = np.empty_like(alpha)
    masks_by_length = {length: lengths == length for length in set(lengths.tolist())}
    for day, squared_return in enumerate(squared_returns.T[..., None], start=1):
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
        if day in masks_by_length:
            mask = masks_by_length[day]
            log_likelihood[mask], next_variance[mask] = (
                -0.5 * loss[mask],
                variance[mask],
            )
    return log_likelihood, next_variance
