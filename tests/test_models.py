"""Test the models against single-machine brute-force implementations and held-out data."""

import math
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    exp,
    format_string,
    lit,
    randn,
    timestamp_seconds,
    when,
)

from quotemill import catalog
from quotemill.analytics.risk import compute_ewma_volatility
from quotemill.dataset import Dataset
from quotemill.models import anomalies, correlations, factors, queries
from quotemill.models.forecast import forecast_volatility
from quotemill.models.sector_classifier import suggest_sectors
from quotemill.operators.actions import get_latest_actions
from quotemill.operators.series import expanding_window
from tests.compare import assert_same_rows, run_sql, run_named_sql
from tests.rows import (
    action,
    bar,
    make_closes_df,
    collect_column,
    make_df,
    history,
    prices_from_log_returns,
    random_walk,
    weekday,
)

ANNUALIZATION_FACTOR = math.sqrt(252)


def returns_by_date(data_dir: str) -> pd.DataFrame:
    """Pivot log returns to one row per date and one column per ticker."""
    returns = run_named_sql(data_dir, "unrounded_returns")
    return returns.pivot(index="date", columns="ticker", values="log_return")


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("peer_correlations", correlations.closest_peers),
        ("correlation_clusters", correlations.linked_clusters),
    ],
)
def test_blockwise_correlations_match_reference_sql(spark, odd_dir, name, job):
    dataset = Dataset(spark, odd_dir)
    result = job(dataset.closes(), dataset.sectors(), block_size=2)
    assert_same_rows(result, run_sql(odd_dir, catalog.build_standalone_sql(name)))


@pytest.mark.parametrize("block_size", [8, 1024])
@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_factor_loadings_match_leading_eigenvector(spark, request, data, block_size):
    data = Dataset(spark, request.getfixturevalue(data))
    returns = returns_by_date(data.folder)
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0)
    classifications = run_named_sql(data.folder, "classifications")
    expected = []
    for country, members in classifications[
        classifications.ticker.isin(z_scores.columns)
    ].groupby("country"):
        gram_matrix = z_scores[members.ticker].T @ z_scores[members.ticker]
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        explained_share = eigenvalues[-1] / eigenvalues.sum()
        expected += [
            (*pair, country, explained_share)
            for pair in zip(members.ticker, loadings, strict=True)
        ]
    expected = pd.DataFrame(
        expected, columns=["ticker", "loading", "country", "explained_share"]
    )

    result = factors.compute_factor_loadings(data.closes(), data.sectors(), block_size)

    assert_same_rows(result, spark.createDataFrame(expected[result.columns]))


@pytest.fixture
def uncorrelated_dir(spark, tmp_path) -> str:
    """Write prices for 4,000 uncorrelated stocks, the worst case for an approximate search."""
    close = exp(F.sum(col("step")).over(expanding_window()) / 100)
    steps_df = spark.range(4000 * 80).select(
        format_string("T%d", col("id") % 4000).alias("ticker"),
        date_add(lit(date(2024, 1, 1)), (col("id") / 4000).cast("int")).alias("date"),
        timestamp_seconds(lit(0)).alias("ingested_at"),
        lit("Example Ltd").alias("company_name"),
        lit(100).cast("bigint").alias("volume"),
        randn(1).alias("step"),
    )
    bars_df = steps_df.withColumns(
        dict.fromkeys(("open", "high", "low", "close"), close)
    )
    bars_df.write.parquet(str(tmp_path / "raw_daily_prices.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_risk_profiles_have_exact_scores_and_compact_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    closes_by_ticker = (
        run_named_sql(data_dir, "bars").sort_values("date").groupby("ticker").close
    )
    features = pd.DataFrame(
        {
            "volatility_score": closes_by_ticker.apply(
                lambda closes: np.log(closes).diff().std()
            ),
            "drawdown_score": closes_by_ticker.apply(
                lambda closes: (closes / closes.cummax()).min()
            ),
            "growth_score": closes_by_ticker.last() / closes_by_ticker.first(),
        }
    )[closes_by_ticker.count() > 60]

    result = queries.risk_profile_clusters(spark, data_dir).sort("ticker").toPandas()

    points = result[features.columns].to_numpy()
    np.testing.assert_allclose(
        points, (features.rank(method="min") - 1) / len(features)
    )
    centroids = result.groupby("profile")[features.columns].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.volatility_score.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) == result.profile).mean() >= 0.98
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.profile]
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_garch_fit_is_consistent_and_no_worse_than_grid_search(spark, request, data):
    def evaluate_garch(returns, alpha, beta):
        variance = long_run_variance = np.mean(np.square(returns))
        log_likelihood = 0.0
        for value in returns:
            log_likelihood -= (math.log(variance) + value**2 / variance) / 2
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * value**2
                + beta * variance
            )
        return log_likelihood, ANNUALIZATION_FACTOR * math.sqrt(variance)

    data_dir = request.getfixturevalue(data)
    returns = returns_by_date(data_dir)
    fits = queries.garch_volatility_fit(spark, data_dir).sort("ticker").collect()

    eligible_tickers = returns.columns[
        (returns.count() >= 250) & (returns.abs().max() > 0)
    ]
    assert [fit.ticker for fit in fits] == eligible_tickers.tolist()
    for fit in fits:
        ticker_returns = returns[fit.ticker].dropna().tolist()
        grid = product((0, 0.03, 0.06, 0.09), (0.6, 0.8, 0.9))
        assert fit.observations == len(ticker_returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit[-2:] == pytest.approx(
            evaluate_garch(ticker_returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert (
            fit.log_likelihood
            >= max(evaluate_garch(ticker_returns, *params)[0] for params in grid) - 1e-9
        )


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_volatility_matches_recurrence_over_long_history(spark, decay):
    closes = [*random_walk(4000, seed=1), *[50.0] * 150, *random_walk(5000, seed=2)]
    squared_returns = pd.Series(100 * np.diff(np.log(closes))) ** 2
    expected = ANNUALIZATION_FACTOR * np.sqrt(
        squared_returns.ewm(alpha=1 - decay, adjust=False).mean()
    )
    result = compute_ewma_volatility(make_closes_df(spark, history("A", closes)), decay)
    np.testing.assert_allclose(
        collect_column(result, "ewma_volatility"), expected, rtol=1e-8
    )


def test_forecast_reports_trailing_and_forward_volatility_at_month_end(spark, odd_dir):
    expected = []
    for ticker, returns in returns_by_date(odd_dir).items():
        returns = returns.dropna()
        for end in range(90, len(returns) - 20):
            day, next_day = returns.index[end - 1 : end + 1]
            if day.year == 2025 and day.replace(day=1) != next_day.replace(day=1):
                trailing = returns.iloc[end - 30 : end]
                forward = returns.iloc[end : end + 21]
                expected.append(
                    (
                        ticker,
                        day,
                        ANNUALIZATION_FACTOR * trailing.std(),
                        ANNUALIZATION_FACTOR * forward.std(),
                    )
                )
    expected = pd.DataFrame(expected, columns=["ticker", "date", "baseline", "actual"])

    result = queries.volatility_forecast(spark, odd_dir)

    assert_same_rows(result.drop("predicted"), spark.createDataFrame(expected))
    assert all(
        0 <= predicted < math.inf for predicted in collect_column(result, "predicted")
    )


def test_forecast_has_no_lookahead_bias(spark, odd_dir):
    closes_df = Dataset(spark, odd_dir).closes()
    cutoff_date = date(2025, 1, 31)
    shock = when(col("date") > cutoff_date, dayofmonth("date")).otherwise(1)

    def get_january_forecasts(closes_df):
        return (
            forecast_volatility(closes_df, 2025)
            .where(col("date") <= cutoff_date)
            .drop("actual")
        )

    shocked_df = get_january_forecasts(
        closes_df.withColumn("close", col("close") * shock)
    )
    assert not shocked_df.isEmpty()
    assert_same_rows(shocked_df, get_january_forecasts(closes_df))


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_forecast_outperforms_trailing_volatility_baseline(spark, request, data):
    result = queries.volatility_forecast(
        spark, request.getfixturevalue(data)
    ).toPandas()
    errors = np.log1p(result[["predicted", "baseline"]]).sub(
        np.log1p(result.actual), axis=0
    )
    assert errors.predicted.abs().mean() < 0.95 * errors.baseline.abs().mean()


def test_sector_suggestions_outperform_majority_class_on_held_out_stocks(
    spark, large_dir
):
    result = queries.sector_suggestions(spark, large_dir).toPandas()
    test = result[result.role == "test"]
    train = result[result.role == "train"]
    baseline_accuracy = (test.known_sector == train.known_sector.mode()[0]).mean()
    assert (
        test.known_sector == test.predicted_sector
    ).mean() >= baseline_accuracy + 0.4


def test_held_out_labels_do_not_leak_into_sector_suggestions(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    result = (
        suggest_sectors(dataset.closes(), dataset.sectors()).sort("ticker").toPandas()
    )
    held_out = result.dropna(subset="known_sector").ticker[4::5].tolist()
    masked_sector = when(col("ticker").isin(held_out), "Hidden").otherwise(
        col("sector")
    )

    masked_result = suggest_sectors(
        dataset.closes(), dataset.sectors().withColumn("sector", masked_sector)
    )

    assert result.ticker[result.role == "test"].tolist() == held_out
    assert result.role.eq("unlabeled").equals(result.known_sector.isna())
    assert set(result.predicted_sector) <= set(
        result.known_sector[result.role == "train"]
    )
    assert (
        collect_column(masked_result, "predicted_sector", "ticker")
        == result.predicted_sector.tolist()
    )


def test_anomaly_scores_flag_injected_errors_but_not_splits_or_market_crashes(spark):
    rng = np.random.default_rng(0)
    market_returns = rng.normal(0, 1, 200)
    market_returns[120] = -18
    closes = {
        f"S{n}": prices_from_log_returns(market_returns + rng.normal(0, 1, 200))
        for n in range(8)
    }
    closes["S0"][50] *= 100
    closes["S1"][60:] = [close / 4 for close in closes["S1"][60:]]
    closes["S2"][70:] = [close / 4 for close in closes["S2"][70:]]
    rows = [row for ticker, series in closes.items() for row in history(ticker, series)]
    rows += [bar("S3", 80, closes["S3"][80], low=9999.0), bar("LONE", 0, 5)]

    scores_df = anomalies.compute_anomaly_scores(
        make_df(spark, rows),
        get_latest_actions(
            make_df(spark, [action("S1", 60, "split", 4.0)], "vendor_actions")
        ),
        make_df(
            spark,
            [{"ticker": ticker, "sector": "Energy"} for ticker in closes][:-1],
            "sectors",
        ),
        make_closes_df(spark, history("^X", prices_from_log_returns(market_returns))),
    )

    assert scores_df.where(col("score") >= 0).count() == 8 * 200 + 1
    assert sorted(
        scores_df.where("is_suspect").select("ticker", "date", "evidence").collect()
    ) == [
        ("S0", weekday(50), "move_undone_next_day"),
        ("S2", weekday(70), "lasting_jump"),
        ("S3", weekday(80), "impossible_values"),
    ]


def test_forecast_trains_on_a_single_month(spark):
    """Only CALM has prior-year training data, which ends in either low or high volatility."""

    def get_predictions(final_returns):
        log_returns = np.concatenate(
            [np.resize([1.0, -1.0], 110), np.resize(final_returns, 21)]
        )
        rows = history("CALM", prices_from_log_returns(log_returns)) + history(
            "NEW", random_walk(150, 1), 262
        )
        return np.array(
            collect_column(
                forecast_volatility(make_closes_df(spark, rows), 2025), "predicted"
            )
        )

    low_vol_predictions = get_predictions([1, -1])
    high_vol_predictions = get_predictions([5, -5])
    assert (
        len(low_vol_predictions) > 0
        and (high_vol_predictions > 2 * low_vol_predictions).all()
    )
