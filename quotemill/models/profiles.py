"""Risk profiles: k-means on each stock's percentile ranks for volatility, drawdown and growth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    lit,
    stddev_samp,
    when,
)

from quotemill.functions.numeric import log_change
from quotemill.models.histories import MIN_RETURNS
from quotemill.operators.ranking import with_rank
from quotemill.operators.series import (
    expanding_window,
    lag_bars,
    first_by_date,
    last_by_date,
)
from quotemill.session import checkpoint_dataframe

SCORES = ["volatility_score", "drawdown_score", "growth_score"]


def compute_risk_scores(closes: DataFrame) -> DataFrame:
    """Score each stock on each metric as the fraction of stocks with a lower value.

    Ranking puts the metrics on a common scale and keeps outliers from forming their own cluster.
    """
    close = col("close")
    metrics = (
        closes.withColumns(
            {
                "prev_close": lag_bars(close),
                "peak": F.max(close).over(expanding_window()),
            }
        )
        .groupBy("ticker")
        .agg(
            count("prev_close").alias("returns"),
            stddev_samp(log_change(close, col("prev_close"))).alias("volatility_score"),
            F.min(close / col("peak")).alias("drawdown_score"),
            (last_by_date(close) / first_by_date(close)).alias("growth_score"),
        )
        .filter(col("returns") >= MIN_RETURNS)
    )
    unpivoted = checkpoint_dataframe(metrics).unpivot(
        "ticker", SCORES, "measure", "value"
    )
    ranked = with_rank(unpivoted, col("value"), "rank", ["measure"], total="stocks")
    percentile = (col("rank") - 1) / col("stocks")
    return ranked.groupBy("ticker").agg(
        *[
            F.max(when(col("measure") == score, percentile)).alias(score)
            for score in SCORES
        ]
    )


def cluster_risk_profiles(closes: DataFrame, num_profiles: int = 4) -> DataFrame:
    """Return each stock's scores and ``profile`` cluster, numbered by ascending volatility."""
    scores = checkpoint_dataframe(compute_risk_scores(closes))
    all_scores_tied = scores.filter(greatest(*SCORES) > 0).isEmpty()
    if all_scores_tied:
        return scores.withColumn("profile", lit(0))
    features = scores.withColumn("features", array_to_vector(array(*SCORES)))
    model = KMeans(k=num_profiles, maxIter=100, tol=1e-3, seed=1).fit(features)
    centers = [tuple(center) for center in model.clusterCenters()]
    profile_by_cluster = lit([sorted(centers).index(center) for center in centers])
    profile = get(profile_by_cluster, col("prediction"))
    return model.transform(features).select(*scores.columns, profile.alias("profile"))
