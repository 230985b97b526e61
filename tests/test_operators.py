"""Test the distributed operators against plain Python results."""

import statistics

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quotemill.operators.components import find_component_roots
from quotemill.operators.joins import fits_broadcast, join_as_of, join_lookup
from tests.compare import assert_same_rows
from tests.measure import get_max_input_rows
from tests.rows import collect_column, weekday


@pytest.fixture(scope="module")
def numbers(spark):
    """Build skewed groups with ties, near-ties, nulls, signed zeros and extreme values."""
    rng = np.random.default_rng(0)
    groups = {
        "large": [
            *rng.normal(0, 50, 300).round(1).tolist(),
            *[1.0] * 200,
            0.0,
            -0.0,
            None,
        ],
        "dense": (1 + rng.random(101) / 1e6).tolist(),
        None: [-1e300, 1e-300, 1.7e308, 1.7e308],
        "void": [None],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    non_null_values = {
        group: [x for x in values if x is not None] for group, values in groups.items()
    }
    return spark.createDataFrame(rows, "group string, x double"), non_null_values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_plain_join_when_too_large_to_broadcast(large_spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 50 != 1, col("id"))
    facts_df = large_spark.range(9000).select(join_key.alias("key"), "id")
    lookup_df = large_spark.range(1, 9000, 2).selectExpr("id AS key", "-id AS value")

    assert_same_rows(
        join_lookup(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("5000", False), ("5k", False), ("1MB", True)],
)
def test_fits_broadcast_uses_session_threshold(spark, threshold, fits):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (
        fits_broadcast(session.range(10).selectExpr("repeat('x', 1000) AS name"))
        == fits
    )


def test_as_of_join_only_fills_forward(spark):
    series_df = spark.createDataFrame(
        [("a", weekday(1), 10), ("a", weekday(3), 30), ("b", weekday(9), 90)],
        "key string, since date, value int",
    )
    facts_df = spark.createDataFrame(
        [("a", None), *[("a", weekday(day)) for day in (0, 1, 2, 3, 8, 500)]],
        "key string, date date",
    )
    joined_df = join_as_of(facts_df, col("date"), series_df, "since", ["key"])
    assert collect_column(joined_df, "value") == [None, None, 10, 10, 30, 30, 30]


def test_as_of_join_spans_years_without_exploding_to_daily_rows(spark):
    series_dates = [date(2020, 12, 30), date(2023, 1, 2), date(9999, 12, 31)]
    series_df = spark.createDataFrame(
        [("a", day) for day in series_dates], "key string, since date"
    )
    fact_dates = [
        date(2020, 12, 31),
        date(2021, 6, 1),
        date(2023, 1, 1),
        series_dates[1],
        date(5000, 1, 1),
        series_dates[2],
    ]
    facts_df = spark.createDataFrame(
        [("a", day) for day in fact_dates], "key string, date date"
    )

    joined_df = join_as_of(facts_df, col("date"), series_df, "since", ["key"]).orderBy(
        "date"
    )

    assert [row.since for row in joined_df.collect()] == [series_dates[0]] * 3 + [
        series_dates[1]
    ] * 2 + [series_dates[2]]
    assert get_max_input_rows(joined_df, "BroadcastExchange") < 10_000


def test_connected_components_span_long_chains_and_ignore_self_loops(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    star = [(199, leaf) for leaf in range(100, 120)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, *star, (7, 7), (500, 500)]
    )

    assert dict(find_component_roots(edges_df).collect()) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 120), 199], 100),
    }
