"""Synthetic test corpora and pure-Python helpers for verifying results."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two  words \n",
    "no break spaces  and \x1c\x85 controls \x00 too",
    "ÄÖÜ straße 日本語のテキスト 😀 🙂😀 é",
    "x" * 3000,
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def id_list(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def id_bytes(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", executed_plan(df))


def compute_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to (minimum ID in its connected component, node degree)."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    degrees = Counter(node for edge in edges for node in edge)
    return {
        node: (min(component), degrees[node]) for node, component in components.items()
    }
