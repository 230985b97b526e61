"""Cluster blocks of candidates into connected components without materializing a row per pair.

A similarity operator assigns blocking keys so that any two similar items share a block, and finds
the linked pairs within each block. This module implements the steps common to all such operators:

* equivalent items are deduplicated and compared once, through a representative;
* large blocks are split into parts, and each pair of parts is a tile, processed independently;
* each tile emits one row per linked item, with its link count and minimum connected id;
* connected components over those rows merge the results across tiles.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from quotemill.operators.components import find_component_roots
from quotemill.operators.joins import broadcast_if_small
from quotemill.session import checkpoint_dataframe

# Takes a tile and the start index of its second part (0 for a single-part tile), and returns the
# row indices of both endpoints of every link. For two parts, it returns only links between them.
LinkFinder = Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]]


def select_representatives(items: DataFrame) -> DataFrame:
    """Return one row per non-null ``twin_key``, with its minimum ``id`` and row count (``twins``).

    Rows with the same key must match in all other columns. They are partially aggregated within
    each task before the shuffle.
    """
    first_values = [
        first(name).alias(name) for name in items.drop("id", "twin_key").columns
    ]
    by_key = items.dropna(subset="twin_key").groupBy("twin_key")
    return by_key.agg(F.min("id").alias("id"), count("*").alias("twins"), *first_values)


def find_links_in_blocks(
    members: DataFrame, block_cols: Sequence[str], load: Column, find_links: LinkFinder
) -> DataFrame:
    """Return ``twin_key, id, root, n_links`` for each linked representative in each tile.

    ``members`` has one row per representative and block. ``load`` is the fraction of a part's
    capacity that a member uses. If a pair shares several blocks, ``find_links`` must report it in
    only one of them.
    """
    schema = "twin_key binary, id long, root long, n_links long"
    return map_tiles(members, block_cols, load, find_links, _summarize_tile, schema)


def map_tiles(
    members: DataFrame,
    block_cols: Sequence[str],
    load: Column,
    find_links: LinkFinder,
    build_output: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Split blocks into tiles and apply ``build_output`` to each tile and its link endpoints."""
    block_sizes = members.groupBy(*block_cols).agg(
        count("*").alias("members"), F.sum(load).alias("load")
    )
    n_parts = least(ceil("load"), "members").cast("int")
    # Materialize so that Spark can split a skewed join when one block has many of the members.
    large_blocks = broadcast_if_small(
        block_sizes.filter(n_parts > 1).select(*block_cols, n_parts.alias("parts"))
    )
    tiles = (
        members.join(large_blocks, list(block_cols), "left")
        .fillna(1, "parts")
        .withColumn("part", pmod(F.hash("twin_key"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "other")
        # Otherwise Spark may reuse the join's partitioning and run all a block's tiles in one task.
        .repartition(*block_cols, "low", "high")
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("part")
        split_index = int(
            np.searchsorted(tile["part"].to_numpy(), tile["high"][0].as_py())
        )
        has_empty_part = tile["low"][0] != tile["high"][0] and split_index in (
            0,
            len(tile),
        )
        links = (
            np.empty((2, 0), np.int64)
            if has_empty_part
            else find_links(tile, split_index)
        )
        return build_output(tile, *links)

    return tiles.groupBy(*block_cols, "low", "high").applyInArrow(process_tile, schema)


def with_connected_components(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to items with ``id``, ``twin_key`` and ``twins_link``.

    ``twins_link`` indicates whether items with the same ``twin_key`` are linked to each other.
    Items with a null key have no links and are not shuffled.
    """
    summaries = checkpoint_dataframe(summaries)
    roots = find_component_roots(summaries.select("id", "root")).toDF(
        "least_twin", "root"
    )
    external_counts = summaries.groupBy("twin_key").agg(
        F.sum("n_links").alias("outward")
    )
    n_internal_links = when(col("twins_link"), col("twins") - 1).otherwise(0)
    n_links = n_internal_links + coalesce("outward", lit(0))
    components = (
        select_representatives(items.select("id", "twin_key", "twins_link"))
        .withColumnRenamed("id", "least_twin")
        .join(external_counts, "twin_key", "left")
        .filter(n_links > 0)
        .join(roots, "least_twin", "left")
        .select(
            "twin_key",
            n_links.alias("n_links"),
            coalesce("root", "least_twin").alias("root"),
        )
    )
    has_key = col("twin_key").isNotNull()
    # Checkpoint so that Spark can split a skewed join when many items share a key.
    keyed_items = items.filter(has_key).join(
        checkpoint_dataframe(components), "twin_key", "left"
    )
    return (
        keyed_items.unionByName(items.filter(~has_key), allowMissingColumns=True)
        .fillna(0, "n_links")
        .withColumn("component_id", coalesce("root", "id"))
        .drop("twin_key", "twins_link", "root")
    )


def _summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    ids = tile["id"].to_numpy()
    group_sizes = tile["twins"].to_numpy()
    n_links = np.bincount(
        np.append(left, right), group_sizes[np.append(right, left)], len(tile)
    )
    labels = _label_components(len(tile), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    summary = {
        "twin_key": tile["twin_key"],
        "id": ids,
        "root": min_ids[labels],
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(summary).filter(n_links > 0)


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum node, using union-find with path compression."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels
