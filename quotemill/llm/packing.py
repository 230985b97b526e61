"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are then assigned, longest first, to the
open sequence with the smallest remaining capacity that fits them. A segment tree over the
remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, so the packing plan is computed from counts per length,
for whole ranges of equivalent sequences at a time. Spark numbers the pieces of each length and
joins them to the plan. The result matches a single pass of best-fit decreasing over the whole
corpus, without the wasted capacity of packing each partition independently.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from quotemill.llm.spreading import salt_skewed_rows
from quotemill.llm.tables import get_shuffle_partitions, stored
from quotemill.llm.tokenizer import ID_TYPE

SEQUENCE_CAPACITY = 1024
MAX_TIED_PIECES = 10_000


class Placement(NamedTuple):
    """Assigns pieces ``[first, first + count)`` of one length to consecutive sequences starting at
    ``first_sequence``. Each already holds ``used`` tokens and receives ``per_sequence`` pieces.
    """

    length: int
    first: int
    count: int
    per_sequence: int
    first_sequence: int
    used: int


def split_into_pieces(
    tokens: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split the ``ids`` from ``with_token_ids`` into ``doc_id, piece, start, length, ids`` rows.

    A document longer than ``capacity`` is split into pieces of that length, with the remainder in
    the first piece. Null or empty ids produce no rows, and other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / bytes_per_id).cast("long")
    ends = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity).cast("long"))
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    pieces = tokens.select(
        "doc_id", "ids", posexplode(when(n_tokens > 0, ends)).alias("piece", "end")
    )
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        substr("ids", start * bytes_per_id + 1, length * bytes_per_id).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row from ``split_into_pieces`` a zero-based ``sequence_id`` and an ``offset``.

    Every row is assigned exactly once, including duplicates and rows with a null ``doc_id``. Ties
    in length are broken by a hash of ``doc_id`` and ``piece``, then by the rest of the row. If more
    than ``MAX_TIED_PIECES`` rows share both, their input position is used. Empty input produces no
    sequences. Existing ``sequence_id`` and ``offset`` columns are replaced; others are preserved.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset"))
    # Safe on the driver: at most one row per length, and the capacity bounds the plan size.
    counts = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = spark.createDataFrame(
        _plan_to_table(plan_best_fit(counts, capacity)), schema
    )

    relative_index = col("number") - col("first")
    joined = _number_pieces_by_length(pieces).join(broadcast(plan), "length")
    return joined.filter(
        (relative_index >= 0) & (relative_index < col("count"))
    ).select(
        "row.*",
        (col("first_sequence") + floor(relative_index / col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("used") + relative_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its ``pieces`` for attention masking."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "piece")))
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces.alias("pieces"),
    )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit decreasing plan for ``counts[length]`` pieces of each length.

    Each length creates at most three new sequence ranges, and a sequence holds at most
    ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded regardless of the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")
    sequences = OpenSequences(capacity)
    sequences.add(capacity, range(sum(counts.values())))
    plan = []
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            free_space, sequence_ids = sequences.take_tightest(length)
            # A sequence that receives a piece remains the best fit until no more pieces fit.
            per_sequence = min(free_space // length, n_remaining)
            filled_ids = sequence_ids[: n_remaining // per_sequence]
            count = len(filled_ids) * per_sequence
            plan.append(
                Placement(
                    length,
                    n_placed,
                    count,
                    per_sequence,
                    sequence_ids.start,
                    capacity - free_space,
                )
            )
            sequences.add(free_space, sequence_ids[len(filled_ids) :])
            sequences.add(free_space - per_sequence * length, filled_ids)
            n_placed += count
    return plan


class OpenSequences:
    """Ranges of sequence ids, grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a range with the smallest free space that fits ``length``. One must exist."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(self._greatest[2 * node : 2 * node + 2])


def _plan_to_table(plan: list[Placement]) -> pa.Table:
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    return pa.table(dict(zip(Placement._fields, columns, strict=True)))


def _number_pieces_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, salting to avoid skew from common lengths."""
    n_salts = get_shuffle_partitions(pieces.sparkSession)
    hashed = pieces.select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("spread")
    )
    salted, _ = salt_skewed_rows(hashed, lit(1), MAX_TIED_PIECES)
    salted = salted.withColumn("salt", pmod("spread", lit(n_salts)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_sizes = salted.groupBy("length", "salt").count()
    group_offsets = group_sizes.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("spread", "row")
    )
    numbered = salted.withColumn("in_group", row_number).join(
        group_offsets, ["length", "salt"]
    )
    return numbered.select(
        "row", "length", (col("before") + col("in_group") - 1).alias("number")
    )
