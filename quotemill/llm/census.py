"""Aggregate text fingerprints across the corpus and return the totals to each document.

One row per word would shuffle many times the corpus size, and common phrases would skew tasks.
Instead, documents are partitioned into *bundles* of a few megabytes. Each bundle pre-aggregates its
fingerprints and sends the distinct keys, packed many per row, to their hash *buckets*. A bucket
aggregates the requests from all bundles and returns one response row per request row. Even a hot
key reaches its bucket only once per sender.

With millions of buckets, each row would hold a single key. So above ``MAX_FANOUT`` buckets,
requests go through *relays*. Each relay merges the requests of a few thousand bundles for a few
thousand buckets and forwards them. The totals are the same either way.

Rows are assigned to bundles before the first pass, and requests depend only on a bundle's content,
so a retried task sends the same requests in the same order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from quotemill.llm.arrays import (
    pack_binary_column,
    lengths_to_row_indices,
    find_run_starts,
    unpack_binary_column,
)
from quotemill.llm.spreading import salt_skewed_rows
from quotemill.llm.tables import compute_partition_count

BUNDLE_BYTES = 6 * 1024**2
MAX_FANOUT = 4096

_TASK_BYTES = 256 * 1024**2
_ROW_BYTES = 32
_HALF_KEY_BITS = np.uint64(32)
_REQUEST_SCHEMA = "receiver int, sender int, keys binary, values binary, onward binary"
_RESPONSE_SCHEMA = "census string, receiver int, sender int, totals binary"


@dataclass(frozen=True)
class KeyedAggregation:
    """An aggregation by key. ``combine(values, starts)`` reduces runs of values, like ``reduceat``.

    A bucket holds about a million keys at any corpus size, so a key's collision probability is
    1 in 4,000 with a 32-bit ``key_type`` and 1 in 10^13 with a 64-bit one.
    """

    name: str
    key_type: type
    value_type: type
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def answer(self, requests: pa.Table) -> pa.Table:
        """Aggregate one bucket's values by key and return the responses."""
        groups = _KeyGroups(unpack_binary_column(requests["keys"], self.key_type)[0])
        values = unpack_binary_column(requests["values"], self.value_type)[0]
        totals = self.combine(values[groups.order], groups.starts)
        return self.as_answers(requests, groups.spread(totals))

    def as_answers(self, requests: pa.Table, totals: np.ndarray) -> pa.Table:
        """Build one response row per request row, with each key replaced by its total."""
        offsets = unpack_binary_column(requests["values"], self.value_type)[1]
        return pa.table(
            {
                "census": pa.repeat(self.name, len(requests)),
                "receiver": requests["receiver"],
                "sender": requests["sender"],
                "totals": pack_binary_column(totals.astype(self.value_type), offsets),
            }
        )


class AggregationRequest:
    """One sender's input to an aggregation: 64-bit ``keys`` and their ``values``.

    The high 32 bits of a key's entry in ``routes`` select its bucket, which receives the key's low
    bits.
    """

    def __init__(
        self,
        census: KeyedAggregation,
        keys: np.ndarray,
        routes: np.ndarray,
        values: np.ndarray,
    ):
        self._census = census
        self._keys = keys
        self._values = values
        self._groups = _KeyGroups(keys)
        self._firsts = self._groups.order[self._groups.starts]
        self._routes = routes[self._firsts] >> _HALF_KEY_BITS
        self._sent = np.argsort(self._routes, kind="stable")

    def questions(
        self, sender: int, buckets: int, buckets_per_receiver: int = 1, first: int = 0
    ) -> pa.Table:
        """Build one request row per receiver, numbering receivers from ``first``."""
        aggregation, groups = self._census, self._groups
        bucket_ids = (self._routes[self._sent] * np.uint64(buckets)) >> _HALF_KEY_BITS
        receiver_ids, local_bucket_ids = np.divmod(
            bucket_ids.astype(np.int32), buckets_per_receiver
        )
        starts = find_run_starts(receiver_ids)
        offsets = np.append(starts, len(bucket_ids))
        keys = self._keys[self._firsts[self._sent]]
        values = aggregation.combine(self._values[groups.order], groups.starts)[
            self._sent
        ]
        return pa.table(
            {
                "receiver": first + receiver_ids[starts],
                "sender": np.full(len(starts), sender, np.int32),
                "keys": pack_binary_column(keys.astype(aggregation.key_type), offsets),
                "values": pack_binary_column(
                    values.astype(aggregation.value_type), offsets
                ),
                "onward": pack_binary_column(
                    local_bucket_ids.astype(np.uint16),
                    offsets if buckets_per_receiver > 1 else 0 * offsets,
                ),
            }
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide total for each key."""
        matching = responses.filter(pc.field("census") == self._census.name).sort_by(
            "receiver"
        )
        totals = np.empty(len(self._sent), self._census.value_type)
        totals[self._sent] = unpack_binary_column(matching["totals"], totals.dtype)[0]
        return self._groups.spread(totals)


class DocumentBundles:
    """Rows with a ``doc_id`` and ``text``, shuffled into bundles once and reused across passes.

    There are as many buckets as bundles, and each task processes its share of either sequentially.
    Duplicate rows that would overflow a bundle are salted across all bundles.
    """

    def __init__(self, docs: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> None:
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        hashed = docs.withColumn("spread", xxhash64("doc_id", "text"))
        docs, total_bytes = salt_skewed_rows(hashed, row_bytes, bundle_bytes)
        self._count = compute_partition_count(
            docs.sparkSession, total_bytes, bundle_bytes
        )
        self._tasks = compute_partition_count(
            docs.sparkSession, total_bytes, _TASK_BYTES
        )
        self._span = 1 if self._count <= MAX_FANOUT else math.isqrt(self._count)
        self._fanout = math.ceil(self._count / self._span)
        bundle_id = pmod("spread", lit(self._count)).cast("int")
        self._rows = self._dealt(
            docs.withColumn("bundle", bundle_id).drop("spread"), "bundle"
        )

    def ask(
        self,
        census: KeyedAggregation,
        build_request: Callable[..., AggregationRequest],
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate ``build_request(docs)`` over all bundles and return the responses.

        If given, each bundle's ``prior_responses`` are passed as a second argument.
        """
        buckets = self._count
        buckets_per_receiver = self._span
        fanout = self._fanout

        def build_request_rows(docs: pa.Table, *responses: pa.Table) -> pa.Table:
            bundle_id = docs["bundle"][0].as_py()
            return build_request(docs, *responses).questions(
                bundle_id, buckets, buckets_per_receiver, bundle_id - bundle_id % fanout
            )

        if prior_responses is None:
            bundles = self._rows.groupBy("bundle")
            requests = bundles.applyInArrow(
                lambda docs: build_request_rows(docs), _REQUEST_SCHEMA
            )
        else:
            requests = self.with_answers(
                prior_responses, build_request_rows, _REQUEST_SCHEMA
            )
        aggregate = self._answered if buckets_per_receiver == 1 else self._relayed
        return aggregate(census, requests)

    def with_answers(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle's documents with its responses and apply ``func``."""
        cogrouped = self._rows.groupBy("bundle").cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda docs, bundle_responses: func(docs, bundle_responses), schema
        )

    def _answered(self, census: KeyedAggregation, requests: DataFrame) -> DataFrame:
        buckets = self._dealt(requests, "receiver").groupBy("receiver")
        responses = buckets.applyInArrow(
            lambda bucket_requests: census.answer(bucket_requests), _RESPONSE_SCHEMA
        )
        return self._dealt(responses, "sender")

    def _relayed(self, census: KeyedAggregation, requests: DataFrame) -> DataFrame:
        buckets_per_receiver = self._span
        fanout = self._fanout

        def merge_requests(incoming: pa.Table) -> AggregationRequest:
            """Merge requests, keeping keys separate by bucket and routing by bucket index."""
            routes = (
                unpack_binary_column(incoming["onward"], np.uint16)[0].astype(np.uint64)
                << _HALF_KEY_BITS
            )
            keys = unpack_binary_column(incoming["keys"], census.key_type)[0] ^ routes
            return AggregationRequest(
                census,
                keys,
                routes,
                unpack_binary_column(incoming["values"], census.value_type)[0],
            )

        def forward_requests(incoming: pa.Table) -> pa.Table:
            relay_id = incoming["receiver"][0].as_py()
            return merge_requests(incoming).questions(
                relay_id, buckets=2**32, first=relay_id % fanout * buckets_per_receiver
            )

        def forward_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            return census.as_answers(
                incoming, merge_requests(incoming).totals(responses)
            )

        relays = self._dealt(requests, "receiver").groupBy("receiver")
        responses = self._answered(
            census, relays.applyInArrow(forward_requests, _REQUEST_SCHEMA)
        )
        relayed_responses = relays.cogroup(responses.groupBy("sender")).applyInArrow(
            forward_responses, _RESPONSE_SCHEMA
        )
        return self._dealt(relayed_responses, "sender")

    def _dealt(self, rows: DataFrame, partition_col: str) -> DataFrame:
        return rows.repartition(self._tasks, partition_col)


class _KeyGroups:
    """Sort-based grouping: ``order`` sorts the keys and ``starts`` marks where groups begin."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        self.starts = find_run_starts(keys[self.order])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per group to one per key, in the original key order."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = group_values[
            lengths_to_row_indices(np.diff(self.starts, append=len(self.order)))
        ]
        return values
