"""Deduplicate substrings across documents using fixed-block anchors.

Every document is split into non-overlapping blocks of half the minimum match length, so that any
duplicate passage contains a complete block of the document that it duplicates.

1. The blocks of all documents are indexed, and probed with every rolling window of the same length.
2. Each hit is extended left and right into every window of the minimum match length that contains
   it. A probe's extensions are compared with those of all its anchors at once, by fingerprint, so
   even a passage shared by a million documents needs no pairwise comparisons.
3. Extensions that occur in an earlier document are merged into maximal spans and removed.

The texts are shuffled once. Most text has no hit and is never compared further.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from quotemill.llm.arrays import (
    listed,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
)
from quotemill.llm.census import (
    BUNDLE_BYTES,
    DocumentBundles,
    KeyedAggregation,
    AggregationRequest,
)
from quotemill.llm.fingerprints import Words, hash_windows

MIN_WORDS = 50

_RESULT_SCHEMA = """
    text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>
"""

_IS_BLOCK, _IS_REPEATED = 1, 2
_NO_DOCUMENT = np.iinfo(np.int64).max


def _merge_occurrence_flags(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    is_repeated = np.diff(starts, append=len(flags)) > 1
    return np.bitwise_or.reduceat(flags, starts) | (
        is_repeated * np.uint8(_IS_REPEATED)
    )


# A false positive only costs a few extensions, so 32-bit keys are enough for the index.
_INDEX = KeyedAggregation("index", np.uint32, np.uint8, _merge_occurrence_flags)
_FIRST_OWNER = KeyedAggregation("owner", np.uint64, np.int64, np.minimum.reduceat)


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words also found under a lower ``doc_id``.

    Every row is returned, with the original ``n_words``, ``n_removed``, and the maximal
    ``removed_spans`` as zero-based, end-exclusive word indices. Words are compared exactly and
    always against the input, ignoring the whitespace between them. Remaining text keeps its
    whitespace.

    Null, empty and short texts are unchanged, as are duplicates within a single document. Rows that
    share an id, including duplicate rows, are not deduplicated against each other. Rows with a null
    id are excluded from matching. Texts of any length are processed in full. Other columns are
    preserved unless their names collide with a result column.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = struct(
        *(docs[f"`{name}`"] for name in docs.drop(*result_schema.names).columns)
    )
    input_df = docs.select(
        col("doc_id").cast("long"), "text", passthrough.alias("others")
    )

    def probe_index(bundle: pa.Table) -> AggregationRequest:
        return _Bundle.of(bundle, min_words).probes()

    def extend_hits(bundle: pa.Table, aggregates: pa.Table) -> AggregationRequest:
        return _Bundle.of(bundle, min_words).extensions(aggregates)[1]

    def remove_spans(bundle: pa.Table, aggregates: pa.Table) -> pa.Table:
        return _Bundle.of(bundle, min_words).without_repeats(aggregates)

    bundles = DocumentBundles(input_df, bundle_bytes)
    hits = bundles.ask(_INDEX, probe_index)
    owners = bundles.ask(_FIRST_OWNER, extend_hits, hits)
    schema = StructType([input_df.schema["others"], *result_schema])
    return bundles.with_answers(hits.union(owners), remove_spans, schema).select(
        "others.*", *result_schema.names
    )


@dataclass(frozen=True)
class _Bundle:
    """A batch of documents, with one entry per word in ``hashes``, ``remaining`` and ``has_id``."""

    docs: pa.Table
    min_words: int
    words: Words
    hashes: np.ndarray
    remaining: np.ndarray
    has_id: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, min_words: int) -> "_Bundle":
        words = Words.of(docs["text"])
        has_id = np.repeat(docs["doc_id"].is_valid().to_numpy(), words.counts())
        return cls(docs, min_words, words, words.hashes(), words.remaining(), has_id)

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self) -> AggregationRequest:
        """Build the index request for all block-length rolling windows, flagging aligned blocks."""
        is_probe = self._fits(self.block_words)
        keys = hash_windows(self.hashes, self.remaining, self.block_words)[is_probe]
        return AggregationRequest(
            _INDEX, keys, keys, self._is_block()[is_probe] * np.uint8(_IS_BLOCK)
        )

    def extensions(self, aggregates: pa.Table) -> tuple[np.ndarray, AggregationRequest]:
        """Return the start positions of the hits' extensions and a request for their first owners.

        Only extensions that contain an anchor block submit their ``doc_id`` as a candidate owner.
        """
        is_hit = self._fits(self.block_words)
        is_hit[is_hit.copy()] = (
            self.probes().totals(aggregates) == _IS_BLOCK | _IS_REPEATED
        )
        starts = np.flatnonzero(self._reaches(is_hit) & self._fits(self.min_words))
        is_anchored = self._reaches(is_hit & self._is_block())[starts]
        candidate_owners = np.where(is_anchored, self._ids_at(starts), _NO_DOCUMENT)
        keys, partition_keys = (
            hash_windows(self.hashes, self.remaining, self.min_words, family)[starts]
            for family in (1, 2)
        )
        return starts, AggregationRequest(
            _FIRST_OWNER, keys, partition_keys, candidate_owners
        )

    def without_repeats(self, aggregates: pa.Table) -> pa.Table:
        starts, request = self.extensions(aggregates)
        starts = starts[request.totals(aggregates) < self._ids_at(starts)]
        rows = self.words.rows()[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.min_words) | (np.diff(rows) != 0)
        span_starts = starts[is_boundary[:-1]]
        span_ends = starts[is_boundary[1:]] + self.min_words
        rows = rows[is_boundary[:-1]]

        span_offsets = np.searchsorted(rows, np.arange(len(self.docs) + 1))
        doc_starts = self.words.offsets[rows]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "others": self.docs["others"],
                "text": self._texts_without(span_starts, span_ends, rows, span_offsets),
                "n_words": self.words.counts(),
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed_spans": listed(spans, span_offsets),
            }
        )

    def _texts_without(
        self,
        span_starts: np.ndarray,
        span_ends: np.ndarray,
        rows: np.ndarray,
        span_offsets: np.ndarray,
    ) -> pa.ChunkedArray:
        """Remove each span with its trailing whitespace (leading, if the span ends the text)."""
        words = self.words
        is_prefix = span_starts == words.offsets[rows]
        is_suffix = span_ends == words.offsets[rows + 1]
        byte_starts = np.where(
            is_suffix & ~is_prefix,
            words.ends[span_starts - 1],
            words.starts[span_starts],
        )
        byte_ends = np.where(
            is_suffix, words.ends[span_ends - 1], words.starts[span_ends - is_suffix]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
        offsets = (
            words.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        texts = pack_binary_column(words.data[keep_mask], offsets).cast(pa.string())
        return pc.if_else(self.docs["text"].is_valid(), texts, None)

    def _fits(self, width: int) -> np.ndarray:
        return self.has_id & (self.remaining >= width)

    def _is_block(self) -> np.ndarray:
        return self.words.places() % self.block_words == 0

    def _reaches(self, is_marked: np.ndarray) -> np.ndarray:
        """Return whether the ``min_words`` window at each word fully contains a marked block."""
        contains_block = is_marked.copy()
        for shift in range(1, self.min_words - self.block_words + 1):
            contains_block[:-shift] |= is_marked[shift:]
        return contains_block

    def _ids_at(self, places: np.ndarray) -> np.ndarray:
        return self.docs["doc_id"].fill_null(0).to_numpy()[self.words.rows()[places]]
