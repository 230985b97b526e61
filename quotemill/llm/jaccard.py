"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute the document frequency of every shingle. A shingle unique to one document counts toward
   its set size and is otherwise dropped. Most documents have too few shared shingles to match.
2. Apply prefix filtering: with shingles sorted by ascending frequency, similar sets must share a
   prefix shingle. Each such shingle's blocking key ("leader") is the minimum id of the documents
   with it in their prefix, and a document joins the block of each of its keys. Common phrases sort
   last, so they don't form blocks.
3. Within each block, join signature trees by dual-tree traversal to find all similar pairs.

Shingles are compared by 64-bit fingerprints; a collision only matters within a pair of documents.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, greatest, lit

from quotemill.llm.arrays import (
    distinct_per_row,
    listed,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    lengths_to_row_indices,
    unpack_binary_column,
)
from quotemill.llm.census import (
    BUNDLE_BYTES,
    DocumentBundles,
    KeyedAggregation,
    AggregationRequest,
)
from quotemill.llm.fingerprints import Words, hash_windows
from quotemill.llm.links import (
    find_links_in_blocks,
    select_representatives,
    with_connected_components,
)
from quotemill.llm.signature_tree import (
    SignatureTree,
    count_common_bits,
    find_similar_pairs,
    build_token_bitmaps,
)
from quotemill.llm.tables import stored
from quotemill.session import checkpoint_dataframe

SHINGLE_WORDS = 5
THRESHOLD = 0.8
PART_DOCUMENTS = 256

_PART_SHINGLES = 500_000
_PROFILE_SCHEMA = """
    id long, n_shingles long, twin_key binary, twins_link boolean, shared binary, prefix array<long>
"""


def _add_counts(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, starts, dtype=np.int64).clip(
        max=np.iinfo(np.uint32).max
    )


# A key collision inflates a shingle's frequency equally in all documents, so links are unaffected.
_DOCUMENT_COUNTS = KeyedAggregation("documents", np.uint32, np.uint32, _add_counts)


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    part_documents: int = PART_DOCUMENTS,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text is a single shingle. Two documents are linked if their similarity
    is at least ``threshold``, interpreted as an exact decimal. ``component_id`` is the minimum id
    in the connected component, and ``n_links`` counts the other directly linked rows.

    A null or empty text has no shingles and no links. A row with a null id has no links and a null
    component. Duplicate rows are all returned and treated as copies of each other. Ids should be
    unique: different texts with the same id may have their components merged. Texts are never
    truncated, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the threshold must be in (0, 1]."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)

    def request_counts(bundle: pa.Table) -> AggregationRequest:
        return _build_count_request(
            _build_shingle_sets(bundle["text"], shingle_words)[0]
        )

    def build_profiles(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, sizes = _build_shingle_sets(bundle["text"], shingle_words)
        return _build_shingle_profiles(
            bundle["doc_id"],
            shingles,
            sizes,
            _build_count_request(shingles).totals(responses),
            min_similarity,
        )

    bundles = DocumentBundles(
        docs.select(col("doc_id").cast("long"), "text"), bundle_bytes
    )
    counts = bundles.ask(_DOCUMENT_COUNTS, request_counts)
    profiles = stored(bundles.with_answers(counts, build_profiles, _PROFILE_SCHEMA))

    shingle_sets = stored(select_representatives(profiles.drop("twins_link")))
    members = shingle_sets.drop("prefix").join(
        checkpoint_dataframe(_find_blocking_keys(shingle_sets)), "twin_key"
    )
    load = greatest(lit(1 / part_documents), col("n_shingles") / _PART_SHINGLES)
    summaries = find_links_in_blocks(
        members.withColumn("leader", explode("leaders")),
        ["leader"],
        load,
        lambda tile, split_index: _find_links_in_tile(
            tile, split_index, min_similarity
        ),
    )
    components = with_connected_components(profiles.drop("shared", "prefix"), summaries)
    return components.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the count per text."""
    words = Words.of(pc.ascii_lower(texts))
    remaining = words.remaining()
    is_shingle = (remaining >= shingle_words) | (words.places() == 0)
    shingles = hash_windows(words.hashes(), remaining, shingle_words)[is_shingle]
    return distinct_per_row(shingles, lengths_to_offsets(is_shingle)[words.offsets])


def _build_count_request(shingles: np.ndarray) -> AggregationRequest:
    return AggregationRequest(
        _DOCUMENT_COUNTS, shingles, shingles, np.ones(len(shingles), np.uint32)
    )


def _build_shingle_profiles(
    ids: pa.ChunkedArray,
    shingles: np.ndarray,
    sizes: np.ndarray,
    counts: np.ndarray,
    min_similarity: Fraction,
) -> pa.Table:
    """Return each document's set size and, for candidates, its shared shingles and their prefix.

    Documents with the same size and shared shingles get the same ``twin_key``, since they are
    equally similar to any other document.
    """
    row_indices = lengths_to_row_indices(sizes)
    n_shared = np.bincount(row_indices[counts > 1], minlength=len(sizes))
    min_overlap = -(-sizes * min_similarity.numerator // min_similarity.denominator)
    is_candidate = (sizes > 0) & (n_shared >= min_overlap) & ids.is_valid().to_numpy()
    keep_mask = (counts > 1) & is_candidate[row_indices]
    shingles, counts, row_indices = (
        shingles[keep_mask],
        counts[keep_mask],
        row_indices[keep_mask],
    )
    offsets = lengths_to_offsets(n_shared * is_candidate)

    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate
    rarest_first = shingles[np.lexsort([counts, row_indices])]
    prefixes = rarest_first[concat_ranges(offsets[:-1], prefix_lengths)]

    def compute_dedup_key(row: int) -> bytes:
        content = (
            sizes[row].tobytes() + shingles[offsets[row] : offsets[row + 1]].tobytes()
        )
        return hashlib.blake2b(content, digest_size=16).digest()

    keys = [
        compute_dedup_key(row) if linkable else None
        for row, linkable in enumerate(is_candidate)
    ]
    return pa.table(
        {
            "id": ids,
            "n_shingles": sizes,
            "twin_key": pa.array(keys, pa.binary()),
            "twins_link": min_similarity.denominator * n_shared
            >= min_similarity.numerator * (2 * sizes - n_shared),
            "shared": pack_binary_column(shingles, offsets),
            "prefix": listed(
                prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
            ),
        }
    )


def _find_blocking_keys(shingle_sets: DataFrame) -> DataFrame:
    """Return the distinct blocking keys (``leaders``) of each set that shares a prefix shingle."""
    postings = shingle_sets.select("twin_key", "id", explode("prefix").alias("shingle"))
    block_keys = postings.groupBy("shingle").agg(
        F.min("id").alias("leader"), count("*").alias("sets")
    )
    # Checkpoint so that Spark can split a skewed join when many sets share a shingle.
    block_keys = checkpoint_dataframe(block_keys.filter(col("sets") > 1).drop("sets"))
    by_set = postings.join(block_keys, "shingle").groupBy("twin_key")
    return by_set.agg(collect_set("leader").alias("leaders"))


def _find_links_in_tile(
    tile: pa.Table, split_index: int, min_similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's similar pairs, excluding those that also share a smaller blocking key."""
    shingles, offsets = unpack_binary_column(tile["shared"], np.uint64)
    bitmaps = build_token_bitmaps(
        shingles, lengths_to_row_indices(np.diff(offsets)), len(tile)
    )
    sizes = tile["n_shingles"].to_numpy()
    right_tree = SignatureTree(bitmaps[split_index:], sizes[split_index:])
    left_tree = (
        SignatureTree(bitmaps[:split_index], sizes[:split_index])
        if split_index
        else right_tree
    )
    left, right = find_similar_pairs(left_tree, right_tree, min_similarity)
    right = right + split_index

    block_keys = tile["leaders"].combine_chunks()
    flat_keys = block_keys.flatten().to_numpy()
    row_indices = block_keys.value_parent_indices().to_numpy()
    is_smaller = flat_keys < tile["leader"][0].as_py()
    smaller_key_bitmaps = build_token_bitmaps(
        flat_keys[is_smaller], row_indices[is_smaller], len(tile)
    )
    is_new = (
        count_common_bits(smaller_key_bitmaps, left, smaller_key_bitmaps, right) == 0
    )
    return left[is_new], right[is_new]
