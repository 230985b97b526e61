"""Cluster near-duplicate embeddings, prefiltering pairs with binary codes and confidence bounds.

1. Each vector is stored with its code, correction factor and sketch from ``binary_codes``.
2. Each label's codes are assigned to cells by random hyperplane LSH, over several rounds (the
   ``deal`` column). Larger labels get more hyperplanes to keep cell sizes stable, and enough rounds
   for a pair at the threshold to collide at least once with probability ``1 - miss_rate``.
3. Within a cell, codes and sketches estimate every pair's cosine similarity. A pair remains a
   candidate if its upper confidence bound reaches the threshold.
4. A full vector is shuffled only to cells where it has candidates, and only once per distinct
   candidate set. Candidate pairs are linked only after verification there in double precision.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    concat,
    exists,
    explode,
    forall,
    get,
    lit,
    log1p,
    log2,
    posexplode,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quotemill.llm.arrays import (
    listed,
    lengths_to_offsets,
    concat_ranges,
    unpack_binary_column,
)
from quotemill.llm.binary_codes import BinaryCodes, Quantizer, Sketches
from quotemill.llm.links import (
    find_links_in_blocks,
    map_tiles,
    select_representatives,
    with_connected_components,
)
from quotemill.llm.tables import stored
from quotemill.operators.joins import broadcast_if_small, join_lookup
from quotemill.session import checkpoint_dataframe

_CELL_KEYS = ("space", "deal", "cell")
_ENCODED_SCHEMA = (
    "twin_key binary, code binary, factor float, sketch binary, step float"
)
_CANDIDATES_SCHEMA = "twin_key binary, deal int, partners long"
_VALUES_PER_BATCH = 1 << 20
_FLOAT32_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CosineSearchConfig:
    """The minimum cosine similarity for a link, and the settings that control search recall.

    A pair exactly at the threshold is missed by LSH with probability ``miss_rate``, and by the
    default bound of ``confidence`` standard errors 6 times in 10 million. More similar pairs are
    missed less often.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-4
    confidence: float = 5.0
    cell_vectors: int = 512
    part_vectors: int = 768
    seed: int = 0
    _quantizers: dict[int, Quantizer] = field(
        default_factory=dict, init=False, repr=False
    )

    def quantizer(self, dimensions: int) -> Quantizer:
        if dimensions not in self._quantizers:
            self._quantizers[dimensions] = Quantizer(dimensions, self.seed)
        return self._quantizers[dimensions]

    def cells(
        self, unit_vectors: np.ndarray, n_planes: int, n_rounds: int
    ) -> np.ndarray:
        """Return each vector's cell in each of the first ``n_rounds`` LSH rounds."""
        rng = np.random.default_rng([self.seed, 1])
        normals = rng.normal(size=(n_rounds * n_planes, unit_vectors.shape[1]))
        sign_bits = (unit_vectors @ normals.T > 0).reshape(
            len(unit_vectors), n_rounds, n_planes
        )
        return sign_bits @ (1 << np.arange(n_planes))

    def undecided_pairs(
        self, codes: BinaryCodes, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (code, query) pairs that the confidence bound cannot rule out."""
        return self._undecided(self.quantizer(queries.shape[1]), codes, queries)

    def undecided_sketches(
        self, codes: BinaryCodes, sketches: Sketches, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs for sketched queries; quantization error widens the bound."""
        return self._undecided(self.quantizer(dimensions), codes, sketches)

    def _undecided(
        self, quantizer: Quantizer, codes: BinaryCodes, queries: np.ndarray | Sketches
    ) -> tuple[np.ndarray, np.ndarray]:
        steps = queries.steps if isinstance(queries, Sketches) else 0.0
        margins = self.confidence * quantizer.standard_errors(
            codes, self.threshold, steps
        )
        cutoffs = self.threshold - margins - _FLOAT32_TOLERANCE
        return np.nonzero(quantizer.estimates(codes, queries) >= cutoffs)


def cluster_embeddings(
    vectors: DataFrame, config: CosineSearchConfig | None = None
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` row.

    Vectors with the same label and dimension are linked if their cosine similarity meets the
    threshold, and never below it. ``component_id`` is the minimum id in the connected component,
    and that vector is ``kept``.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. A row with a null id also has no links, and is kept with a null
    ``component_id``. Duplicate rows are all returned and count as copies of each other. Ids should
    be unique: different vectors sharing an id may merge components. Other columns are ignored.
    """
    config = config or CosineSearchConfig()
    if not 0 < config.threshold < 1:
        raise ValueError("The threshold must be between 0 and 1.")
    encoded = stored(_encode_vectors(vectors, config))
    cell_assignments = stored(_assign_cells(select_representatives(encoded), config))
    candidates = (
        cell_assignments.join(
            broadcast_if_small(
                _find_rounds_with_new_candidates(cell_assignments, config)
            ),
            "twin_key",
        )
        .withColumn("deal", explode("deals"))
        .withColumn("cell", get("cells", "deal"))
    )
    link_summaries = find_links_in_blocks(
        candidates.drop("cells", "deals", "sketch", "step"),
        _CELL_KEYS,
        lit(1 / config.part_vectors),
        lambda tile, right_start: _find_links_in_tile(tile, right_start, config),
    )
    nodes = encoded.select("id", "twin_key", lit(True).alias("twins_link"))
    is_kept = col("id").eqNullSafe(col("component_id"))
    return with_connected_components(nodes, link_summaries).select(
        col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _encode_vectors(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Quantize each vector. Comparable vectors share a ``space``, which is null if invalid."""
    encoded_type = to_arrow_type(StructType.fromDDL(_ENCODED_SCHEMA))

    @arrow_udf(_ENCODED_SCHEMA)
    def encode_batch(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        encoded = [None] * len(spaces)
        for indices in _group_rows_by_space(spaces):
            unit_vectors = _normalize_vectors(embeddings.take(indices))
            quantizer = config.quantizer(unit_vectors.shape[1])
            quantized = (
                *quantizer.encode(unit_vectors),
                *quantizer.sketch(unit_vectors),
            )
            space = spaces[indices[0]].as_py().encode()
            for i, vector, bits, factor, levels, step in zip(
                indices, unit_vectors, *quantized, strict=True
            ):
                dedup_key = hashlib.blake2b(
                    space + vector.tobytes(), digest_size=16
                ).digest()
                encoded[i] = (dedup_key, bits.tobytes(), factor, levels.tobytes(), step)
        return pa.array(encoded, encoded_type)

    is_valid = (
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    space = concat(
        size("embedding").cast("string"), lit(":"), col("label").cast("string")
    )
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        when(is_valid, space).alias("space"),
        "embedding",
    )
    return rows.withColumn("coded", encode_batch("space", "embedding")).select(
        *rows.columns, "coded.*"
    )


def _assign_cells(distinct_vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_cells(
        spaces: pa.Array, embeddings: pa.Array, n_planes: pa.Array, n_rounds: pa.Array
    ) -> pa.Array:
        n_planes = n_planes.to_numpy()
        n_rounds = n_rounds.to_numpy()
        offsets = lengths_to_offsets(n_rounds)
        cells = np.empty(offsets[-1], np.int64)
        for indices in _group_rows_by_space(spaces):
            space_cells = config.cells(
                _normalize_vectors(embeddings.take(indices)),
                n_planes[indices[0]],
                n_rounds[indices[0]],
            )
            cells[concat_ranges(offsets[indices], n_rounds[indices])] = (
                space_cells.ravel()
            )
        return listed(cells, offsets)

    n_planes = ceil(log2(1 + col("count") / config.cell_vectors))
    collision_prob = F.pow(1 - math.acos(config.threshold) / math.pi, n_planes)
    n_rounds = ceil(math.log(config.miss_rate) / log1p(-collision_prob))
    space_counts = distinct_vectors.groupBy("space").count()
    lsh_params = checkpoint_dataframe(
        space_counts.select("space", n_planes.alias("planes"), n_rounds.alias("deals"))
    )
    cells = compute_cells("space", "embedding", "planes", "deals")
    return (
        join_lookup(distinct_vectors, lsh_params, "space")
        .withColumn("cells", cells)
        .drop("deals")
    )


def _find_rounds_with_new_candidates(
    cell_assignments: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Return the rounds (``deals``) in which each of a vector's candidate sets first appears.

    The first round in which a candidate pair collides is included for both vectors. No full vectors
    are shuffled here.
    """

    def find_candidate_pairs(
        tile: pa.Table, right_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        dimensions = int(tile["space"][0].as_py().partition(":")[0])
        queries = tile[right_start:]
        sketches = Sketches(
            _to_byte_matrix(queries["sketch"]), queries["step"].to_numpy()
        )
        left, right = config.undecided_sketches(
            _read_tile_codes(tile, right_start), sketches, dimensions
        )
        return tuple(_ordered_pairs(left, right + right_start))

    exploded = cell_assignments.select("*", posexplode("cells").alias("deal", "cell"))
    codes = exploded.select(*_CELL_KEYS, *StructType.fromDDL(_ENCODED_SCHEMA).names)
    candidate_sets = map_tiles(
        codes,
        _CELL_KEYS,
        lit(1 / config.part_vectors),
        find_candidate_pairs,
        _fingerprint_candidates,
        _CANDIDATES_SCHEMA,
    )
    first_rounds = candidate_sets.groupBy("twin_key", "partners").agg(
        F.min("deal").alias("deal")
    )
    return first_rounds.groupBy("twin_key").agg(collect_set("deal").alias("deals"))


def _fingerprint_candidates(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Fingerprint the candidate set of each row that appears in a pair."""
    src = np.append(left, right)
    dst = np.append(right, left)
    fingerprints = np.zeros(len(tile), np.int64)
    np.bitwise_xor.at(
        fingerprints, src, _to_byte_matrix(tile["twin_key"]).view(np.int64)[dst, 0]
    )
    candidate_sets = tile.select(["twin_key", "deal"]).append_column(
        "partners", pa.array(fingerprints)
    )
    return candidate_sets.filter(np.bincount(src, minlength=len(tile)) > 0)


def _find_links_in_tile(
    tile: pa.Table, right_start: int, config: CosineSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked pairs, excluding those that collided in an earlier round."""
    unit_vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    left, right = config.undecided_pairs(
        _read_tile_codes(tile, right_start), unit_vectors[right_start:]
    )
    pairs = _ordered_pairs(left, right + right_start)
    for cells in config.cells(
        unit_vectors, tile["planes"][0].as_py(), tile["deal"][0].as_py()
    ).T:
        pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]

    batches = np.array_split(
        pairs, pairs.shape[1] * unit_vectors.shape[1] // _VALUES_PER_BATCH + 1, axis=1
    )
    cosines = np.concatenate(
        [np.einsum("ij,ij->i", *unit_vectors[batch]) for batch in batches]
    )
    return tuple(pairs[:, cosines >= config.threshold])


def _read_tile_codes(tile: pa.Table, right_start: int) -> BinaryCodes:
    """Read the codes of a tile's left side, or of the whole tile if ``right_start`` is 0."""
    left_rows = tile[: right_start or len(tile)]
    return BinaryCodes(
        _to_byte_matrix(left_rows["code"]), left_rows["factor"].to_numpy()
    )


def _ordered_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack([left, right])[:, left < right]


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary_column(column)[0].reshape(len(column), -1)


def _group_rows_by_space(spaces: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices of each non-null space."""
    space_ids = spaces.dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(space_ids, kind="stable")
    yield from np.split(order, np.flatnonzero(np.diff(space_ids[order], prepend=-1)))[
        1:
    ]


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, scaling first to avoid overflow."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
