import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from quotemill.llm.binary_codes import Quantizer
from quotemill.llm.embeddings import CosineSearchConfig, cluster_embeddings
from quotemill.llm.queries import near_duplicate_embeddings
from quotemill.llm.tables import read_table
from tests.llm.corpus import collect_by_id, compute_components, make_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return compute_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency, 1))].tolist()
    )


def collect_components(result_df) -> dict[int, tuple[int, int]]:
    rows = collect_by_id(result_df, "vec_id")
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows.values())
    return {vec_id: (row.component_id, row.n_links) for vec_id, row in rows.items()}


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    vector = np.eye(64)[:1]
    query = random_vectors_at_cosine(np.random.default_rng(0), vector, 0.8)
    z_scores = []
    for seed in range(1000):
        quantizer = Quantizer(64, seed)
        codes = quantizer.encode(vector)
        error = quantizer.estimates(codes, query).item() - 0.8
        z_scores.append(error / quantizer.standard_errors(codes, 0.8).item())
    assert abs(np.mean(z_scores)) < 0.1 and np.std(z_scores) == pytest.approx(
        1, abs=0.1
    )


def test_bound_keeps_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    config = CosineSearchConfig()
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    codes = config.quantizer(64).encode(vectors)
    left, right = config.undecided_pairs(
        codes, random_vectors_at_cosine(rng, vectors, 0.93)
    )
    assert (left == right).sum() == 2000 and (left != right).sum() < 10


@pytest.mark.parametrize("dimensions", [33, 64])
def test_sketch_estimates_are_unbiased(dimensions):
    vector = np.eye(dimensions)[:1]
    query = random_vectors_at_cosine(np.random.default_rng(0), vector, 0.99)
    z_scores = []
    for seed in range(1000):
        quantizer = Quantizer(dimensions, seed)
        codes = quantizer.encode(vector)
        sketches = quantizer.sketch(query)
        error = quantizer.estimates(codes, sketches).item() - 0.99
        z_scores.append(
            error / quantizer.standard_errors(codes, 0.99, sketches.steps[0]).item()
        )
    assert abs(np.mean(z_scores)) < 0.1 and np.std(z_scores) == pytest.approx(
        1, abs=0.1
    )


def test_sketches_keep_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    config = CosineSearchConfig()
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    quantizer = config.quantizer(64)
    sketches = quantizer.sketch(random_vectors_at_cosine(rng, vectors, 0.93))
    left, right = config.undecided_sketches(quantizer.encode(vectors), sketches, 64)
    assert (left == right).sum() == 2000 and (left != right).sum() < 10


@pytest.mark.parametrize(
    "search",
    [CosineSearchConfig(), CosineSearchConfig(cell_vectors=64, part_vectors=40)],
)
def test_components_and_degrees_match_brute_force(large_spark, search):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(400, 48)))
    chain = [base[0]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.95))
    cluster = random_vectors_at_cosine(rng, np.tile(base[1], (150, 1)), 0.965)
    near_threshold = [
        random_vectors_at_cosine(rng, base[:200], 0.9301),
        random_vectors_at_cosine(rng, base[200:], 0.9299),
    ]
    vectors = np.concatenate(
        [
            base,
            *near_threshold,
            chain,
            cluster,
            2 * base[:50],
            np.tile(base[2], (40, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)) - 500
    labels = rng.random(len(vectors)) < 0.1
    rows = list(zip(ids.tolist(), vectors.tolist(), map(int, labels), strict=True))
    result_df = cluster_embeddings(make_df(large_spark, rows, SCHEMA), search)
    assert collect_components(result_df) == brute_force_components(rows)


def test_invalid_or_incomparable_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [3.0], 1),
    ]
    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id, *_ in rows}
    rows += [
        (None, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        *2 * [(30, [1e-300, 1.1e-300], 1)],
    ]
    vectors_df = make_df(spark, rows, SCHEMA).withColumns(
        {"id": lit(0), "kept": lit("x")}
    )
    linked = {(None, 0, None, True): 1, (30, 2, 30, True): 2, (31, 2, 30, False): 1}
    assert (
        Counter(map(tuple, cluster_embeddings(vectors_df).collect()))
        == singletons | linked
    )
    assert cluster_embeddings(make_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    vectors_df = read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    expected = brute_force_components(vectors_df.collect())
    assert collect_components(near_duplicate_embeddings(spark, sample_dir)) == expected
