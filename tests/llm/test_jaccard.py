import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm import signature_tree
from quotemill.llm.arrays import lengths_to_row_indices
from quotemill.llm.jaccard import jaccard_classes
from quotemill.llm.queries import shingle_classes
from quotemill.llm.signature_tree import (
    SignatureTree,
    find_similar_pairs,
    build_token_bitmaps,
)
from quotemill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    compute_components,
    make_df,
    random_words,
    words_of,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set:
    words = words_of((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_links(sets: dict[int, set], percent: int) -> list[tuple[int, int]]:
    def meets_threshold(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    return [
        (a, b) for a, b in combinations(sets, 2) if meets_threshold(sets[a], sets[b])
    ]


def assert_matches_brute_force(
    result_df, texts: dict[int, str], width: int, percent: int
) -> None:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    expected = compute_components(
        shingle_sets, brute_force_links(shingle_sets, percent)
    )
    rows = collect_by_id(result_df)
    assert {
        doc_id: (row.component_id, row.n_links) for doc_id, row in rows.items()
    } == expected
    assert all(
        row.n_shingles == len(shingle_sets[doc_id]) for doc_id, row in rows.items()
    )


def apply_random_edit(rng: random.Random, words: list[str]) -> list[str]:
    position = rng.randrange(len(words) + 1)
    inserted_words = random_words(rng, rng.randrange(2), rng.choice([3, 10**9]))
    return words[:position] + inserted_words + words[position + rng.randrange(3) :]


@pytest.mark.parametrize(
    "width, percent, part", [(4, 85, 256), (5, 80, 16), (1, 50, 40)]
)
def test_components_and_degrees_match_brute_force(spark, width, percent, part):
    rng = random.Random(percent)
    footer = random_words(rng, 15)
    corpus = [
        random_words(rng, rng.choice([3, 10, 40, 90])) + footer for _ in range(25)
    ]
    corpus += [random_words(rng, rng.randrange(1, 9), vocabulary=2) for _ in range(40)]
    for _ in range(350):
        corpus.append(
            apply_random_edit(rng, rng.choice([corpus[0], *corpus[-30:], *corpus]))
        )
    template = random_words(rng, 70)
    long_text = random_words(rng, 40_000)
    corpus += [apply_random_edit(rng, template) for _ in range(120)] + [
        long_text,
        long_text[5:],
    ]
    texts = [rng.choice([str, str.upper])(" ".join(words)) for words in corpus]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É a", "é a"]
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    result_df = jaccard_classes(
        make_df(spark, texts.items()), width, percent / 100, part, 40_000
    )
    assert_matches_brute_force(result_df, texts, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    rows = collect_by_id(jaccard_classes(make_df(spark, enumerate(texts)), 1, 0.85))
    assert [rows[doc_id].component_id for doc_id in range(3)] == [0, 0, 2]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "a b"), (4, "a b"), (4, "a b"), (9, "A  b"), (2, None), (3, None)]
    docs_df = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "doc_id long, text string, id int, bundle int",
    )
    expected = {
        (None, 1, None, 0): 1,
        (4, 1, 4, 2): 2,
        (9, 1, 4, 2): 1,
        (2, 0, 2, 0): 1,
        (3, 0, 3, 0): 1,
    }
    assert Counter(map(tuple, jaccard_classes(docs_df).collect())) == expected
    assert jaccard_classes(make_df(spark, [])).collect() == []


def test_query_matches_brute_force_without_broadcast_joins(large_spark, sample_dir):
    texts = dict(
        read_table(large_spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(shingle_classes(large_spark, sample_dir), texts, 4, 85)


def test_tree_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    rng = random.Random(5)
    sets = [
        set(range(100 * group, 100 * group + 40 + size))
        for group in range(150)
        for size in (0, 4, 9)
    ]
    rng.shuffle(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.array([token for tokens in sets for token in tokens])
    tree = SignatureTree(
        build_token_bitmaps(tokens, lengths_to_row_indices(sizes), len(sets)), sizes
    )

    pair_counts = []
    may_link = signature_tree.may_link
    monkeypatch.setattr(
        signature_tree,
        "may_link",
        lambda *args: pair_counts.append(len(args[1])) or may_link(*args),
    )
    pairs = zip(*find_similar_pairs(tree, tree, Fraction(85, 100)), strict=True)
    assert sorted(map(tuple, map(sorted, pairs))) == brute_force_links(
        dict(enumerate(sets)), 85
    )
    assert sum(pair_counts) < 0.1 * len(sets) ** 2 / 2
