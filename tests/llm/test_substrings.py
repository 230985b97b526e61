import random
from collections import Counter

import pytest

from quotemill.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    executed_plan,
    make_df,
    random_words,
    words_of,
)


def brute_force_removals(texts: dict[int, str], width: int) -> dict[int, set[int]]:
    first_doc_by_ngram, removed_positions = {}, {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        removed_positions[doc_id] = {
            start + offset
            for start in range(len(words) - width + 1)
            if first_doc_by_ngram.setdefault(
                tuple(words[start : start + width]), doc_id
            )
            < doc_id
            for offset in range(width)
        }
    return removed_positions


@pytest.mark.parametrize("width", [1, 2, 13, 50])
def test_removed_spans_match_brute_force_reference(spark, width):
    rng = random.Random(width)
    source_words = random_words(rng, 400)

    def make_overlapping_text() -> str:
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(source_words))
            words += source_words[
                start : start + rng.choice([width - 1, width, width + 1, 3 * width])
            ]
            words += random_words(rng, rng.randrange(4), 10**9) + random_words(
                rng, rng.randrange(20), 2
            )
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    long_text = " ".join(random_words(rng, 60_000))
    texts = (
        [make_overlapping_text() for _ in range(300)]
        + 2 * EDGE_CASE_TEXTS
        + [long_text, f"new {long_text}"]
    )
    texts = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts, strict=True)
    )
    rows = collect_by_id(
        remove_repeats(make_df(spark, texts.items()), width, bundle_bytes=50_000)
    )
    for doc_id, removed_positions in brute_force_removals(texts, width).items():
        row, words = rows[doc_id], words_of(texts[doc_id])
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_positions
        assert not any(
            {start - 1, end} & removed_positions for start, end in row.removed_spans
        )
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert removed_positions or row.text == texts[doc_id]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        "x\n\ny a  b\tc z\n",
        "a b c\nrest",
        "é  é a b c\n",
        "a b c",
        "A b c",
    ]
    rows = collect_by_id(remove_repeats(make_df(spark, enumerate(texts)), 3))
    expected = ["a b c", "x\n\ny z\n", "rest", "é  é\n", "", "A b c"]
    assert [rows[doc_id].text for doc_id in range(6)] == expected


def test_removes_passage_only_if_present_in_lower_doc_id(spark):
    rows = [
        (None, "a b c"),
        (5, "a b c a b c"),
        (5, "a b c a b c"),
        (7, "a b c"),
        (None, None),
    ]
    schema = "doc_id long, text string, n_removed string, bundle string, others string"
    result_df = remove_repeats(
        make_df(spark, [(*row, "x", "y", None) for row in rows], schema), 3
    )
    row_counts = Counter(
        (row.doc_id, row.n_removed, row.bundle, row.others)
        for row in result_df.collect()
    )
    assert row_counts == {
        (None, 0, "y", None): 2,
        (5, 0, "y", None): 2,
        (7, 3, "y", None): 1,
    }
    assert remove_repeats(make_df(spark, [])).collect() == []


def test_plan_scans_documents_once(spark, sample_dir):
    plan = executed_plan(
        remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
