import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from quotemill.llm.line_quality import (
    QualityRules,
    clean_documents,
    first_failed_line_rule,
)
from quotemill.llm.queries import document_quality
from quotemill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    executed_plan,
    make_df,
    random_words,
    words_of,
)

ARTICLE = " ".join(f"Sentence number {i} says something new." for i in range(12))


def compute_expected_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a b ", "\n", "é#\t", "<x>\r\n", " \n", "a b a b a b "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(random_words(rng, 100_000, vocabulary=5)),
    ]
    rows = collect_by_id(clean_documents(make_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        expected = compute_expected_metrics(text)
        assert {name: rows[doc_id][name] for name in expected} == expected


def test_labels_each_line_with_first_failed_rule(spark):
    expected = {
        "The river froze in March.": None,
        "Is it so? Yes! See chapter 3": None,
        "It cost $5, or 3% of the total.": None,
        "これは文です。": None,
        "   ": None,
        "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
        "The court read the terms of use closely, "
        + "and went on at length " * 8
        + ".": None,
        "Home | News | Sport | Weather.": "navigation",
        "Shop > Garden > Hoses": "navigation",
        "» Read more...": "navigation",
        "cheap shoes best shoes buy shoes": "punctuation",
        "WIN!! BIG!! NOW!!": "punctuation",
        "free$$$ money*** here###.": "punctuation",
    }
    lines_df = make_df(spark, [(line,) for line in expected], "line string")
    assert (
        dict(lines_df.select("line", first_failed_line_rule(col("line"))).collect())
        == expected
    )


def test_removes_only_menu_and_footer_from_valid_article(spark):
    text = (
        f"Home | News | About\n{ARTICLE}\n\nThe end.\nAll rights reserved.\nshare this"
    )
    row = clean_documents(make_df(spark, [(1, text)])).first()
    assert row.kept and row.clean_text == f"{ARTICLE}\n\nThe end."
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (1, 1, 1)


@pytest.mark.parametrize("junk_chars, kept", [(400, True), (401, False)])
def test_max_lost_share_threshold_is_inclusive(spark, junk_chars, kept):
    text = ARTICLE.ljust(599) + "\n" + "j" * junk_chars
    row = clean_documents(
        make_df(spark, [(1, text)]), QualityRules(max_lost_share=0.4)
    ).first()
    assert (row.base_failed, row.kept) == (False, kept)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, ARTICLE, "x", 1),
        (None, ARTICLE, "x", 1),
        (2, None, None, 3),
        (3, "", "x", 4),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, kept string, `a.b` int")
    result = clean_documents(docs_df).select("doc_id", "kept", "`a.b`").collect()
    assert Counter(map(tuple, result)) == {
        (None, True, 1): 2,
        (2, False, 3): 1,
        (3, False, 4): 1,
    }
    assert clean_documents(make_df(spark, [])).collect() == []


def test_quality_filter_matches_labels_without_shuffle_or_udfs(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", executed_plan(quality_df))
    labeled_df = quality_df.filter("not base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
