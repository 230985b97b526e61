import random

import pyarrow as pa
import pytest

from quotemill.llm import census
from quotemill.llm.fingerprints import Words, hash_windows
from quotemill.llm.jaccard import jaccard_classes
from quotemill.llm.substrings import remove_repeats
from quotemill.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, executed_plan, words_of
from tests.measure import traffic


def test_fingerprints_match_iff_word_ngrams_match():
    rng = random.Random(15)
    texts = [
        "".join(rng.choices("aa\x00é  \n", k=rng.randrange(80))) for _ in range(2000)
    ]
    texts += [*EDGE_CASE_TEXTS, "abcdefgh12345678 12345678abcdefgh"]
    words = Words.of(pa.array(["left out", *texts])[1:])
    ngrams = [
        tuple(tokens[i : i + 3])
        for tokens in map(words_of, texts)
        for i in range(len(tokens))
    ]

    hashes = hash_windows(words.hashes(), words.remaining(), 3).tolist()

    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("operator", [remove_repeats, jaccard_classes])
def test_multi_stage_shuffle_preserves_results(
    spark, sample_dir, monkeypatch, operator
):
    docs_df = read_table(spark, sample_dir, "documents")
    expected = collect_by_id(operator(docs_df, 4))
    monkeypatch.setattr(census, "MAX_FANOUT", 8)
    assert collect_by_id(operator(docs_df, 4, bundle_bytes=105_000)) == expected


def test_multi_stage_shuffle_scans_once_and_limits_shuffled_rows(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(census, "MAX_FANOUT", 8)
    docs_df = read_table(spark, sample_dir, "documents")
    num_bundles = 144
    deduplicated_df = remove_repeats(docs_df, bundle_bytes=2_500_000 // num_bundles)
    with traffic(spark) as metrics:
        plan = executed_plan(deduplicated_df)
    assert plan.count("FileScan") == 1 and metrics.rows_shuffled < num_bundles**2
