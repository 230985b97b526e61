"""Data skew tests: duplicates make up half of each table and must not overload a task or be lost."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from quotemill.llm import packing
from quotemill.llm.census import DocumentBundles
from quotemill.llm.jaccard import jaccard_classes
from quotemill.llm.spreading import salt_skewed_rows
from quotemill.llm.substrings import remove_repeats
from quotemill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import make_df, id_bytes, random_words

REPEATS = 200
BUNDLE_BYTES = 8000


@pytest.fixture
def flooded(spark):
    """Return ``REPEATS`` copies of document 0, then ``REPEATS`` other documents.

    The last document has the same text as document 0.
    """
    texts = [" ".join(random_words(random.Random(seed), 30)) for seed in range(REPEATS)]
    return make_df(
        spark, REPEATS * [(0, texts[0])] + list(enumerate([*texts[1:], texts[0]], 1))
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_salts_only_duplicate_keys_above_weight_limit(request, session):
    weighted_rows = 30 * [(1, 1)] + 2 * [(2, 2)] + [(3, 99)]
    df = make_df(
        request.getfixturevalue(session), weighted_rows, "spread long, weight long"
    )
    salted_df, total_weight = salt_skewed_rows(df, col("weight"), limit=10)
    hash_counts = Counter(row.spread for row in salted_df.collect())
    assert (total_weight, len(hash_counts), hash_counts[2], hash_counts[3]) == (
        133,
        32,
        2,
        1,
    )
    assert (
        Counter(row.spread for row in salted_df.repartition(5).collect()) == hash_counts
    )
    assert salt_skewed_rows(df.limit(0), col("weight"), limit=10)[1] == 0


def test_distributes_duplicates_across_bundles(spark, flooded):
    sizes_df = DocumentBundles(flooded, BUNDLE_BYTES).with_answers(
        make_df(spark, [], "sender int"),
        lambda docs, _: pa.table({"rows": [len(docs)]}),
        "rows long",
    )
    total_rows, max_bundle_rows = sizes_df.agg(F.sum("rows"), F.max("rows")).first()
    assert total_rows == 2 * REPEATS and max_bundle_rows < REPEATS / 2


def test_detects_duplicates_across_bundles(flooded):
    linked_rows = (
        jaccard_classes(flooded, bundle_bytes=BUNDLE_BYTES)
        .filter("n_links > 0")
        .collect()
    )
    assert Counter(
        (row.doc_id, row.component_id, row.n_links) for row in linked_rows
    ) == {
        (0, 0, REPEATS): REPEATS,
        (REPEATS, 0, REPEATS): 1,
    }


def test_substring_dedup_ignores_same_id_matches_across_bundles(flooded):
    rows = remove_repeats(flooded, min_words=13, bundle_bytes=BUNDLE_BYTES).collect()
    assert len(rows) == 2 * REPEATS
    assert [(row.doc_id, row.n_removed) for row in rows if row.n_removed] == [
        (REPEATS, 30)
    ]


def test_packs_each_duplicate_piece_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TIED_PIECES", 10)
    rows = REPEATS * [(None, 0, 6)] + [(doc_id, 0, 4) for doc_id in range(REPEATS)]
    packed_df = packing.pack_pieces(
        make_df(spark, rows, "doc_id long, piece int, length long"), 10
    )
    assert sorted(packed_df.select("sequence_id", "offset", "length").collect()) == [
        (sequence_id, *placement)
        for sequence_id in range(REPEATS)
        for placement in ((0, 6), (6, 4))
    ]


@pytest.mark.parametrize("doc_id", [None, 0])
def test_writes_duplicates_in_order_across_multiple_tasks(spark, tmp_path, doc_id):
    unique_rows = [(i - 100, id_bytes([i, 2])) for i in range(REPEATS)]
    rows = REPEATS * [(doc_id, id_bytes([7, 2]))] + unique_rows
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_df(spark, rows, "doc_id long, ids binary"), output_dir, file_tokens=100
    )

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(rows)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    manifest_df = spark.read.parquet(f"{output_dir}/manifest")
    docs_per_task = (
        manifest_df.groupBy(split("file", "-")[1]).sum("n_documents").collect()
    )
    assert max(count for _, count in docs_per_task) < REPEATS / 2
