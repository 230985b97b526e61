"""The credential in this file is fake test data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from quotemill.llm.packing import assemble_sequences
from quotemill.llm.tables import DOCUMENT_COLUMNS
from quotemill.llm.token_files import read_token_files, write_token_files
from quotemill.llm.tokenizer import BYTE_BPE_FILE, END_ID, resolve_tokenizer_path
from tests.llm.corpus import make_df, id_list, random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def sentence(seed: int, n_words: int) -> str:
    return " ".join(random_words(random.Random(seed), n_words, 10**6)) + "."


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    original, shared_passage, unique_passage, clean_text = (
        sentence(seed, 100) for seed in range(4)
    )
    texts = {
        1: f"Home | News | About\n{original}",
        2: original.replace(" ", " changed ", 1),
        3: f"{sentence(4, 100)}\n{shared_passage}",
        4: f"{unique_passage} password=madeUpValue123\n{shared_passage}",
        5: "BUY!! NOW!! " * 30,
        6: shared_passage,
        7: clean_text,
        8: None,
    }
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in texts.items()]
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    sequences_df = assemble_sequences(packed_df).withColumnRenamed(
        "sequence_id", "doc_id"
    )
    write_token_files(sequences_df, str(tmp_path / "tokens"))

    pieces = packed_df.collect()
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    expected = {
        1: original,
        3: texts[3],
        4: f"{unique_passage} password=[REDACTED]",
        7: clean_text,
    }
    assert {row.doc_id: id_list(row.ids) for row in pieces} == {
        doc_id: [*reference_tokenizer.encode(text).ids, END_ID]
        for doc_id, text in expected.items()
    }
    lengths = [
        row.n_tokens
        for row in read_token_files(spark, str(tmp_path / "tokens")).collect()
    ]
    assert len(lengths) == 3 and sum(lengths) == sum(row.length for row in pieces)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_deduplicates_rows_with_null_and_non_null_ids(request, session):
    spark = request.getfixturevalue(session)
    expected = [(None, sentence(0, 30)), (None, sentence(1, 30)), (1, sentence(2, 30))]
    expected += [(1, sentence(3, 30)), (2, sentence(4, 30))]
    input_rows = expected + 20 * [*expected[1:3], (3, sentence(4, 30))]
    docs_df = make_df(spark, [(*row, "en", "web", 0) for row in input_rows], SCHEMA)
    deduplicated_rows = STAGES["near_duplicates"](spark, docs_df, "").collect()
    assert Counter(row[:2] for row in deduplicated_rows) == Counter(expected)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", {None: 1, 1: 2, 4: 1}),
        ("near_duplicates", {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        ("substring_dedup", {None: 1, 1: 2, 2: 1, 3: 1, 4: 1}),
        ("secret_scan", {None: 1, 1: 2, 2: 1, 3: 1, 4: 1}),
        ("best_fit_packing", {None: 1, 1: 2, 2: 1, 3: 1, 4: 1}),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, kept):
    input_rows = [
        (None, sentence(1, 60)),
        *2 * [(1, sentence(1, 60))],
        (2, None),
        (3, ""),
    ]
    input_rows.append((4, sentence(2, 50_000)))
    conflicting_columns = {
        column: lit("x") for column in ("kept", "component_id", "findings", "ids")
    }
    docs_df = make_df(
        spark, [(*row, None, None, None) for row in input_rows], SCHEMA
    ).withColumns(conflicting_columns)

    result_df = STAGES[name](spark, docs_df, "")

    if name == "best_fit_packing":
        rows = result_df.filter("piece = 0").collect()
    else:
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
        assert {row[:2] for row in rows} <= set(input_rows)
    assert Counter(row.doc_id for row in rows) == kept
    assert STAGES[name](spark, make_df(spark, [], SCHEMA), "").collect() == []
