import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import tokenizer
from quotemill.llm.arrays import unpack_binary_column
from quotemill.llm.queries import token_file_index
from quotemill.llm.tables import read_table
from quotemill.llm.token_files import decode_file, read_token_files, write_token_files
from quotemill.llm.tokenizer import (
    BYTE_BPE_FILE,
    TextEncoder,
    resolve_tokenizer_path,
    with_token_ids,
)
from quotemill.llm.varbyte import decode_rows, encode_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_df, id_bytes, id_list

TOKENS_SCHEMA = "doc_id long, ids binary"


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 20_000)
    rng = random.Random(6)
    fragments = [*" " * 6, *"\n\t \x1c\x85᠎ ", "it", "'s", "42", "!", "é", "😀", "'"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        "a  <|endoftext|> b",
        " a<|endoftext|>",
        " <|endoftext",
        "|>",
    ]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(reference_tokenizer.to_str())
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                batch, add_special_tokens=False
            )
        ]
        assert (
            list(map(id_list, encoder.encode(pa.array(batch)).to_pylist())) == expected
        )


def test_null_and_empty_texts_encode_to_end_id_only(spark):
    docs_df = make_df(
        spark, [(1, None, 0), (2, "", 0)], "doc_id long, text string, ids int"
    )
    rows = with_token_ids(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=2
    ).collect()
    assert [id_list(row.ids) for row in rows] == [[2], [2]]


def test_varbyte_produces_expected_control_and_data_bytes():
    control, data = encode_rows(np.array([1, 256, 65536, 2**24, 7]), np.array([5, 0]))
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b""]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7]), b""]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 32).map(lambda bits: 2**bits - 1) | st.integers(0, 70_000)
        )
    )
)
def test_varbyte_round_trip_preserves_values(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    counts = np.array([len(row) for row in rows], np.int64)
    control, data = (
        unpack_binary_column(column)[0] for column in encode_rows(values, counts)
    )
    assert decode_rows(control, data, counts).tolist() == values.tolist()


def test_writes_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = rng.sample(range(200_000), 300)
    rows = [
        (doc_id, rng.choices(vocabulary, k=rng.randrange(40)))
        for doc_id in range(-50, 150)
    ]
    rows = [
        (None, [5, 6]),
        *rows,
        (160, [9]),
        (160, [9]),
        (2**40, list(range(100_000))),
    ]
    input_rows = [(doc_id, id_bytes(ids) if ids else None, "x") for doc_id, ids in rows]
    rng.shuffle(input_rows)
    output_dir = tmp_path / "token files"
    write_token_files(
        make_df(spark, input_rows, f"{TOKENS_SCHEMA}, start string"),
        str(output_dir),
        8000,
    )

    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), id_bytes(ids))
        for (doc_id, ids), start in zip(rows, offsets)
    ]
    assert Counter(
        map(tuple, read_token_files(spark, str(output_dir)).collect())
    ) == Counter(expected)

    token_counts = Counter(token for _, ids in rows for token in ids)
    ranked_ids = np.fromfile(output_dir / "ranks.bin", "<u4")
    assert ranked_ids.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    files = [
        np.memmap(path, mode="r") for path in sorted(output_dir.glob("tokens-*.bin"))
    ]
    stored_rows = [
        row
        for file in files
        for batch in decode_file(file, ranked_ids)
        for row in batch.to_pylist()
    ]
    assert [(row["doc_id"], id_list(row["ids"])) for row in stored_rows] == rows
    with pytest.raises(ValueError, match="length"):
        list(decode_file(files[0][:-1], ranked_ids))


def test_writes_empty_dataset_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(make_df(spark, [], TOKENS_SCHEMA), output_dir)
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, [], TOKENS_SCHEMA), output_dir)


def test_token_file_index_matches_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    rows = collect_by_id(token_file_index(spark, sample_dir))
    start = 0
    for doc in read_table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = [*reference_tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        assert rows.pop(doc.doc_id) == (
            doc.doc_id,
            start,
            len(ids),
            zlib.crc32(id_bytes(ids)),
        )
        start += len(ids)
    assert not rows
