import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from quotemill.llm.queries import PIECE_MODEL_FILE, piece_round_trip
from quotemill.llm.sentence_pieces import (
    PieceEncoder,
    PieceModel,
    with_decoded_text,
    with_piece_ids,
)
from quotemill.llm.tables import read_table
from quotemill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    executed_plan,
    make_df,
    id_bytes,
    id_list,
    random_words,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


def test_encode_matches_sentencepiece(model, library):
    rng = random.Random(10)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    tie_fragments = [*"aaee  =-.*01\n", "  ", "\U0001fae8", "\x00"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(4000)]
    texts += [
        "".join(rng.choices(tie_fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    texts += [
        fragment * count + suffix
        for fragment in tie_fragments
        for count in range(40)
        for suffix in ("", "x")
    ]
    texts += pieces
    encoder = PieceEncoder(model)
    for batch in (texts[::2], texts[1::2], [], [""]):
        encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        assert list(map(id_list, encoded)) == [library.encode(text) for text in batch]


def test_decode_matches_sentencepiece(model, library):
    rng = random.Random(11)
    rows = [
        [1, *rng.choices(range(3, 600), k=rng.randrange(8)), 2] for _ in range(3000)
    ]
    rows += [[], [0], [0, 261], [259, 261], [library.piece_to_id("<0x20>"), 261]]
    decoded = model.decode(pa.array(map(id_bytes, rows), pa.binary())).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in rows]


def test_round_trip_preserves_edge_case_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(12), 150_000, 10**6)),
    ]
    docs_df = make_df(spark, [(None, text) for text in texts])
    docs_df = docs_df.withColumns({"ids": lit(1), "decoded": lit(2)})
    rows = with_decoded_text(with_piece_ids(docs_df, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == row.text and row.round_trip
        assert (
            row.ids is None
            if row.text is None
            else id_list(row.ids) == library.encode(row.text)
        )
    assert (
        with_decoded_text(with_piece_ids(make_df(spark, []), model), model).collect()
        == []
    )


def test_flags_round_trip_failure_in_single_encoding_pass(spark, model):
    encoded_df = with_piece_ids(make_df(spark, [(1, "a▁b")]), model)
    assert (
        encoded_df.first().round_trip is False
        and executed_plan(encoded_df).count("encoded(") == 1
    )


def test_rejects_model_with_mismatched_encoding(monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, text: original_encode(self, text.lower()),
    )
    with pytest.raises(ValueError, match="not a plain byte-pair model"):
        PieceModel(resolve_tokenizer_path(PIECE_MODEL_FILE))


def test_round_trip_query_encodes_every_document(spark, sample_dir, library):
    rows = collect_by_id(piece_round_trip(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        row = rows.pop(doc.doc_id)
        ids = library.encode(doc.text)
        assert (id_list(row.ids), row.n_tokens, row.round_trip) == (ids, len(ids), True)
    assert not rows
