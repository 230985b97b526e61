"""SentencePiece encoding and decoding for BPE models with byte fallback.

The ``sentencepiece`` library is only used to load the model file. The ``lattice`` module encodes
the distinct words of each batch and produces the same ids as the library.
"""

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from quotemill.llm.arrays import (
    slice_by_bytes,
    listed,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from quotemill.llm.lattice import LatticeEncoder, BpeVocabulary
from quotemill.llm.tokenizer import ID_TYPE, WordCache

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_SLICE_BYTES = 3 * 1024**2
_LATTICE_BYTES = 256 * 1024
_PROBE_TEXT = "  A ﬁne  probe:\tnaïve ① 123 \U0001fae8 unbelievably\n"


class PieceModel:
    """Vocabulary and decoding tables loaded from a SentencePiece model file.

    The model must apply BPE merges within words, use byte fallback, add a prefix space and apply
    no other normalization. Any other model is rejected.
    """

    def __init__(self, path: str) -> None:
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.vocab_size())
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ") for piece_id in ids
        ]
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {
            **{piece_id: b"" for piece_id in ids if processor.is_control(piece_id)},
            **{piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)},
            processor.unk_id(): processor.decode([processor.unk_id()]).encode(),
        }
        piece_to_id = {
            pieces[piece_id]: piece_id for piece_id in ids if piece_id not in special
        }
        self.vocabulary = BpeVocabulary(
            piece_to_id, np.array(list(map(processor.get_score, ids))), byte_ids
        )
        self._spellings = pa.array(
            [special.get(piece_id, pieces[piece_id].encode()) for piece_id in ids]
        )
        self._is_control = np.array([special.get(piece_id) == b"" for piece_id in ids])
        self._opens_word = np.array([piece.startswith(" ") for piece in pieces])

        probe_ids = unpack_binary_column(
            PieceEncoder(self).encode(pa.array([_PROBE_TEXT])), ID_TYPE
        )[0].tolist()
        if probe_ids != processor.encode(_PROBE_TEXT) or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback."
            )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary_column(packed_ids, ID_TYPE)
        has_text = ~self._is_control[ids]
        ids = ids[has_text]
        offsets = lengths_to_offsets(has_text)[offsets]
        text_bytes = pc.binary_join(
            listed(self._spellings.take(ids), offsets), pa.scalar(b"")
        )
        prefix_lengths = np.append(self._opens_word[ids], False)[offsets[:-1]].tolist()
        codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
        texts = [
            text[prefix_length:].decode(errors="each_byte")
            for text, prefix_length in zip(
                text_bytes.to_pylist(), prefix_lengths, strict=True
            )
        ]
        return pa.array(texts, pa.string())


class PieceEncoder:
    """Per-task encoder that splits texts into words and encodes uncached words with the lattice."""

    def __init__(self, model: PieceModel) -> None:
        self._lattice = LatticeEncoder(model.vocabulary)
        self._words = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            "",
            pc.binary_join_element_wise("", normalized, " "),
        )
        is_word_start = unpack_binary_column(prefixed)[0] == ord(" ")
        is_word_start[1:] &= ~is_word_start[:-1]
        return self._words.encode(prefixed, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        paths = map(self._lattice.encode, slice_by_bytes([words], _LATTICE_BYTES))
        encoded = [
            pack_binary_column(ids.astype(ID_TYPE), offsets) for ids, offsets in paths
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()


def with_piece_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``text`` into ``ids``, and add ``round_trip``: whether they decode to the same text.

    Null text gives null ids and empty text gives empty ids; both count as round trips. Texts of any
    length are encoded in full. Ties between merges go to the leftmost. Only ``text`` is read, so
    duplicate rows get the same ids. Existing ``ids`` and ``round_trip`` columns are replaced.
    """

    @arrow_udf("ids binary, round_trip boolean")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in slice_by_bytes(batches, _SLICE_BYTES):
            ids = encoder.encode(texts)
            round_trip = pc.equal(model.decode(ids), texts.fill_null(""))
            fields = [pc.if_else(texts.is_valid(), ids, None), round_trip]
            yield pa.StructArray.from_arrays(fields, ["ids", "round_trip"])

    encoded = encode_texts("text")
    return docs.withColumns({"ids": encoded.ids, "round_trip": encoded.round_trip})


def with_decoded_text(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null for null ids.

    The result equals the original text, except that ``SPACE_MARK`` decodes to a space. Control ids
    are skipped, and each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary id fails the job.
    An existing ``decoded`` column is replaced.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in slice_by_bytes(batches, _SLICE_BYTES):
            yield pc.if_else(ids.is_valid(), model.decode(ids), None)

    return encoded_df.withColumn("decoded", decode_ids("ids"))
