"""Encode texts into token ids using a ``tokenizers`` file.

Throughout this package, a text's ids are packed into one binary value of little-endian unsigned
32-bit integers. Spark can shuffle and slice such a value without processing individual ids, and a
trainer reads it with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm.arrays import (
    slice_by_bytes,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
END_ID = 2

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 6 * 1024**2

_CACHE_BYTES = 32 * 1024**2
_WORDS_PER_PHRASE = 64
_PHRASE_BYTES_PER_BATCH = 64 * 1024

_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])

# UTF-8 leading bytes that cannot start a whitespace character. Non-ASCII whitespace starts with
# C2, E1, E2 or E3.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode each full ``text`` into ``ids``, appending ``end_id`` but no other special tokens.

    Null text is treated as empty. The tokenizer file is read on the driver and sent to executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_id_bytes = np.array([end_id], ID_TYPE).tobytes()

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _get_worker_encoder(tokenizer_json)
        for texts in slice_by_bytes(batches, SLICE_BYTES):
            yield pc.binary_join_element_wise(encoder.encode(texts), end_id_bytes, b"")

    return docs.withColumn("ids", encode_texts("text"))


def with_byte_bpe_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Apply ``with_token_ids`` with the vocabulary and end id used by the named queries."""
    return with_token_ids(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), END_ID
    )


class WordCache:
    """Caches the ids of each distinct word, and resets when it exceeds a memory limit."""

    def __init__(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self,
        texts: pa.Array,
        is_word_start: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the ids of each text. ``is_word_start`` marks the bytes at which a word starts."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        data, text_offsets = unpack_binary_column(texts)
        is_word_start = np.append(is_word_start, True)
        is_word_start[text_offsets] = True
        starts = np.flatnonzero(is_word_start)
        n_cached = len(self._words)

        dict_encoded = pa.concat_arrays(
            [self._words, pack_binary_column(data, starts)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, encode_words(self._words[n_cached:])])
        ids, offsets = unpack_binary_column(
            self._ids.take(dict_encoded.indices[n_cached:])
        )
        return pack_binary_column(ids, offsets[np.searchsorted(starts, text_offsets)])


class TextEncoder:
    """Wraps ``tokenizers`` with a word cache, producing the same ids as encoding whole texts.

    A byte-level tokenizer never merges across the end of a run of letters, or across the start of a
    space that precedes a visible character, so words between these boundaries can be encoded
    independently. With other tokenizers, or if a text contains a special token, it is not split.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._token_bytes = np.ones(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_at_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex, pre_tokenizer.add_prefix_space)
            == (True, False)
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(" " in token for token in self._special)
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_column(texts)
        is_letter = _IS_LETTER[data]
        is_word_start = _opens_word(data, offsets)
        is_word_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_word_start &= np.repeat(self._is_divisible(texts), np.diff(offsets))
        return self._cache.encode(texts, is_word_start, self._encode_words)

    def _is_divisible(self, texts: pa.Array) -> np.ndarray:
        is_splittable = np.full(len(texts), self._splits_at_words)
        for token in self._special:
            is_splittable &= (
                pc.find_substring(texts, token).fill_null(-1).to_numpy() < 0
            )
        return is_splittable

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, joining space-prefixed ones into phrases to cut tokenizer call overhead."""
        data, offsets = unpack_binary_column(words)
        is_joinable = _opens_word(data, offsets)[offsets[:-1]] & self._is_divisible(
            words
        )
        is_phrase_start = np.ones(len(offsets), bool)
        is_phrase_start[1:-1] = ~(is_joinable[:-1] & is_joinable[1:])
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        phrase_offsets = offsets[is_phrase_start]
        phrase_indices = np.cumsum(is_phrase_start) - 1

        ids, id_offsets = self._library_ids(
            pack_binary_column(data, phrase_offsets).cast(pa.string())
        )
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_starts = (
            token_byte_offsets[id_offsets[phrase_indices]]
            + offsets
            - phrase_offsets[phrase_indices]
        )
        return pack_binary_column(ids, np.searchsorted(token_byte_offsets, word_starts))

    def _library_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, counts = [np.empty(0, ID_TYPE)], []
        for batch in slice_by_bytes([texts], _PHRASE_BYTES_PER_BATCH):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
                )
            )
            counts += map(len, encodings)
        return np.concatenate(id_chunks), lengths_to_offsets(np.array(counts, np.int64))


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    return TextEncoder(tokenizer_json)


def _opens_word(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a byte mask of the spaces followed by a visible character in the same text."""
    is_visible = np.append(_IS_VISIBLE[data], False)
    is_visible[offsets] = False
    return (data == ord(" ")) & is_visible[1:]
