"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelworks.llm.ragged import (
    from_binary_array,
    sizes_to_offsets,
    sum_by_part,
    to_binary_array,
)
from panelworks.llm.tasks import iter_chunk_slices
from panelworks.llm.words import WHITESPACE_SPLIT_CASED, split_words

# Token ids are packed into binary values with this dtype.
ID_DTYPE = np.dtype("<u4")

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# A worker evicts its cached words once they and their token ids exceed this size.
_MAX_REMEMBERED_BYTES = 40 << 20

_CHUNK_BYTES = 1_500_000
_WORD_TABLE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Settings of a tokenizer that lowercases, drops whitespace and never merges letters with following non-letters.
_PER_WORD_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_LATIN_LETTERS = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# A byte-level vocabulary maps bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


class Encoder:
    """A serializable tokenizer for Spark tasks. Its definition is broadcast, so only the driver needs the file.

    `path` defaults to `word_bpe_49k.json` in the folder given by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._end = _pack_ids([end_id])
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count per text.

        Intended to be called inside Spark tasks.
        """
        # Workers keep broadcast values across tasks, so the loaded tokenizer and its word cache are reused too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = LoadedTokenizer(worker_state["definition"])
        chunk_slices = iter_chunk_slices(texts, portion_bytes=_CHUNK_BYTES)
        encoded = [
            ids
            for row_slice in chunk_slices
            for ids in worker_state["tokenizer"].encode(texts[row_slice])
        ]
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_DTYPE.itemsize
            + 1
        )
        return np.frombuffer(self._end.join([*encoded, b""]), ID_DTYPE), counts


class LoadedTokenizer:
    """Produces the same ids as `tokenizers` does for full texts, without special tokens, truncation or padding.

    When the settings guarantee that a word's ids do not depend on its neighbours, each distinct word is
    tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._is_wordwise = all(
            settings[key] == value for key, value in _PER_WORD_SETTINGS.items()
        ) and not (
            settings["model"].get("dropout")
            or any(token["normalized"] for token in settings["added_tokens"])
        )
        self._added_tokens = [
            token["content"].encode() for token in settings["added_tokens"]
        ]
        self._words = _WordIdCache(self._tokenizer)

    def encode(self, texts: pa.Array) -> list[bytes]:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        if not self._is_wordwise:
            return [_encode(self._tokenizer, text) for text in raw_texts]
        words = split_words(_detach_punctuation(texts), WHITESPACE_SPLIT_CASED)
        ids_by_word = self._words.look_up(
            _lowercase_ascii_where_safe(words.vocabulary)
        ).cast(pa.large_binary())
        ids, tokens_per_word = from_binary_array(
            ids_by_word.take(words.codes), ID_DTYPE
        )
        return [
            (
                _encode(self._tokenizer, text)
                if any(token in text for token in self._added_tokens)
                else cached_ids
            )
            for text, cached_ids in zip(
                raw_texts,
                to_binary_array(
                    ids, sum_by_part(tokens_per_word, words.counts)
                ).to_pylist(),
                strict=True,
            )
        ]


class _WordIdCache:
    """Caches the token ids of each word in an Arrow table, which uses a quarter of the memory of a dict."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._seen = _WORD_TABLE_SCHEMA.empty_table()

    def look_up(self, words: pa.Array) -> pa.Array:
        hits = self._seen.filter(pc.is_in(self._seen["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"]))).unique()
        new_entries = pa.table(
            [misses, [self._encode_new(word) for word in misses.to_pylist()]],
            schema=_WORD_TABLE_SCHEMA,
        )
        requested = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._seen = (
            pa.concat_tables([self._seen, new_entries])
            if len(new_entries)
            else self._seen
        )
        if self._seen.nbytes > _MAX_REMEMBERED_BYTES:
            self._seen = requested
        return (
            requested["ids"]
            .combine_chunks()
            .take(pc.index_in(words, requested["word"]))
        )

    def _encode_new(self, word: bytes) -> bytes:
        if not (word.isalpha() or _LATIN_LETTERS.fullmatch(word)):
            return _encode(self._tokenizer, word)
        # A word of Latin letters is already NFC and is never split, so lowercase it and call the model directly.
        lowered = word.decode().lower()
        byte_level_word = (
            lowered
            if word.isascii()
            else lowered.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return _pack_ids([token.id for token in self._merge(byte_level_word)])


def _lowercase_ascii_where_safe(words: pa.Array) -> pa.Array:
    """Lowercase A-Z, except in words with non-Latin-1 characters, where a combining mark may compose differently."""
    data, sizes = from_binary_array(words, np.uint8)
    has_non_latin1 = sum_by_part(data > 0xC3, sizes) > 0
    return to_binary_array(
        np.where(
            np.repeat(has_non_latin1, sizes),
            data,
            np.frombuffer(data.tobytes().lower(), np.uint8),
        ),
        sizes,
    )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and following punctuation to reduce the number of distinct words."""
    data, sizes = from_binary_array(texts, np.uint8)

    def is_any_of(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    insert_positions = (
        np.flatnonzero(
            is_any_of(string.ascii_letters)[:-1] & is_any_of(string.punctuation)[1:]
        )
        + 1
    )
    return to_binary_array(
        np.insert(data, insert_positions, ord(" ")),
        sizes + np.diff(np.searchsorted(insert_positions, sizes_to_offsets(sizes))),
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
