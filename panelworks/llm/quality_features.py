"""Language-independent text features for quality scoring, each normalised to [0, 1]."""

import string

import numpy as np
import pyarrow as pa

from panelworks.llm.ragged import find_equal_runs, from_binary_array, part_indices
from panelworks.llm.words import WHITESPACE_SPLIT_UNCASED, split_words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()-",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "stutters",
    "top_word",
    "repeated_words",
    "repeated_word_pairs",
)

FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, "length")

_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_idx
            for class_idx, chars in enumerate(_BYTE_CLASSES.values())
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 12

# Smoothing terms for the denominators, so that one capital or full stop does not skew a very short text's ratios.
_PRIOR_BYTES, _PRIOR_WORDS = 20, 3

# Log of the maximum possible word count of a text.
_LOG_MAX_LENGTH = np.log(2.0**31)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text, using its full content. Empty text yields all zeros.

    Ratios are square-root transformed to increase sensitivity near zero.
    """
    words = split_words(texts, WHITESPACE_SPLIT_UNCASED)
    word_bytes = from_binary_array(words.vocabulary, np.uint8)[1][words.codes]
    text_indices = part_indices(words.counts)
    vocab_size = max(len(words.vocabulary), 1)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    order = np.argsort(text_indices * vocab_size + words.codes)
    run_starts, term_counts = find_equal_runs(text_indices, words.codes[order])
    max_term_counts = np.ones(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_indices[run_starts], term_counts)

    # Assign an id to each distinct (text, word) pair, so that the id also identifies the text.
    text_word_ids = np.empty(len(order), np.int64)
    text_word_ids[order] = part_indices(term_counts)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    bigram_keys = np.sort(
        text_word_ids[bigram_starts] * vocab_size + words.codes[bigram_starts + 1]
    )

    word_counts = np.column_stack(
        (
            count_per_text(text_indices[word_bytes <= _SHORT_WORD_BYTES]),
            count_per_text(text_indices[word_bytes >= _LONG_WORD_BYTES]),
            count_per_text(text_indices[1:][text_word_ids[1:] == text_word_ids[:-1]]),
            max_term_counts - 1,
            words.counts - count_per_text(text_indices[run_starts]),
            count_per_text(
                text_indices[bigram_starts][1:][bigram_keys[1:] == bigram_keys[:-1]]
            ),
        )
    )
    word_ratios = word_counts / (words.counts[:, None] + _PRIOR_WORDS)
    return np.column_stack(
        (
            np.sqrt(_byte_class_ratios(texts)),
            np.sqrt(word_ratios),
            np.log1p(words.counts) / _LOG_MAX_LENGTH,
        )
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, sizes = from_binary_array(texts, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    bin_indices += np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, :-1] / (sizes[:, None] + _PRIOR_BYTES)
