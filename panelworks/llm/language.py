"""Language identification by cross-parsing, based on Ziv and Merhav, "A measure of relative entropy between
individual sequences with application to universal classification" (1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text, using a suffix
automaton that takes one transition per byte. The phrase count times the logarithm of the reference length
estimates the text's cross entropy, and the language with the lowest estimate is predicted.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.ragged import sum_by_part
from panelworks.llm.tasks import (
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    iter_chunks,
    get_column_type,
)

UNDETERMINED = "und"

# The model is broadcast to every task and takes about 2 MB per language at the default reference size.
MAX_LANGUAGES = 256

# Texts are parsed in full, vectorised across fixed-size blocks. Each block starts a new phrase in every language.
BLOCK_BYTES = 512

_PADDING = b"\0"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_MODEL_SCHEMA = "lang string, reference_bytes long, alphabet binary, states long, cells binary, targets binary"


def fit_language_model(
    labelled: DataFrame, sample_texts: int = 400, reference_chars: int = 100_000
) -> DataFrame:
    """Fit one automaton per `lang` and return the model as a DataFrame that can be stored like any other table.

    Training uses a bounded sample: up to `sample_texts` distinct texts per language, selected by hash, which
    contribute evenly to a reference of `reference_chars` characters. Rows with a null `lang` or no letters
    in `text` are ignored, and texts are deduplicated.
    """
    texts = labelled.select("lang", "text", F.xxhash64("text").alias("draw"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    _check_language_count(lang_counts)
    # Downsample by hash first, so each window partition below holds at most about twice the sample size.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts
            for value in (lang, 2 * sample_texts / count)
        )
    )
    is_sampled = (
        F.col("draw") / 2.0**64 + 0.5
        <= fractions.cast("map<string, double>")[F.col("lang")]
    )
    excerpt_start = F.greatest(
        F.floor((F.length("text") - reference_chars) / 2), F.lit(1)
    ).cast("int")
    sample = (
        texts.filter(is_sampled)
        .withColumn("text", F.substring("text", excerpt_start, reference_chars))
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(F.col("place") <= sample_texts)
    )

    def fit_group(group: pa.RecordBatch) -> Columns:
        reference = normalise(
            " ".join(_balanced_excerpts(group["text"].to_pylist(), reference_chars))
        )
        return {"lang": group["lang"][:1]} | {
            name: [value] for name, value in compile_automaton(reference).items()
        }

    return map_groups(sample, ["lang"], fit_group, _MODEL_SCHEMA)


def identify_languages(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred`, `score` and `bits_per_byte`, in one pass without a shuffle.

    `score` is the softmax confidence of the prediction, from 1 / languages if all tie up to 1. Ties are broken
    by language name. `bits_per_byte` is the cross entropy, which is high for languages missing from the model.
    Texts that are null or have no letters get 'und' with score 0, as do all texts if the model is empty.
    """
    languages = sorted(
        model.limit(MAX_LANGUAGES + 1).toArrow().to_pylist(),
        key=lambda language: language["lang"],
    )
    _check_language_count(languages)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(languages)

    def predict_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            yield {
                "doc_id": chunk["doc_id"],
                **_predict(chunk["text"].to_pylist(), broadcast_model.value),
            }

    texts = select_id_and_text(documents)
    schema = f"doc_id {get_column_type(texts, 'doc_id')}, lang_pred string, score double, bits_per_byte double"
    return map_partitions(texts, predict_partition, schema)


def normalise(text: str) -> bytes:
    """Lowercase and UTF-8 encode the text, collapsing each run of ASCII non-letters into one space."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())


def compile_automaton(reference: bytes) -> dict:
    """Compile the reference's suffix automaton into a sparse transition table.

    The table has one column for unseen bytes and one per byte of the `alphabet`. Its first rows, one per
    column, are restart states for a phrase that has just begun with that byte; the automaton's states follow.
    `cells` lists the transitions that continue a phrase, and all other cells lead to a restart state.
    Transitions are stored as offsets into the flattened table.
    """
    transitions = _build_suffix_automaton(reference)
    alphabet = bytes(sorted(transitions[0]))
    width = len(alphabet) + 1
    byte_to_column = _columns(alphabet)
    rows = [{}, *(transitions[transitions[0][byte]] for byte in alphabet), *transitions]
    cells = (
        row * width + byte_to_column[byte]
        for row, outgoing in enumerate(rows)
        for byte in outgoing
    )
    targets = (
        (width + state) * width for outgoing in rows for state in outgoing.values()
    )
    return {
        "reference_bytes": len(reference),
        "alphabet": alphabet,
        "states": len(rows),
        "cells": np.fromiter(cells, "<i4").tobytes(),
        "targets": np.fromiter(targets, "<i4").tobytes(),
    }


def count_phrases(texts: Sequence[bytes], automata: Sequence[dict]) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each normalised text under each automaton."""
    lengths = np.array([len(text) for text in texts], np.int64)
    padding = -lengths % BLOCK_BYTES
    padded = b"".join(
        text + _PADDING * count
        for text, count in zip(texts, padding.tolist(), strict=True)
    )
    transposed_blocks = (
        np.frombuffer(padded, np.uint8).reshape(-1, BLOCK_BYTES).T.tobytes()
    )
    counts = np.zeros((len(automata), len(texts)), np.int64)
    for i, automaton in enumerate(automata):
        # The padding byte never occurs in a reference, so each one counts as a phrase and must be subtracted.
        counts[i] = (
            sum_by_part(
                _count_block_phrases(transposed_blocks, automaton),
                (lengths + padding) // BLOCK_BYTES,
            )
            - padding
        )
    return counts


def _count_block_phrases(transposed_blocks: bytes, automaton: dict) -> np.ndarray:
    # Build the dense transition table for one language at a time, to bound memory regardless of model size.
    width = len(automaton["alphabet"]) + 1
    table = np.tile(np.arange(width, dtype=np.int32) * width, automaton["states"])
    table[np.frombuffer(automaton["cells"], "<i4")] = np.frombuffer(
        automaton["targets"], "<i4"
    )
    steps = np.frombuffer(
        transposed_blocks.translate(_columns(automaton["alphabet"])), np.uint8
    ).reshape(BLOCK_BYTES, -1)
    states, phrase_counts = np.zeros((2, steps.shape[1]), np.int32)
    for columns in steps:
        states = table.take(states + columns)
        phrase_counts += states < width * width
    return phrase_counts


def _predict(texts: list[str], languages: list[dict]) -> Columns:
    if not languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": None}
        return {name: [value] * len(texts) for name, value in defaults.items()}
    is_blank = np.array([not any(map(str.isalpha, text)) for text in texts])
    normalised = [normalise(text) for text in texts]
    bits_per_phrase = np.array(
        [math.log2(language["reference_bytes"] + 2) for language in languages]
    )
    bits = count_phrases(normalised, languages) * bits_per_phrase[:, None]
    min_bits = bits.min(axis=0)
    # Softmax over languages: each extra phrase a language needs makes it e times less likely.
    score = 1 / np.exp((min_bits - bits) / bits_per_phrase.mean()).sum(axis=0)
    labels = pa.array([*(language["lang"] for language in languages), UNDETERMINED])
    return {
        "lang_pred": labels.take(
            np.where(is_blank, len(languages), bits.argmin(axis=0))
        ),
        "score": np.where(is_blank, 0.0, score),
        "bits_per_byte": pa.array(
            min_bits / [len(text) or 1 for text in normalised], mask=is_blank
        ),
    }


def _build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions in the suffix automaton, which matches exactly the reference's substrings."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


def _columns(alphabet: bytes) -> bytes:
    return bytes(alphabet.find(byte) + 1 for byte in range(256))


def _balanced_excerpts(texts: list[str], budget: int) -> Iterator[str]:
    """Yield the middle of each text, splitting `budget` evenly. Budget unused by short texts goes to longer ones."""
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        excerpt_length = min(len(text), budget // (len(texts) - i))
        budget -= excerpt_length
        start = (len(text) - excerpt_length) // 2
        yield text[start : start + excerpt_length]


def _check_language_count(languages: Sequence) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
