from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.language import (
    BLOCK_BYTES,
    compile_automaton,
    count_phrases,
    fit_language_model,
    identify_languages,
)
from panelworks.llm.queries import read_corpus_table, document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_corpus,
    random_text,
    table,
)
from tests.support import sample_folder

GREEK_SYLLABLES = "κα λη μέ ρα σο φί ος τε"
LABELLED_SCHEMA = "lang string, text string"


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    for block in (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ):
        while block:
            length = 1
            while length < len(block) and block[: length + 1] in reference:
                length += 1
            block = block[length:]
            phrase_count = phrase_count + 1
    return phrase_count


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.tuples(st.text("abcd", max_size=30), st.integers(1, 50)), max_size=4),
)
def test_count_phrases_uses_greedy_longest_match(reference, repeats):
    texts = [text.encode() * times for text, times in repeats]
    counts = count_phrases(texts, [compile_automaton(reference.encode())])
    assert counts[0].tolist() == [
        brute_force_phrase_count(text, reference.encode()) for text in texts
    ]


def test_language_accuracy_on_held_out_documents(spark):
    folder = sample_folder("sf0.01")
    rows = (
        document_languages(spark, folder)
        .join(read_corpus_table(spark, folder, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(held_out_correct) > len(rows) / 7
    assert sum(held_out_correct) / len(held_out_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_cases_and_scores_full_text(spark):
    training_rows = [
        ("en", random_text(7, 3000)),
        *[("el", random_text(8, 200, GREEK_SYLLABLES))] * 3,
        (None, "x"),
        ("xx", None),
        ("yy", "12"),
    ]
    english_then_greek = (
        random_text(9, 300) + " " + random_text(10, 3000, GREEK_SYLLABLES).upper()
    )
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (1, english_then_greek),
        (2, "12 + 3 = 15 \N{GRINNING FACE}"),
        (3, "漢字"),
    ]
    predictions = identify_languages(
        make_corpus(spark, rows),
        fit_language_model(table(spark, training_rows, LABELLED_SCHEMA)),
    ).collect()
    undetermined, english = ["und"], ["en"]
    assert [
        row.lang_pred for row in predictions
    ] == undetermined * 3 + english * 3 + undetermined + english * 3 + [
        "el",
        "und",
        "el",
    ]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        table(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    assert identify_languages(make_corpus(spark, [(1, "words")]), model).first()[
        1:3
    ] == ("a", 0.5)


def test_empty_tables(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_row_counts(
        identify_languages(make_corpus(spark, [(1, "words")]), model)
    ) == {(1, "und", 0.0, None): 1}
    assert identify_languages(make_corpus(spark, []), model).isEmpty()
