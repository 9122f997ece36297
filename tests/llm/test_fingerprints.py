import random
from os.path import commonprefix

from pyspark.sql import functions as F

from panelworks.llm.fingerprints import (
    BASES,
    MODULI,
    longest_common_extension,
    compare_texts,
    fingerprint,
    spans_equal,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, table


def horner_hash(text: str) -> str:
    digest = ""
    for base, modulus in zip(BASES, MODULI, strict=True):
        value = 0
        for character in reversed(text):
            value = (value * base + ord(character) + 1) % modulus
        digest += f"{value:08x}"
    return digest


def random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices("aaaaab\N{GRINNING FACE}", k=rng.randrange(12)))
        for _ in range(count)
    ]


def test_fingerprint_matches_polynomial_hash_of_full_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, "\0"), (2, "\0\0"), (3, "ab"), (4, "ba")]
    fingerprints = [
        row[0] for row in make_corpus(spark, rows).select(fingerprint("text")).collect()
    ]
    assert fingerprints == [horner_hash(text or "") for _, text in rows]
    assert len(set(fingerprints)) == len({text or "" for _, text in rows})
    assert make_corpus(spark, []).select(fingerprint("text")).collect() == []


def test_span_equality_and_common_extension_match_direct_comparison(spark):
    rng = random.Random(0)
    numbers = [None, -1, 0, 0, 1, 2, 3, 5, 30]
    pairs = [*zip(random_texts(400), random_texts(401), strict=False), (None, "a")]
    rows = [(*pair, *rng.choices(numbers, k=3)) for pair in pairs]
    i, j, n = map(F.col, "ijn")
    cases_df = table(spark, rows, "a string, b string, i int, j int, n int")
    results = cases_df.select(
        spans_equal("a", i, "b", j, n), longest_common_extension("a", i, "b", j)
    ).collect()
    for (a, b, i, j, n), result in zip(rows, results, strict=True):
        in_bounds = i in range(len(a or "") + 1) and j in range(len(b) + 1)
        extension = len(commonprefix([(a or "")[i:], b[j:]])) if in_bounds else 0
        assert result == (in_bounds and n in range(extension + 1), extension)


def test_compare_texts_returns_common_prefix_suffix_and_similarity(spark):
    long_text = random_text(0, 300_000)
    rows = [
        *zip(random_texts(200), random_texts(201), strict=False),
        ("", ""),
        (long_text, f"{long_text[:999]}X{long_text[1000:]}"),
    ]
    results = (
        table(spark, rows, "a string, b string")
        .select(compare_texts("a", other="b")["other"])
        .collect()
    )
    for (a, b), (result,) in zip(rows, results, strict=True):
        prefix_len = len(commonprefix([a, b]))
        suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
        assert result[1:] == (
            prefix_len,
            suffix_len,
            1 if a == b else (prefix_len + suffix_len) / max(len(a), len(b)),
        )
