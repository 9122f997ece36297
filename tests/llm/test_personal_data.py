"""PII detection and redaction tests. All addresses, numbers and accounts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from panelworks.llm.personal_data import BASE_KINDS, find_pii_spans, redact_pii
from tests.llm.support import EDGE_CASE_ROWS, make_corpus


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(float(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts: list[str | None]) -> list[list]:
    return [
        row[0]
        for row in make_corpus(spark, list(enumerate(texts)))
        .select(find_pii_spans("text"))
        .collect()
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"@@...  -+_()a01\n\N{GRINNING FACE}",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [text for _, text in EDGE_CASE_ROWS]
    detected_spans = [
        [span[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert detected_spans == [plain_spans(text or "") for text in texts]
    assert {span[0] for spans in detected_spans for span in spans} == set(BASE_KINDS)
    assert collect_pii_spans(spark, []) == []


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 30_000,
    ]
    detected_spans = collect_pii_spans(spark, texts)
    assert [len(spans) for spans in detected_spans] == [0, 0, 0, 1, 30_000]
    assert detected_spans[-1][-1][:3] == ("email", 239_994, 239_999)


def test_validates_checksums_and_adjusts_confidence_by_context(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00 BIC": [("iban", 3, 30, 0.8)],
        "to DE88 3704 0044 0532 0130 00": [],
        "IBAN GB82WEST12345698765432": [("iban", 5, 27, 1.0)],
        "Visa 4111111111111111": [("card", 5, 21, 0.9)],
        "4111111111111111 (order)": [("card", 0, 16, 0.3)],
        "Visa 4111111111111112": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.6)],
        "recall (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 5, 22, 0.9)],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.8)],
        "part 123-45-6789 and SSN 666-45-6789": [("ssn", 5, 16, 0.5)],
        "at 2001:db8:0:0:0:0:0:1": [("ipv6", 3, 23, 0.6)],
    }
    assert dict(zip(cases, collect_pii_spans(spark, list(cases)), strict=True)) == cases


def test_redaction_preserves_non_pii_text_without_python_udfs_or_shuffle(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}\N{GRINNING FACE} a@b.example{bom} 192.0.2.1": f"{bom}\N{GRINNING FACE} [EMAIL]{bom} [IP]",
        "x@192.0.2.1.example!": "[EMAIL]!",
        "nothing": "nothing",
        None: None,
    }
    redacted_df = make_corpus(spark, list(enumerate(cases))).select(
        redact_pii(F.col("text"))
    )
    assert [row[0] for row in redacted_df.collect()] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Exchange",
        redacted_df._jdf.queryExecution().executedPlan().toString(),
    )
