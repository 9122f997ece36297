"""PII detection with built-in Spark functions: regexes find candidate spans, checksums validate them, and
context words adjust their scores.

The patterns use possessive quantifiers and never restart inside a run they have already tried, so long
runs of digits or letters match in linear time without growing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelworks.llm.spans import merge_span_arrays, let, find_matches, redact_spans

# Added to a span's score for a positive context word, and subtracted for a negative one.
CONTEXT_WEIGHT = 0.3

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR EG UA",
    31: "MT",
}


def passes_luhn(digits: Column) -> Column:
    """Check a non-empty digit string against the Luhn checksum used by payment cards and device IDs."""

    def add_digit(acc: Column, position: Column) -> Column:
        digit = F.substring(digits, -position, 1)
        doubled = F.translate(digit, "0123456789", "0246813579")
        return acc + F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check the mod-97 checksum of an IBAN made up of uppercase letters and digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_validator(
    min_digits: int, max_digits: int, check: Callable[[Column], Column] = F.isnotnull
) -> Callable[[Column], Column]:
    """Build a validator that requires a match to have `min_digits` to `max_digits` digits that pass `check`."""

    def validate(digits: Column) -> Column:
        return F.when(
            F.length(digits).between(min_digits, max_digits), check(digits)
        ).otherwise(False)

    return lambda match: let(F.regexp_replace(match, "[^0-9]", ""), validate)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class PiiDetector:
    """Detection rule for one kind of PII.

    `pattern` runs only on texts that match the prefilter regex `clue`, and `confirms` validates each match.
    A valid match starts with the score `prior`, which is raised by context words in `supported_by` and lowered
    by those in `doubted_by`. Spans from a `base` detector are reported regardless of score.
    """

    kind: str
    pattern: str
    prior: float
    supported_by: str
    doubted_by: str = "example sample dummy"
    confirms: Callable[[Column], Column] = F.isnotnull
    clue: str = "[0-9]"
    base: bool = False


_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_REFERENCE_NUMBER_WORDS = "order invoice serial tracking isbn part example"

DETECTORS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        "email mail contact write reply courriel correo",
        clue="@",
        base=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.6,
        "ip address host server client login",
        "version release build section",
        _has_valid_octets,
        base=True,
    ),
    PiiDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.6,
        "card credit debit visa mastercard amex cvv kreditkarte carte tarjeta",
        _REFERENCE_NUMBER_WORDS,
        _digit_validator(12, 19, passes_luhn),
        base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        _REFERENCE_NUMBER_WORDS,
        _digit_validator(9, 15),
        base=True,
    ),
    PiiDetector(
        "iban",
        r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:"
        + "|".join(
            rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in IBAN_COUNTRIES.items()
        )
        + r")(?![A-Za-z0-9])",
        0.8,
        "iban account bank transfer konto compte cuenta",
        confirms=passes_mod_97,
    ),
    PiiDetector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.5,
        "ssn social security taxpayer",
        _REFERENCE_NUMBER_WORDS,
        _is_valid_ssn,
    ),
    PiiDetector(
        "local_phone",
        r"(?=[(0-9])(?<![+(0-9A-Za-z])(?<![0-9)][ .-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
        _REFERENCE_NUMBER_WORDS,
        _digit_validator(9, 11),
    ),
    PiiDetector(
        "ipv6",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
        0.6,
        "ip ipv6 address host server client",
        "fingerprint mac example",
        clue=":[0-9A-Fa-f]{1,4}:",
    ),
)

BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)


def find_pii_spans(
    text: Column | str,
    min_score: float = 0.5,
    detectors: Sequence[PiiDetector] = DETECTORS,
) -> Column:
    """Return the `kind`, `start`, `end` and `score` (0 to 1) of every PII span in the full text.

    Spans of one kind are the leftmost non-overlapping matches. A match that fails validation is dropped
    without retrying its substrings. Spans of different kinds may overlap; ties on `start` follow detector
    order. Non-base kinds must score at least `min_score`. Null or empty text has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    span_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*(_run_detector(text, detector, min_score) for detector in group)),
        ).otherwise(F.array())
        for prefilter, group in groupby(detectors, lambda detector: detector.clue)
    ]
    return merge_span_arrays(span_arrays)


def redact_pii(text: Column, min_score: float = 0.5) -> Column:
    """Replace each span from `find_pii_spans` with a placeholder such as `[EMAIL]`. Null text stays null."""
    return redact_spans(text, find_pii_spans(text, min_score))


def _run_detector(text: Column, detector: PiiDetector, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        def has_context_word(words: str) -> Column:
            return (
                match["context"]
                .rlike(rf"(?iu)(?<!\p{{L}})(?:{words.replace(' ', '|')})(?!\p{{L}})")
                .cast("int")
            )

        score = detector.prior + CONTEXT_WEIGHT * (
            has_context_word(detector.supported_by)
            - has_context_word(detector.doubted_by)
        )
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 6).alias(
                "score"
            ),
        )

    valid_matches = F.filter(
        find_matches(text, detector.pattern),
        lambda match: detector.confirms(match["text"]),
    )
    spans = F.transform(valid_matches, score_match)
    return (
        spans
        if detector.base
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )
