"""Detect credentials with built-in Spark functions and distinguish leaks from example values.

An example value from a tutorial appears under many owners, while a real credential appears under one.
Each candidate is therefore hashed and classified by the number of distinct repositories and owners
that contain its hash across the corpus. Only hashes are shuffled or returned, never the raw values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.spans import merge_span_arrays, let, find_matches, redact_spans
from panelworks.operators.skew import lookup_join, with_row_ids

LIVE = "live"
EXAMPLE = "example"
UNLIKELY = "unlikely"

_PLACEHOLDER_PATTERN = r"(?i)example|placeholder|change_?me|your[_-]|xxxx"
_MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: the prefix regex `lead`, then the regex `value` matching at least `min_length` characters.

    The rule only runs on texts containing the substring `clue`. A value must contain a match of the regex
    `needs` to be considered live.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    clue: str = ""
    needs: str = "."


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14}[A-Z0-9]*", clue="AKIA"),
    # Require both digits and letters, otherwise the hex string is just a number or a word.
    SecretRule("hex", r"[0-9a-f]{16}[0-9a-f]*", needs="[0-9][a-f]|[a-f][0-9]"),
)

# The base rules plus rules for published token formats.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36}[A-Za-z0-9]*", clue="_"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16}[A-Za-z0-9]*", clue="k_live_"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10}[A-Za-z0-9-]*", clue="xox"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}", clue="AIza"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++",
        clue=".eyJ",
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.~=-]+", "Bearer +", 20, clue="Bearer"),
    SecretRule("url_password", r"[^\s/@]++(?=@)", r"://[^\s/:@]++:", 6, clue="://"),
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=\s]++(?=-----END)",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        32,
        clue="-----",
    ),
)

BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)


def scan_secrets(
    documents: DataFrame,
    repository: Column | None = None,
    owner: Column | None = None,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return each document's `doc_id` and `secrets`: the spans from `find_candidate_spans`, classified.

    Each span gains `n_repositories` and `n_owners`, the corpus-wide counts for its value, and a `verdict`:
    'example' if the value appears under at least `min_example_owners` owners and `min_example_repositories`
    repositories, otherwise 'live' if `looks_live` is true and 'unlikely' if not. The repository defaults
    to the `source` column, and the owner to the part of the repository before the first slash. Null
    repositories and owners are not counted, so they never cause a leak to be classified as an example.

    Every input row produces one output row, even with a null or duplicate id. Repeated occurrences within
    a repository count once. A null or empty text has no secrets.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    spans = find_candidate_spans("text", rules)
    scanned = with_row_ids(
        documents.select(
            "doc_id",
            repository.alias("repository"),
            owner.alias("owner"),
            spans.alias("found"),
        ),
        "row",
    )
    candidates = scanned.select(
        "row",
        "doc_id",
        "repository",
        "owner",
        F.posexplode("found").alias("place", "span"),
    )
    candidates = candidates.withColumn("digest", F.col("span.digest"))

    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("span.looks_live"), LIVE)
        .otherwise(UNLIKELY)
    )
    classified_span = F.struct(
        "span.*", "n_repositories", "n_owners", verdict.alias("verdict")
    )
    flagged_docs = (
        lookup_join(candidates, count_repositories_and_owners(candidates), ["digest"])
        .select(
            "row",
            "doc_id",
            F.struct("place", classified_span.alias("secret")).alias("entry"),
        )
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list("entry"))["secret"].alias("secrets"))
        .drop("row")
    )
    empty_secrets = F.array().cast(flagged_docs.schema["secrets"].dataType)
    return flagged_docs.unionByName(
        scanned.filter(F.size("found") == 0).select(
            "doc_id", empty_secrets.alias("secrets")
        )
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each `digest`.

    Pre-aggregating by owner avoids skew: a hot key, such as a value found in a third of the corpus, is
    spread over many tasks.
    """
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").agg(
        F.count("repository").alias("repositories")
    )
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("n_repositories"),
        F.count("owner").alias("n_owners"),
    )


def find_candidate_spans(
    text: Column | str, rules: Sequence[SecretRule] = RULES
) -> Column:
    """Return all candidate secret spans in the text, sorted by `start` and then by rule order.

    Each span has `kind`, `start`, `end`, `value_start` (the offset after any prefix such as `token = `),
    `digest` (the SHA-256 of the value) and `looks_live` (the value has enough distinct characters, matches
    the rule's `needs` and is not a known placeholder). Each rule yields its leftmost non-overlapping matches.
    """
    text = F.coalesce(text, F.lit(""))
    spans_by_rule = [
        F.when(text.contains(rule.clue), _apply_rule(text, rule)).otherwise(F.array())
        for rule in rules
    ]
    return merge_span_arrays(spans_by_rule)


def redact_secrets(
    text: Column, secrets: Column, verdicts: Sequence[str] = (LIVE,)
) -> Column:
    """Replace the value of each secret whose verdict is in `verdicts` with `[SECRET]`.

    The text is returned unchanged if it or `secrets` is null.
    """
    value_spans = F.transform(
        F.filter(secrets, lambda secret: secret["verdict"].isin(*verdicts)),
        lambda secret: F.struct(
            secret["value_start"].alias("start"),
            secret["end"].alias("end"),
            F.lit("secret").alias("kind"),
        ),
    )
    return redact_spans(text, merge_span_arrays([value_spans]))


def _apply_rule(text: Column, rule: SecretRule) -> Column:
    def build_span(match: Column, value: Column) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
        )
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (match["end"] - F.length(value)).alias("value_start"),
            F.sha2(value, 256).alias("digest"),
            (
                has_enough_distinct_chars
                & value.rlike(rule.needs)
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )

    def parse_match(match: Column) -> Column:
        return let(
            F.regexp_replace(match["text"], f"^{rule.lead}", ""),
            lambda value: build_span(match, value),
        )

    spans = F.transform(find_matches(text, rule.lead + rule.value), parse_match)
    return F.filter(
        spans, lambda span: span["end"] - span["value_start"] >= rule.min_length
    )
