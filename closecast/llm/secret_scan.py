"""Secret scanning by ownership frequency.

Patterns alone cannot distinguish a leaked key from a tutorial's sample key, but corpus frequency can: samples are
copied by many unrelated owners, while a real credential usually has one. Candidates are therefore hashed, and distinct
repositories and owners are counted per hash across all documents. Only hashes and offsets leave the scanning task.

| Verdict | Meaning |
| --- | --- |
| `example` | Found under many owners, or under a few owners in many repositories |
| `placeholder` | Not widespread, but has low entropy or contains a placeholder marker |
| `live` | Looks random and belongs to one owner, in any number of repositories |
| `shared` | Looks random and has a few owners, for example after a fork or a leak |
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from closecast.llm.columns import bind_once, empty_if_null
from closecast.llm.skew import skew_join_aggregate
from closecast.llm.spans import find_spans, drop_nested_spans
from closecast.llm.tables import stage

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"
SHARED = "shared"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of secret. The span is the full match and the secret is the first capture group.

    If `needles` is set, the pattern runs only on texts that contain one of those substrings. A `bare` candidate has no
    identifying keyword or prefix, so it is kept only if it looks random (unlike a path or an identifier) and is not
    nested in another span.
    """

    kind: str
    pattern: str
    needles: tuple[str, ...] = ()
    min_length: int = 1
    bare: bool = False


# Matches from these detectors are reported regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        needles=(":", "="),
        min_length=6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", needles=("AKIA",), min_length=20),
    Detector("hex", r"([0-9a-f]{24,})"),
)

# A line is treated as wrapped base64 if it is full-length and precedes another full-length line, or if it follows one.
_BASE64 = "[A-Za-z0-9+/]"
_INDENT = r"[\x20\t]{0,32}"
_LINE_START = f"(?:^{_INDENT}|base64,)"
_FULL_LINE = f"{_BASE64}{{60,80}}"
_WRAPPED_LINE_PATTERN = (
    rf"(?<={_LINE_START})(?:{_FULL_LINE}\r?\n{_INDENT}{_FULL_LINE}={{0,2}}$"
    rf"|(?<={_LINE_START}{_FULL_LINE}\r?\n{_INDENT}){_BASE64}{{1,80}}+={{0,2}}+(?![+/-]|\x20*+\w))"
)

# Matches from these detectors are reported only if they pass the ownership and randomness checks. The vendor prefixes
# are those published for GitHub, GitLab, Slack, Stripe and Google keys.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"\b((?:gh[opsu]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
        needles=("_", "-", "AIza"),
    ),
    Detector(
        "web_token",
        r"(?<![\w-])(eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,})",
        needles=(".eyJ",),
    ),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", needles=("://",)),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{64,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        needles=("PRIVATE KEY",),
    ),
    Detector("bearer", r"\bBearer\x20([A-Za-z0-9+/_.=-]{20,})", needles=("Bearer ",)),
    Detector(
        "opaque",
        rf"(?m)(?<![\w+/-])(?=[\w+/-]{{32}})(?!{_WRAPPED_LINE_PATTERN})([\w+/-]++={{0,2}}+)(?![\w+/-])",
        bare=True,
    ),
)

DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Substrings that mark a credential as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|password|your[_-]|xxxx|123456"

# Random alphanumeric strings start a new word or number about every two characters; identifiers, about every six.
_WORD_OR_NUMBER_PATTERN = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
_MIN_RANDOM_TOKENS_PER_CHAR = 0.3
_MIN_RANDOM_ENTROPY_BITS = 4.2


@dataclass(frozen=True)
class OwnershipThresholds:
    """Minimum owners (or repositories, given multiple owners) for an example, and minimum entropy to look random."""

    example_owners: int = 3
    example_repositories: int = 20
    min_entropy_bits: float = 2.5


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    thresholds: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, with the secrets sorted by start offset and then by detector order.

    Each secret has `start`, `end`, `kind`, `secret_hash`, counts of `repositories` and `owners`, and a `verdict`.
    Null text is treated as empty. A null repository or owner counts as one distinct value. Duplicate rows each get
    a result but do not inflate the counts. Other columns are ignored.
    """
    scanned = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            _find_candidates(empty_if_null("text"), thresholds).alias("candidates"),
        ),
        "secret-candidates",
    )
    candidates = scanned.select("row", "repository", "owner", inline("candidates"))
    classified = skew_join_aggregate(
        candidates.drop("repository", "owner"),
        compute_ownership_counts(candidates),
        "secret_hash",
    )
    classified = classified.withColumn("verdict", _classify_secret(thresholds))
    reported = classified.where(
        col("kind").isin(*BASE_KINDS) | col("verdict").isin(LIVE, SHARED)
    )

    secret = struct(
        "start",
        "detector",
        "end",
        "kind",
        "secret_hash",
        "repositories",
        "owners",
        "verdict",
    )
    sorted_secrets = transform(
        sort_array(collect_list(secret)), lambda span: span.dropFields("detector")
    )
    bare_kinds = [detector.kind for detector in DETECTORS if detector.bare]
    secrets_by_row = reported.groupBy("row").agg(
        drop_nested_spans(sorted_secrets, bare_kinds).alias("secrets")
    )
    return scanned.join(secrets_by_row, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def find_high_confidence_secrets(
    text: Column | str, thresholds: OwnershipThresholds = OwnershipThresholds()
) -> Column:
    """Return the spans that should be redacted regardless of ownership, so no corpus-wide aggregation is needed.

    These are the base kinds, plus random-looking secrets identified by a keyword or a vendor prefix.
    """
    candidates = (
        _run_detector(empty_if_null(text), i, detector, thresholds)
        for i, detector in enumerate(DETECTORS)
        if not detector.bare
    )
    return F.filter(
        concat(*candidates),
        lambda span: span["kind"].isin(*BASE_KINDS) | span["looks_random"],
    )


def compute_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Count the distinct `repositories` and `owners` for each `secret_hash`.

    Each level is partially aggregated before its shuffle, so a very common secret does not overload a single task.
    """
    occurrences = candidates.select("secret_hash", "owner", "repository").distinct()
    owner_counts = occurrences.groupBy("secret_hash", "owner").count()
    return owner_counts.groupBy("secret_hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _find_candidates(text: Column, thresholds: OwnershipThresholds) -> Column:
    return concat(
        *(
            _run_detector(text, i, detector, thresholds)
            for i, detector in enumerate(DETECTORS)
        )
    )


def _run_detector(
    text: Column,
    detector_index: int,
    detector: Detector,
    thresholds: OwnershipThresholds,
) -> Column:
    def build_candidate(span: Column, secret: Column) -> Column:
        looks_random = (
            _shannon_entropy(secret) >= thresholds.min_entropy_bits
        ) & ~secret.rlike(_PLACEHOLDER_PATTERN)
        candidate = struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(detector_index).alias("detector"),
            lit(detector.kind).alias("kind"),
            sha2(secret, 256).alias("secret_hash"),
            looks_random.alias("looks_random"),
        )
        is_long_enough = length(secret) >= detector.min_length
        return when(
            is_long_enough & _looks_random(secret) if detector.bare else is_long_enough,
            candidate,
        )

    def extract_candidate(span: Column) -> Column:
        secret = regexp_replace(
            regexp_extract(span["value"], detector.pattern, 1), r"\s", ""
        )
        return bind_once(
            secret, lambda bound_secret: build_candidate(span, bound_secret)
        )

    if detector.needles:
        text = when(
            reduce(operator.or_, map(text.contains, detector.needles)), text
        ).otherwise("")
    return array_compact(
        transform(find_spans(text, detector.pattern), extract_candidate)
    )


def _looks_random(secret: Column) -> Column:
    token_count = regexp_count(secret, lit(_WORD_OR_NUMBER_PATTERN))
    return (token_count >= _MIN_RANDOM_TOKENS_PER_CHAR * length(secret)) & (
        _shannon_entropy(secret) >= _MIN_RANDOM_ENTROPY_BITS
    )


def _shannon_entropy(secret: Column) -> Column:
    """Return the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(entropy: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(secret, character)), length(secret))
        return entropy - probability * log2(probability)

    return aggregate(array_distinct(split(secret, "")), lit(0.0), add_entropy_term)


def _classify_secret(thresholds: OwnershipThresholds) -> Column:
    owners = col("owners")
    repositories = col("repositories")
    is_widely_copied = (owners >= thresholds.example_owners) | (
        (owners > 1) & (repositories >= thresholds.example_repositories)
    )
    return (
        when(is_widely_copied, EXAMPLE)
        .when(~col("looks_random"), PLACEHOLDER)
        .when(owners == 1, LIVE)
        .otherwise(SHARED)
    )
