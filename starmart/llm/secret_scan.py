"""Detect and redact credentials.

Regexes match secrets with a known format. Others are detected by constant propagation: assignments
are parsed, constants are traced through variables and concatenations, and each literal is scored by
the most sensitive variable name it flows into. No shuffle is required.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import documents
from starmart.llm.assignments import propagate_constants, parse_assignments
from starmart.llm.tasks import make_row_udf

MIN_SCORE = 0.5
REDACTION_MARKER = "[REDACTED]"

# Maps each kind to a regex that captures the secret and the minimum length of that capture.
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
KINDS = (*PATTERNS, "literal")

# Confidence that a variable holds a secret, keyed by name suffix pattern.
NAME_WEIGHTS = {
    r"pass ?(word|wd|phrase)|secret|(api|access|private|secret|signing|encryption) ?key": 1.0,
    r"token|credentials?|\b(pwd|pass|bearer)": 0.9,
    r"\b(auth|authorization|cookie|session ?id|salt)": 0.7,
    r" key": 0.6,
}
# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"(?is)none|null|nil|true|false|undefined|required|optional|string|(.)\1*|<.*>|\{\{.*\}\}"
    r"|.*(example|changeme|placeholder|redacted|your[_ -]|dummy).*"
)

# A value's score saturates at this many bits of entropy.
_FULL_SCORE_ENTROPY_BITS = 40
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLAIN_WORDS = re.compile(r"[^\W\d]++(?:[ .-][^\W\d]++)*+[.!?:]?")
_ASSIGNMENT_MARKERS = ("=", ":", ">", "(", "--", "#define", "ENV", "setenv")
_SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long, name: string, score: double, lead: long>>"


class Secret(NamedTuple):
    """A detected secret, as an end-exclusive span of code points.

    For a literal, ``name`` is the variable it is assigned to. A regex match begins ``lead`` code
    points before the secret itself, covering a prefix such as ``token = "``.
    """

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead: int = 0


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column listing every ``Secret`` in the text.

    Spans are sorted by start, then in ``KINDS`` order, and may overlap. Null or empty text has no
    secrets. An existing ``secrets`` column is replaced; other columns and duplicate rows are
    preserved. Empty input produces empty output.
    """
    scan_udf = make_row_udf(
        docs.sparkSession, partial(find_secrets, min_score=min_score), _SECRETS_SCHEMA
    )
    return docs.withColumn("secrets", scan_udf(documents.text()))


def redact_secrets(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    marker: str = REDACTION_MARKER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``marker``.

    All rows and columns are preserved. If ``length_column`` exists, it is updated to the length of
    the redacted text. Rows without secrets, including those with null text, are unchanged.
    """

    def redact_or_none(text: str) -> str | None:
        secrets = find_secrets(text, min_score)
        return redact(text, secrets, marker) if secrets else None

    redacted_text = make_row_udf(docs.sparkSession, redact_or_none, "string")(
        documents.text()
    )
    columns = {"text": F.coalesce(redacted_text, "text")}
    if length_column in docs.columns:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        columns[length_column] = F.coalesce(length, length_column)
    return docs.withColumns(columns)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    """Return the secrets detected in ``text``, sorted by position."""
    secrets = [
        Secret(kind, *match.span(1), lead=match.start(1) - match.start())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    if any(marker in text for marker in _ASSIGNMENT_MARKERS):
        secrets += (
            secret
            for secret in _score_assigned_literals(text)
            if secret.score >= min_score
        )
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def redact(text: str, secrets: list[Secret], marker: str = REDACTION_MARKER) -> str:
    """Replace sorted spans with ``marker``, merging overlapping or adjacent spans."""
    segments, prev_end = [], None
    for secret in secrets:
        if prev_end is None or secret.start > prev_end:
            segments.append(text[prev_end : secret.start])
        prev_end = max(prev_end or 0, secret.end)
    return marker.join([*segments, text[prev_end:]])


def _score_assigned_literals(text: str) -> Iterator[Secret]:
    """Score literals that flow into sensitive variables, starting with the most sensitive names."""
    assignments = parse_assignments(text)
    weights = [name_weight(assignment.name) for assignment in assignments]
    visited: set[int] = set()
    for target in sorted(range(len(weights)), key=weights.__getitem__, reverse=True):
        if not weights[target]:
            return
        sources = propagate_constants(assignments, target, visited)
        spans = sorted(span for assignment in sources for span in assignment.literals)
        value = "".join(text[start:end] for start, end in spans)
        score = weights[target] * score_secret_value(
            value, any(source.quoted for source in sources)
        )
        yield from (
            Secret("literal", *span, assignments[target].name, score) for span in spans
        )


@lru_cache(maxsize=4096)
def name_weight(name: str) -> float:
    """Score a name's sensitivity by suffix: ``dbPassword`` matches, ``password_file`` does not."""
    words = " ".join(_NAME_PART.findall(name)).lower()
    suffix_weights = NAME_WEIGHTS.items()
    return max(
        (
            w
            for suffix, w in suffix_weights
            if re.search(f"(?:{suffix})( value)?$", words)
        ),
        default=0.0,
    )


def score_secret_value(value: str, is_quoted: bool) -> float:
    """Score a value from 0 to 1 by entropy. Placeholders score 0; unquoted prose is penalised."""
    if not value or PLACEHOLDER.fullmatch(value):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_prose = not is_quoted and _PLAIN_WORDS.fullmatch(value)
    return min(entropy_bits / _FULL_SCORE_ENTROPY_BITS, 1.0) * (
        0.4 if is_prose else 1.0
    )
