"""Detect credentials using regex rules and entropy thresholds.

The scan is a single projection of built-in expressions, so it needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from clickloom.llm.documents import valid_utf8_text
from clickloom.relational import named_struct


class SecretRule(NamedTuple):
    """A regex whose capture `group` is a secret if it has at least `min_length` characters.

    Every match must end with that group. The reported span covers the group, or the full match if
    `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


class CharacterClass(NamedTuple):
    """Flags a run of `alphabet` characters if any sliding `window` reaches `min_entropy` bits."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest. About 98% of random windows meet their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.45),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

# Known high-entropy false positives. A pattern may match anywhere in a candidate.
ALLOW_LIST = (
    r"\A(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)\z",
    # Words and numbers in a path, slug, constant or camel-case name.
    r"\A(?:(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+(?:[+/_-]|\z)|[A-Z]?[a-z]{2,}+)++\z",
    r"(?i)\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    r"(?i)example|sample|dummy|placeholder|redacted|changeme",
    r"(?i)abcdefgh|01234567|12345678",
    r"\Asha(?:1|256|384|512)-",
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the `secrets` column, an array of (`kind`, `start`, `end`) spans.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start,
    with ties broken by rule and class order. Each candidate is scored against the narrowest
    character class it matches. The allow-list only suppresses entropy matches, never rule matches.
    Null or empty text yields no spans, and each row is scanned independently.
    """
    text = valid_utf8_text()
    matches = [_find_rule_matches(text, rule) for rule in rules]
    for i, char_class in enumerate(char_classes):
        narrower_patterns = [rf"\A{other.pattern}\z" for other in char_classes[:i]]
        matches.append(
            _find_entropy_matches(text, char_class, [*narrower_patterns, *allow_list])
        )
    kinds = lit([detector.kind for detector in (*rules, *char_classes)])
    ranked_spans = flatten(transform(array(*matches), _to_ranked_spans))
    spans = transform(
        sort_array(ranked_spans),
        lambda span: named_struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return docs.withColumn("secrets", spans)


def max_window_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits, over sliding windows of `window` characters.

    The candidate must be at least `window` characters long. Entropy is log2(window) - mass / window,
    where mass is the sum of n log2(n) over the character counts. Advancing the window changes two
    counts, so only two terms need updating. Updates stop early once a window exceeds `enough`.
    """
    terms = [n * math.log2(max(n, 1)) for n in range(window + 1)]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def to_entropy(mass: Column) -> Column:
        return math.log2(window) - mass / window

    def find_min_mass(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = codes[i]
            outgoing = get(codes, i - window)

            def count_delta(code: Column) -> Column:
                return (incoming == code).cast("int") - outgoing.eqNullSafe(code).cast(
                    "int"
                )

            removed = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0.0))
            mass = (
                state["mass"]
                - removed
                + deltas[counts[incoming] + count_delta(incoming) - 1]
            )
            next_state = named_struct(
                counts=transform(counts, lambda count, code: count + count_delta(code)),
                mass=mass,
                least=least(state["least"], when(i >= window - 1, mass)),
            )
            return when(to_entropy(state["least"]) > enough, state).otherwise(
                next_state
            )

        initial = named_struct(
            counts=lit([0] * len(alphabet)), mass=lit(0.0), least=lit(terms[-1])
        )
        return aggregate(sequence(lit(0), size(codes) - 1), initial, advance_window)[
            "least"
        ]

    codes = transform(split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1)
    return to_entropy(_evaluate_once(codes, find_min_mass))


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    matches = _find_regex_matches(text, rule.pattern, rule.group, rule.whole_match)
    return F.filter(matches, lambda match: length(match["value"]) >= rule.min_length)


def _find_entropy_matches(
    text: Column, char_class: CharacterClass, exclusions: Sequence[str]
) -> Column:
    exclusion_regex = "|".join(f"(?:{pattern})" for pattern in exclusions) or "(?!)"

    def is_secret(match: Column) -> Column:
        _, alphabet, window, min_entropy = char_class
        entropy = max_window_entropy(
            match["value"], alphabet, window, enough=min_entropy
        )
        return ~match["value"].rlike(exclusion_regex) & (entropy >= min_entropy)

    return F.filter(_find_regex_matches(text, char_class.pattern, 0), is_secret)


def _find_regex_matches(
    text: Column, pattern: str, group: int, whole_match: bool = False
) -> Column:
    """Return the captured `value` and the `span` of each leftmost, non-overlapping match."""

    def attach_spans(values: Column) -> Column:
        def to_span(matched_text: Column, end: Column) -> Column:
            return named_struct(start=end - length(matched_text), end=end)

        gaps = F.slice(split(text, pattern), 1, size(values))
        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches if whole_match else values,
            _evaluate_once(lengths, _prefix_sums),
            to_span,
        )
        spans = when(size(values) > 0, spans).otherwise(array())
        return zip_with(
            values, spans, lambda value, span: named_struct(value=value, span=span)
        )

    return _evaluate_once(regexp_extract_all(text, lit(pattern), group), attach_spans)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling, since appending one at a time is quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    return aggregate(
        sequence(lit(0), log2(size(numbers)).cast("int")), numbers, add_shifted
    )


def _to_ranked_spans(matches: Column, rank: Column) -> Column:
    def to_ranked_span(match: Column) -> Column:
        return named_struct(
            start=match["span"]["start"], rank=rank, end=match["span"]["end"]
        )

    return transform(matches, to_ranked_span)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]
