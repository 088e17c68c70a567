"""Candidate span generation and feature extraction for PII detection.

Every pattern runs in time linear in the text length: quantifiers are possessive or bounded, and a
look-behind stops a failed match from being retried at each later character of the same run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    get,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    translate,
    when,
)

from starcast.llm.expressions import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from `pattern`. Texts not matching the `trigger` prefilter are skipped."""

    kind: str
    pattern: str
    trigger: str = "[0-9]"


# Matches are treated as PII if they pass `is_valid`.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Matches are treated as PII if the model's probability meets the threshold for their kind.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\pL\d._%+-])[\pL\d._%+-]++ ?@ ?[\pL\d-]++(?:\.[\pL\d-]++)*+",
        "@",
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z][\w-]*+)++",
        r"(?i)[ \[(]at(?:[\])]| [\w-]++(?:\.[a-z]| ?[\[( ]dot))",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+(?<!:)"
    ),
    CandidateGenerator("ip", r"(?<!\d)\d{1,3}+(?:(?:\[\.\]|\(\.\)|\.)\d{1,3}+){3}"),
    CandidateGenerator("card", r"(?<!\d)\d{12,19}+(?!\d)"),
    CandidateGenerator(
        "card", r"(?<![\d-])\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator("phone", r"(?<!\d)\d(?:[ ./-]?\d){6,14}+(?!\d)"),
    CandidateGenerator("ssn", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}+(?: ?\d{1,3})?+"
    ),
)

# Preceding keywords that indicate each kind of PII, and keywords that indicate a non-PII value.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|host|server|client|address|login|connected",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|version|build|ticket|ref|sku|part|total|price|population"
    "|timestamp|date|dated|available|published|hosted|install|mac"
)
UNITS = "%|€|usd|eur|dollars|euros|km|kg|ms|bytes|views|people|units"


def find_pii_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all matches in a non-null text: `kind`, `start`, `end`, `value`, `before`, `after`.

    Offsets are 0-based code point positions, and `end` is exclusive.
    """
    candidates = []
    for trigger in dict.fromkeys(generator.trigger for generator in generators):
        matches = (
            _find_matches(text, gen) for gen in generators if gen.trigger == trigger
        )
        candidates.append(
            when(text.rlike(trigger), concat(*matches)).otherwise(array())
        )
    return concat(*candidates)


def is_valid(span: Column) -> Column:
    """Check that a strict match passes the range, length and checksum rules for its kind."""
    kind, value = span["kind"], span["value"]
    digits = _extract_digits(value)
    in_range = forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    return (
        when(kind == "ip", coalesce(in_range, lit(False)))
        .when(
            kind == "card",
            length(digits).between(13, 19) & (luhn_remainder(value) == 0),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits in `value` modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(position % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: (acc + term) % 10)


def features(span: Column) -> dict[str, Column]:
    """Return a span's format and context features as small integer columns, keyed by name."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return least(regexp_count(value, lit(pattern)), lit(40))

    def match_length(pattern: str) -> Column:
        return length(regexp_extract(value, pattern, 0))

    def preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\pL)(?:{keywords})(?!\pL)")

    feature_cols = {
        **{f"is_{name}": kind == name for name in PII_KINDS},
        "digits": count_matches("[0-9]"),
        "letters": count_matches(r"\pL"),
        "groups": count_matches(r"[\pL\d]+"),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "spaces": count_matches(" "),
        "first_group": match_length(r"\d{1,20}"),
        "last_group": match_length(r"\d{1,20}$"),
        "first_digit": coalesce(
            regexp_extract(value, r"\d", 0).try_cast("int"), lit(10)
        ),
        "brackets": value.rlike(r"[\[(]"),
        "elided": value.contains("::"),
        "spelled_dot": value.rlike(r"(?i)\bdot\b"),
        "luhn": luhn_remainder(value) == 0,
        "cue": coalesce(
            *(
                when(kind == name, preceded_by(CONTEXT_KEYWORDS[name]))
                for name in PII_KINDS
            )
        ),
        "counter_cue": preceded_by(NEGATIVE_CONTEXT_KEYWORDS),
        "unit": after.rlike(rf"(?i)^ ?(?:{UNITS})(?!\pL)") | before.rlike(r"[$€£] ?\z"),
        "joined_before": before.rlike(r"(?:[\w/#=+(]|\w[.-]|\d\) ?)\z"),
        "joined_after": after.rlike(r"^(?:[\w/@]|[.-]\w)"),
    }
    return {name: column.cast("int") for name, column in feature_cols.items()}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the generator's matches with their offsets and surrounding context.

    Spark returns matches without offsets, so these come from a running sum of gap and match lengths.
    """

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(lengths, add),
            lambda end, i: struct(
                lit(generator.kind).alias("kind"),
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                right(get(gaps, i), lit(CONTEXT_CHARS)).alias("before"),
                left(get(gaps, i + 1), lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(generator.pattern), 0)
    gaps = split(text, generator.pattern)
    return let(struct(values.alias("values"), gaps.alias("gaps")), build_spans)
