"""Spans that may be personal data, and their features, in DataFrame functions.

Generators are patterns that would rather propose too much. Each finds its leftmost matches without
overlaps, but the spans of different generators do overlap. The patterns never step back and never
start inside a run that they have already refused, so their cost is linear on any text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    get,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyhouse.llm.corpus import DOC_KEY, doc_key, select_with_barrier

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A regex ``pattern`` for one PII ``kind``, prefiltered by the cheaper ``hint`` regex.

    A ``strict`` match that passes validation for its kind counts as PII without model scoring.
    """

    kind: str
    strict: bool
    hint: str
    pattern: str


_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| @ )"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| dot |\.)"

GENERATORS = (
    CandidateGenerator(
        "email",
        True,
        "@",
        _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", True, r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", True, "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+"),
    CandidateGenerator("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidateGenerator(
        "email",
        False,
        _AT_PATTERN,
        rf"{_EMAIL_LOCAL_PART_PATTERN}{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", False, r"\[\.\]", r"(?<![0-9])[0-9]{1,3}+(?:(?:\[\.\]|\.)[0-9]{1,3}+){3}"
    ),
    CandidateGenerator(
        "ip", False, ":", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+"
    ),
    CandidateGenerator("card", False, "[0-9]", r"[0-9](?:[ ._-]{0,3}+[0-9]){12,}+"),
    CandidateGenerator(
        "card", False, "[0-9]", r"(?<![0-9])(?:[0-9]{4}[ .-]?){3}[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", False, "[0-9]", r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"
    ),
)

# Keywords that typically precede each PII kind; "other" covers non-PII numbers.
_CONTEXT_KEYWORD_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv[46]|host|server|address|client|login",
    "card": "card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax|whatsapp",
    "other": "version|release|build|isbn|ean|order|invoice|serial|tracking|ref|id|section|"
    "timestamp|total|price|pages",
}
_YEAR = "[12][0-9]{3}"
_DAY_OR_MONTH = "[0-3]?[0-9]"
_DATE_PATTERN = (
    rf"^(?:{_YEAR}(?:[./-]{_DAY_OR_MONTH}){{2}}|(?:{_DAY_OR_MONTH}[./-]){{2}}{_YEAR})\b"
)
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per generator match: ``DOC_KEY``, ``kind``, ``start`` and ``end`` in code
    points, ``is_base`` (a strict match that passes validation), and the ``span_features``.
    """
    generators = array(*map(_as_struct, GENERATORS))
    texts = select_with_barrier(
        docs.filter(col("text").rlike(r"[0-9@:\[({]")), *doc_key(), "text"
    )
    exploded = texts.select("*", posexplode(generators).alias("generator", "spec"))
    prefiltered = exploded.select("*", "spec.*").filter(
        regexp_like("text", col("hint"))
    )
    passthrough_columns = [*DOC_KEY, "generator", "kind", "strict"]
    values = regexp_extract_all("text", col("pattern"), 0).alias("values")
    matched = select_with_barrier(
        prefiltered, *passthrough_columns, "text", "pattern", values
    ).filter(F.size("values") > 0)
    # The gaps between a generator's matches provide both their offsets and their context.
    with_gaps = select_with_barrier(
        matched,
        *passthrough_columns,
        "values",
        split("text", col("pattern")).alias("gaps"),
    )
    gap = get("gaps", "number")
    next_gap = get("gaps", col("number") + 1)
    matches = with_gaps.select(
        "*", posexplode("values").alias("number", "value")
    ).select(
        *passthrough_columns,
        "number",
        "value",
        length(gap).alias("gap_chars"),
        right(gap, lit(_CONTEXT_CHARS)).alias("before"),
        left(next_gap, lit(_CONTEXT_CHARS)).alias("after"),
    )
    match_window = Window.partitionBy(*DOC_KEY, "generator").orderBy("number")
    end = F.sum(col("gap_chars") + length("value")).over(match_window).cast("int")
    candidates = matches.distinct().withColumns(
        {
            "end": end,
            "digits": regexp_replace("value", "[^0-9]", ""),
            "groups": transform(regexp_extract_all("value", lit("[0-9]+"), 0), _length),
        }
    )
    return select_with_barrier(
        candidates,
        *DOC_KEY,
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        (col("strict") & _passes_validation()).alias("is_base"),
        *[
            feature.cast("double").alias(name)
            for name, feature in span_features().items()
        ],
    )


def span_features() -> dict[str, Column]:
    """Return named features for the format of ``value`` and its ``before``/``after`` context."""
    value = col("value")
    before = col("before")
    after = col("after")
    char_patterns = {
        "letters": "[A-Za-z]",
        "spaces": " ",
        "dashes": "-",
        "dots": r"\.",
        "colons": ":",
    }
    group_sizes = {
        "first": get("groups", 0),
        "last": try_element_at("groups", lit(-1)),
        "shortest": array_min("groups"),
        "longest": array_max("groups"),
    }
    return {
        **{f"is_{kind}": col("kind") == kind for kind in KINDS},
        **{
            f"n_{name}": regexp_count(value, lit(pattern))
            for name, pattern in char_patterns.items()
        },
        **{
            f"{name}_group": coalesce(size, lit(0))
            for name, size in group_sizes.items()
        },
        "n_chars": length(value),
        "n_digits": length("digits"),
        "n_groups": F.size("groups"),
        "passes_check": _passes_validation(),
        "has_dial_prefix": value.rlike(r"^[+(0]"),
        "is_one_digit": col("digits").rlike(r"^(.)\1*+$"),
        "is_date": value.rlike(_DATE_PATTERN),
        "joined_before": before.rlike(r"[\p{Alnum}_/#=$€£][.-]?\z"),
        "joined_after": after.rlike(r"^[.:-]?[\p{Alnum}_@]"),
        "unit_after": after.rlike(r"^(?i) ?(?:€|(?:eur|usd|km|kg|ms|bytes)\b)"),
        **{
            f"{name}_cue": before.rlike(rf"(?i)\b(?:{keywords})\b\W*(?:\w+\W+)?\z")
            for name, keywords in _CONTEXT_KEYWORD_PATTERNS.items()
        },
    }


def _as_struct(generator: CandidateGenerator) -> Column:
    return struct(
        *[lit(value).alias(name) for name, value in generator._asdict().items()]
    )


def _length(text: Column) -> Column:
    return length(text)


def _passes_validation() -> Column:
    kind, n_digits = col("kind"), length("digits")
    return (
        when(
            kind == "ip",
            col("value").rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        )
        .when(
            kind == "card",
            when(n_digits.between(13, 19), _passes_luhn()).otherwise(False),
        )
        .when(kind == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def _passes_luhn() -> Column:
    """Check whether ``digits`` has a valid Luhn checksum."""

    def add_digit(acc: Column, position: Column) -> Column:
        digit = substring("digits", -position, 1)
        doubled_digit_sum = translate(digit, "0123456789", "0246813579")
        return acc + when(position % 2 == 0, doubled_digit_sum).otherwise(digit).cast(
            "int"
        )

    return aggregate(sequence(lit(1), length("digits")), lit(0), add_digit) % 10 == 0
