"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkcast.llm.spans import locate_matches

MENTIONS_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    # The Luhn check replaces every second digit from the right by the digit sum of its double.
    terms = F.transform(
        F.split(F.reverse(_digits(value)), ""),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.length(_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


@dataclass(frozen=True)
class _IdentifierKind:
    """Detection rules for one identifier type.

    `sign` is a substring of every `pattern` match and serves as a prefilter. Matches that fail
    `is_valid` are discarded entirely.
    """

    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIER_KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    "ip": _IdentifierKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", _is_ip_address, lambda value: value
    ),
    "card": _IdentifierKind(r"[0-9](?:[ -]?[0-9])++", "", _is_card_number, _digits),
    "phone": _IdentifierKind(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone_number, _digits
    ),
}


def find_identifiers(text: Column) -> Column:
    """Return the identifier mentions in `text`, ordered by kind and then start offset.

    Null text yields an empty array, and mentions of different kinds may overlap. `value` is
    normalized, so it is the same for all mentions of one identifier.
    """
    empty_mentions = F.array().cast(MENTIONS_TYPE)

    def find_mentions(name: str, kind: _IdentifierKind) -> Column:
        valid_matches = F.filter(
            locate_matches(text, kind.pattern), lambda m: kind.is_valid(m.value)
        )
        mentions = F.transform(
            valid_matches,
            lambda m: F.struct(F.lit(name), m.start, m.end, kind.canonical(m.value)),
        )
        return F.when(text.contains(kind.sign), mentions.cast(MENTIONS_TYPE)).otherwise(
            empty_mentions
        )

    all_mentions = F.concat(
        *(find_mentions(name, kind) for name, kind in IDENTIFIER_KINDS.items())
    )
    return F.when(text.rlike("[0-9@]"), all_mentions).otherwise(empty_mentions)
