"""Find e-mail addresses, IP addresses, card numbers and telephone numbers, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.binding import bind
from modelyard.llm.frames import DOCUMENT, document_key


class IdentifierRule(NamedTuple):
    """A text without a match of ``hint`` has none of ``pattern``. A match counts if it ``passes``."""

    name: str
    hint: str
    pattern: str
    passes: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        # From the right, every second digit is doubled, and the digits of the results are added up.
        weighed = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, place: digit.cast("int") * (1 + place % 2),
        )
        total = F.aggregate(
            weighed,
            F.lit(0),
            lambda earlier, value: earlier + value % 10 + (value > 9).cast("int"),
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(match), passes_luhn)


# The look-behinds and possessive quantifiers change no match. They keep long runs from taking quadratic time
# or overflowing the stack of Java's matcher.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    IdentifierRule(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    IdentifierRule("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierRule(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def has_identifier(text: Column) -> Column:
    """Whether :func:`find_identifiers` finds anything in the text."""

    def holds(kind: IdentifierRule) -> Column:
        return text.rlike(kind.hint) & F.exists(
            F.regexp_extract_all(text, F.lit(kind.pattern), 0), kind.passes
        )

    return text.rlike("[0-9@]") & reduce(or_, map(holds, IDENTIFIER_RULES))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per identifier: its document, ``kind``, ``value``, and ``start`` and ``end`` in characters.

    Matches are taken from the left without overlap within a kind; one that fails its check is dropped whole.
    ``copies`` is the number of rows that are this document.
    """
    text = F.col("text")
    matches = F.flatten(
        F.array(*(_find_matches(text, kind) for kind in IDENTIFIER_RULES))
    )
    found = docs.filter(text.rlike("[0-9@]")).select(*document_key(), F.inline(matches))
    distinct = (
        found.repartition(*DOCUMENT)
        .groupBy(found.columns)
        .agg(F.count("*").alias("copies"))
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy(*DOCUMENT, "kind").orderBy("number"))
        .cast("int")
    )
    valid = distinct.withColumn("end", end).filter("value IS NOT NULL")
    placed = valid.select(*DOCUMENT, "copies", "kind", "value", "end")
    return placed.withColumn("start", F.col("end") - F.length("value"))


def _find_matches(text: Column, kind: IdentifierRule) -> Column:
    """Each match, with how far its end lies beyond that of the one before."""

    def describe(gaps: Column) -> Column:
        def one(match: Column, number: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                number.alias("number"),
                (F.length(gaps[number]) + F.length(match)).alias("advance"),
                F.when(kind.passes(match), match).alias("value"),
            )

        return F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), 0), one)

    return F.when(
        text.rlike(kind.hint), bind(F.split(text, kind.pattern), describe)
    ).otherwise(F.array())
