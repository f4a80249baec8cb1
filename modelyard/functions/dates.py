"""Date parsing and formatting, including dates with two-digit years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_DATE = r"^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} *\z"


def parse_short_date(text: Column, pivot: int = 69) -> Column:
    """Parse an ``M/d/yy`` date. Years at or above ``pivot`` map to 19xx, and the rest to 20xx.

    Surrounding spaces are ignored. Other formats and invalid dates return null.
    """
    parts = F.split(F.trim(text), "/")
    month, day, year = (F.get(parts, i) for i in range(3))
    century = F.when(year.try_cast("int") >= pivot, "19").otherwise("20")
    full_date = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(_SHORT_DATE), full_date.try_cast("date"))


def iso_text(date: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date.cast("string")


def year_from_text(text: Column) -> Column:
    """Parse the first four characters as an integer year, returning null on failure."""
    return F.substring(text, 1, 4).try_cast("int")
