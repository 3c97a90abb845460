"""Release years from movie titles.

Titles normally end in ``(YYYY)``; the year is read from ``tail``, the four
characters that start five from the end (the last character is usually the
closing parenthesis). Three rules are in use and they disagree on odd titles:

* ``prefix``  keeps a title whose tail starts with 1 or 2; the year is the
  tail's integer value, or null when the tail is not an integer;
* ``strict``  wants four digits starting with 1 or 2;
* ``lenient`` takes any integer text (digits, optional sign, spaces around).

A trailing space shifts the window, so ``X (2001) `` has no year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
_STRICT_YEAR = r"^[12][0-9]{3}\z"
_PREFIX = r"^[12]"


def title_tail(title: Column) -> Column:
    """The 4 code points starting 5 from the end, cut at the start if shorter."""
    return F.substring(title, -5, 4)


def integer_value(text: Column) -> Column:
    """Integer value of an integer text (see module doc), else null."""
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("int"))


def keeps_prefix_year(title: Column) -> Column:
    return F.coalesce(title_tail(title).rlike(_PREFIX), F.lit(False))


def year_prefix(title: Column) -> Column:
    tail = title_tail(title)
    return F.when(tail.rlike(_PREFIX), integer_value(tail))


def year_strict(title: Column) -> Column:
    tail = title_tail(title)
    return F.when(tail.rlike(_STRICT_YEAR), tail.cast("int"))


def year_lenient(title: Column) -> Column:
    return integer_value(title_tail(title))


def decade_start(year: Column) -> Column:
    """First year of the decade: the year minus its non-negative remainder by 10."""
    return year - F.pmod(year, F.lit(10))


def decade_label(year: Column) -> Column:
    """Decade written as digits plus ``s`` (1990s); null for a null year."""
    return F.concat(decade_start(year).cast("string"), F.lit("s"))
