"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a higher-order function's lambda is evaluated
    again for every element; binding it to a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """The runs of ``text`` between separators; an empty list for null or no word."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def text_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
