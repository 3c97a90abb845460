"""Parsing ids typed into web forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_id_text(text: Column) -> Column:
    """BIGINT value of an id text, or null when it is not one.

    Valid: after trimming ASCII spaces, one or more ASCII digits whose value is
    at most 9223372036854775807. Signs, ``.0``, full-width digits, empty text
    and null are invalid.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint"))
