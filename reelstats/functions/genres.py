"""Genre lists from the catalog's pipe-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def genre_list(genres: Column) -> Column:
    """Split on the literal ``|``, trim white space around each piece, drop
    empty pieces and later repeats, keeping written order and case.

    ``(no genres listed)`` is a piece like any other; null gives an empty list.
    """
    pieces = F.transform(
        F.split(genres, r"\|"), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")
    )
    kept = F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
    return F.coalesce(kept, F.array().cast("array<string>"))


def genre_text(genre_list_col: Column) -> Column:
    """The list joined back with ``|``; an empty list gives an empty string."""
    return F.array_join(genre_list_col, "|")
