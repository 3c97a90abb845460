"""What makes a raw rating or a feed update usable, as Column predicates.

Predicates on raw columns reach the Parquet scan as pushed filters, so
invalid rows are skipped as early as the format allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten star values a rating may take: 0.5 to 5.0 in half steps.
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Valid rating times, epoch seconds UTC: from 1995-01-01 00:00:00 (inclusive)
# to 2024-03-01 00:00:00 (exclusive).
FIRST_VALID_SECOND = 788918400
END_VALID_SECOND = 1709251200

# Reasons a row is rejected, in the order the checks are applied.
MISSING_FIELD = "missing_field"
BAD_RATING = "bad_rating"
BAD_TIMESTAMP = "bad_timestamp"


def rating_on_grid(rating: Column) -> Column:
    """True when the value is one of the ten star values (NaN and null are not)."""
    return F.coalesce(rating.isin(RATING_VALUES), F.lit(False))


def rating_row_reject_reason(
    user_id: Column, movie_id: Column, rating: Column, timestamp: Column
) -> Column:
    """First failed check of a raw rating row, or null for a valid row.

    ``userId`` is never null in the source, so only a missing movie, rating
    or time is reported as a missing field; a null user still never passes.
    """
    return (
        F.when(
            user_id.isNull() | movie_id.isNull() | rating.isNull() | timestamp.isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(~rating_on_grid(rating), F.lit(BAD_RATING))
        .when(
            (timestamp < F.lit(FIRST_VALID_SECOND)) | (timestamp >= F.lit(END_VALID_SECOND)),
            F.lit(BAD_TIMESTAMP),
        )
    )


def is_valid_rating_row(
    user_id: Column, movie_id: Column, rating: Column, timestamp: Column
) -> Column:
    """Filter form of :func:`rating_row_reject_reason` (pushes down to Parquet)."""
    return (
        user_id.isNotNull()
        & movie_id.isNotNull()
        & rating.isNotNull()
        & timestamp.isNotNull()
        & rating.isin(RATING_VALUES)
        & (timestamp >= F.lit(FIRST_VALID_SECOND))
        & (timestamp < F.lit(END_VALID_SECOND))
    )


def update_row_reject_reason(
    user_id: Column, movie_id: Column, rating: Column, timestamp: Column, arrived_at: Column
) -> Column:
    """First failed check of a feed update, or null when it can be applied.

    An update may carry any time from 1995-01-01 up to its own arrival
    (whole seconds); late rows are valid, rows from the future are not.
    """
    arrived_second = F.unix_seconds(arrived_at)
    return (
        F.when(
            user_id.isNull() | movie_id.isNull() | rating.isNull() | timestamp.isNull(),
            F.lit(MISSING_FIELD),
        )
        .when(~rating_on_grid(rating), F.lit(BAD_RATING))
        .when(
            (timestamp < F.lit(FIRST_VALID_SECOND)) | (timestamp > arrived_second),
            F.lit(BAD_TIMESTAMP),
        )
    )


def is_valid_update_row(
    user_id: Column, movie_id: Column, rating: Column, timestamp: Column, arrived_at: Column
) -> Column:
    return (
        user_id.isNotNull()
        & movie_id.isNotNull()
        & rating.isNotNull()
        & timestamp.isNotNull()
        & rating.isin(RATING_VALUES)
        & (timestamp >= F.lit(FIRST_VALID_SECOND))
        & (timestamp <= F.unix_seconds(arrived_at))
    )
