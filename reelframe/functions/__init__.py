"""Column expressions shared by the jobs; all run inside the JVM."""

from reelframe.functions.columns import (
    genre_tokens,
    is_half_star,
    normalised_tag,
    rating_reject_reason,
    release_year,
    utc_date,
    utc_date_of_timestamp,
    utc_year,
)

__all__ = [
    "genre_tokens",
    "is_half_star",
    "normalised_tag",
    "rating_reject_reason",
    "release_year",
    "utc_date",
    "utc_date_of_timestamp",
    "utc_year",
]
