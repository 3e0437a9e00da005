"""Column expressions.

Calendar functions work on epoch seconds directly, so a day or a year is the
UTC one whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.settings import NO_GENRES, SECONDS_PER_DAY, VALID_RATINGS

# A year in parentheses at the very end of a title; only white space may follow.
RELEASE_YEAR_PATTERN = r"\((\d{4})\)\s*$"

# White space as Python's str.isspace() defines it: ASCII blanks (including
# vertical tab), the information separators U+001C-U+001F, NEL (U+0085) and
# every Unicode space, line and paragraph separator.
WHITE_SPACE_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_date(F.unix_seconds(_col(ts)))


def utc_year(epoch_seconds: str | Column) -> Column:
    """UTC calendar year of an epoch-seconds column."""
    return F.year(utc_date(epoch_seconds))


def is_half_star(rating: str | Column = "rating") -> Column:
    """True for 0.5, 1.0, ..., 5.0; false otherwise and for null."""
    return F.coalesce(_col(rating).isin(*VALID_RATINGS), F.lit(False))


def rating_reject_reason(
    user: str = "userId",
    movie: str = "movieId",
    rating: str = "rating",
    ts: str = "timestamp",
) -> Column:
    """Name of the first failed check of a rating row, or null when valid.

    The checks run in this order: each of the four columns is non-null, then
    the rating is a half star from 0.5 to 5.0.
    """
    return (
        F.when(F.col(user).isNull(), F.lit("null_userId"))
        .when(F.col(movie).isNull(), F.lit("null_movieId"))
        .when(F.col(rating).isNull(), F.lit("null_rating"))
        .when(F.col(ts).isNull(), F.lit("null_timestamp"))
        .when(~is_half_star(rating), F.lit("off_scale"))
    )


def is_valid_rating_row(
    user: str = "userId",
    movie: str = "movieId",
    rating: str = "rating",
    ts: str = "timestamp",
) -> Column:
    """Row-level validity of a rating event (all fields set, rating on scale).

    Written as plain null checks and an ``IN`` list so that a filter on it
    reaches the Parquet reader as pushed predicates (row groups whose
    statistics cannot match are skipped). A null rating makes ``IN`` null,
    which a filter treats as false.
    """
    return (
        F.col(user).isNotNull()
        & F.col(movie).isNotNull()
        & F.col(ts).isNotNull()
        & F.col(rating).isNotNull()
        & F.col(rating).isin(*VALID_RATINGS)
    )


def release_year(title: str | Column = "title") -> Column:
    """Year from a trailing ``(YYYY)`` of the title, else null."""
    digits = F.regexp_extract(_col(title), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def genre_tokens(genres: str | Column = "genres") -> Column:
    """The genre tokens of a pipe-separated list, in order, repeats kept.

    Tokens are not trimmed or case-folded; the no-genre sentinel is dropped and
    a null list gives null.
    """
    tokens = F.split(_col(genres), r"\|", -1)
    return F.filter(tokens, lambda t: t != F.lit(NO_GENRES))


def normalised_tag(tag: str | Column = "tag") -> Column:
    """Tag text without surrounding white space, lower-cased."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.lower(F.regexp_replace(_col(tag), pattern, ""))


def is_blank(text: str | Column) -> Column:
    """True for an empty string or one made only of white space."""
    return F.regexp_like(_col(text), F.lit(f"^{WHITE_SPACE_CLASS}*$"))
