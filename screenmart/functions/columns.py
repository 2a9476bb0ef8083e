"""Native column expressions: casts, links, list splitting and rating levels.

All of these stay inside Spark's generated code; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps' marker for a missing value: a backslash followed by N.
MISSING = "\\N"

# Prefix of a title's web page; the title key follows it with no trailing slash.
TITLE_URL = "https://www.imdb.com/title/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_integer(c: Column | str) -> Column:
    """A whole number widened to a 64-bit integer."""
    return _col(c).cast("bigint")


def as_numeric(c: Column | str) -> Column:
    """A double as an exact decimal(38,9); one-decimal ratings stay exact, NaN is NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("decimal(38,9)")


def comparable_rating(c: Column | str) -> Column:
    """The rating with NaN turned into NULL, so that both rank lowest in a sort."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def rating_level(c: Column | str) -> Column:
    """Five-step level of a raw rating: >=8 is 5, >=6 is 4, >=4 is 3, >=2 is 2, else 1.

    NULL and NaN fall through to 1.
    """
    c = _col(c)
    return (
        F.when(F.isnan(c), 1)
        .when(c >= 8, 5)
        .when(c >= 6, 4)
        .when(c >= 4, 3)
        .when(c >= 2, 2)
        .otherwise(1)
        .cast("bigint")
    )


def title_link(c: Column | str, base: str = TITLE_URL) -> Column:
    """Web link of a title key; NULL when the key is NULL."""
    return F.concat(F.lit(base), _col(c))


def split_list(c: Column | str) -> Column:
    """Split comma-joined text into its elements, without trimming.

    NULL gives NULL, '' gives one empty element and 'a,' gives 'a' and ''.
    """
    return F.split(_col(c), ",", -1)


def list_elements(c: Column | str) -> Column:
    """The elements of a comma-joined list that name something.

    Like :func:`split_list`, but the missing marker and empty elements are dropped.
    """
    return F.filter(split_list(c), lambda e: (e != F.lit(MISSING)) & (e != F.lit("")))
