"""Hand-written catalogue rows that pin the models' edge cases.

All names and values are made up for the tests.
"""

from __future__ import annotations

from screenmart.schemas import schema_of

M = "\\N"  # the dumps' missing marker

TITLE_BASICS = [
    ("tt01", "movie", "Alpha", "Alpha", 0, 1994, None, 142, "Crime,Drama"),
    ("tt01", "movie", "Alpha", "Alpha", 0, 1994, None, 142, "Crime,Drama"),
    ("tt02", "tvSeries", "Beta", "Bêta", 0, 2008, 2013, 49, "Drama"),
    ("tt03", "short", "Gamma", "Gamma", 0, 2001, None, 9, "Comedy"),
    ("tt04", "movie", "Delta", "Delta", 0, 2030, None, None, "Action"),
    ("tt05", "movie", "Epsilon", "Epsilon", 1, 1922, None, 60, M),
    ("tt06", "movie", "Zeta", "Zeta", 0, 2022, None, 90, None),
    ("tt07", "movie", "Eta", "Eta", 0, 2022, None, 95, "Drama,Drama"),
    ("tt08", "tvSeries", "Theta", "Theta", 0, 2010, None, 30, "News"),
    ("tt08", "tvEpisode", "Theta", "Theta", 0, 2010, None, 30, "News"),
    (None, "movie", "Iota", "Iota", 0, 2000, None, 80, "Drama"),
    (None, "movie", "Kappa", "Kappa", 0, 2000, None, 80, "Drama"),
]

TITLE_RATINGS = [
    ("tt01", 9.3, 100), ("tt01", 7.9, 200), ("tt02", 7.9, 50), ("tt02", 8.0, 50),
    ("tt03", 6.0, 10), ("tt05", 4.0, 7), ("tt05", 9.9, None), ("tt06", None, 5),
    ("tt07", 2.0, 9), ("tt08", 1.9, 3), ("tt99", 5.9, 1), (None, 5.0, 1),
]

NAME_BASICS = [
    ("nm01", "Ann", 1950, None, "actress,producer", "tt01,tt02"),
    ("nm01", "Ann", 1950, None, "actress,producer", "tt01,tt02"),
    ("nm02", "Bo", None, None, "director", "tt01"),
    ("nm03", "Cy", 1960, 2001, "contractor", M),
    ("nm04", None, 1970, None, "writer,actor", "tt07"),
    ("nm05", "Di", 1980, None, "director", "tt02"),
    ("nm05", "Di", 1980, None, "producer,actor", "tt02"),
    ("nm06", "Ed", None, None, "Actor", M),
    (None, "Flo", None, None, "actor", M),
]

TITLE_PRINCIPALS = [
    ("tt01", 1, "nm01", "actress", M, '["Lead"]'),
    ("tt01", 1, "nm01", "actress", M, '["Lead"]'),
    ("tt01", 2, "nm02", "director", M, M),
    ("tt02", 1, "nm03", "contractor", M, M),
    ("tt07", 1, "nm04", "actor", M, M),
]


def frames(spark):
    return {
        "title_basics": spark.createDataFrame(TITLE_BASICS, schema_of("title_basics")),
        "title_ratings": spark.createDataFrame(TITLE_RATINGS, schema_of("title_ratings")),
        "name_basics": spark.createDataFrame(NAME_BASICS, schema_of("name_basics")),
        "title_principals": spark.createDataFrame(TITLE_PRINCIPALS, schema_of("title_principals")),
    }
