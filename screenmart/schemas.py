"""Fixed schemas of the seven catalogue dumps, in file column order.

Dumps are read with these schemas by position; nothing is inferred.  A
dataset is named as in the dump files (``title.basics``); its lake table
replaces the dot with an underscore (``title_basics``).
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

DUMP_SCHEMAS: dict[str, T.StructType] = {
    "name.basics": _schema(
        ("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I),
        ("primaryProfession", S), ("knownForTitles", S),
    ),
    "title.akas": _schema(
        ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("types", S), ("attributes", S), ("isOriginalTitle", I),
    ),
    "title.basics": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", I), ("startYear", I), ("endYear", I), ("runtimeMinutes", I), ("genres", S),
    ),
    "title.crew": _schema(("tconst", S), ("directors", S), ("writers", S)),
    "title.episode": _schema(
        ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
    ),
    "title.principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
        ("characters", S),
    ),
    "title.ratings": _schema(("tconst", S), ("averageRating", D), ("numVotes", I)),
}

DATASETS: tuple[str, ...] = tuple(DUMP_SCHEMAS)


def table_name(dataset: str) -> str:
    """Lake and catalog name of a dataset: ``title.basics`` -> ``title_basics``."""
    return dataset.replace(".", "_")


def dataset_of(table: str) -> str:
    """Inverse of :func:`table_name`."""
    for dataset in DATASETS:
        if table_name(dataset) == table:
            return dataset
    raise KeyError(f"unknown catalogue table {table!r}")


def schema_of(name: str) -> T.StructType:
    """Schema of a dataset given by dataset name or table name."""
    if name in DUMP_SCHEMAS:
        return DUMP_SCHEMAS[name]
    return DUMP_SCHEMAS[dataset_of(name)]


TABLES: tuple[str, ...] = tuple(table_name(d) for d in DATASETS)
