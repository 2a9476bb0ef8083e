"""Tab-separated dump files, read by Spark's CSV source.

Gzip files cannot be split, so each file is one task; a dump sharded into
many files reads in parallel.  Folders are searched recursively and no
partition columns are inferred from folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenmart.functions.columns import MISSING


def read_tsv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None, clean: bool = False
) -> DataFrame:
    """Rows of TSV dump files with a header line.

    With a ``schema`` fields bind to it by position: short rows are padded
    with NULL, extra fields dropped, and numbers that do not parse become
    NULL.  Without one every column is text, named from the header; nothing
    is inferred.  The defaults keep the dumps' own conventions: the missing
    marker stays literal text and double quotes delimit fields.  ``clean``
    reads the marker as NULL and treats quotes as ordinary characters.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("inferSchema", False)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
    )
    if clean:
        reader = reader.option("nullValue", MISSING).option("quote", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
