"""Line-level validation of raw dump files before they are parsed.

Every data line is classified by its first defect with native string and
array expressions; the defective lines are set aside whole in a quarantine
table so they can be inspected or repaired.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenmart.operators.relational import skew_safe_join
from screenmart.schemas import DUMP_SCHEMAS


# Status names, in the order the checks apply.
STATUSES = ("blank", "open_quote", "short", "long", "empty_key", "bad_number", "ok")

# A whole number written in decimal digits, optionally negative.
INTEGER_TEXT = r"^-?[0-9]+$"
# A plain decimal number: digits with an optional fractional part.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def _kind(data_type: T.DataType) -> str | None:
    if isinstance(data_type, T.IntegerType):
        return "int"
    if isinstance(data_type, T.DoubleType):
        return "double"
    return None


def _expected_fields() -> F.Column:
    pairs = chain.from_iterable((F.lit(d), F.lit(len(s.fields))) for d, s in DUMP_SCHEMAS.items())
    return F.create_map(*pairs)


def _numeric_columns() -> F.Column:
    """Map from 'dataset|column' to 'int' or 'double' for the numeric columns."""
    pairs = chain.from_iterable(
        (F.lit(f"{d}|{f.name}"), F.lit(_kind(f.dataType)))
        for d, s in DUMP_SCHEMAS.items()
        for f in s.fields
        if _kind(f.dataType)
    )
    return F.create_map(*pairs)


def _without_carriage_return(c: F.Column) -> F.Column:
    return F.when(c.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(c)


def classify_lines(dump_lines: DataFrame) -> DataFrame:
    """(dataset, shard, line_no, line, status) for every line after each file's header.

    Which columns are numeric follows the names in the file's own header line.
    """
    lines = dump_lines.select(
        "dataset", "shard", "line_no", "line",
        _without_carriage_return(F.col("line")).alias("text"),
    )
    headers = lines.where(F.col("line_no") == 0).select(
        "dataset", "shard",
        F.transform(
            F.split("text", "\t", -1),
            lambda name: F.try_element_at(
                _numeric_columns(), F.concat(F.col("dataset"), F.lit("|"), name)
            ),
        ).alias("kinds"),
    )
    # A file's lines share one key, and a file can hold most lines.
    file = F.concat_ws("|", "dataset", "shard")
    data = skew_safe_join(
        lines.where(F.col("line_no") > 0).withColumn("_file", file),
        headers.select(file.alias("_file"), "kinds"), "_file", "left",
    )
    fields = F.split("text", "\t", -1)
    expected = F.try_element_at(_expected_fields(), F.col("dataset"))
    open_quote = F.exists(
        F.col("fields"),
        lambda f: f.startswith('"') & ~((F.length(f) >= 2) & f.endswith('"')),
    )

    def bad_number(i: F.Column) -> F.Column:
        kind = F.try_element_at(F.col("kinds"), i + 1)
        value = F.get(F.col("fields"), i)
        bad_int = ~value.rlike(INTEGER_TEXT) | value.try_cast("int").isNull()
        bad_double = ~value.rlike(DECIMAL_TEXT)
        return (value != F.lit("\\N")) & (
            ((kind == "int") & bad_int) | ((kind == "double") & bad_double)
        )

    with_fields = data.withColumn("fields", fields)
    any_bad_number = F.exists(
        F.sequence(F.lit(0), F.size("fields") - 1), lambda i: F.coalesce(bad_number(i), F.lit(False))
    )
    status = (
        F.when(F.col("text") == "", "blank")
        .when(open_quote, "open_quote")
        .when(F.size("fields") < expected, "short")
        .when(F.size("fields") > expected, "long")
        .when(F.get(F.col("fields"), 0) == "", "empty_key")
        .when(any_bad_number, "bad_number")
        .otherwise("ok")
    )
    return with_fields.select("dataset", "shard", "line_no", "line", status.alias("status"))


def quarantine(classified: DataFrame, path: str) -> str:
    """Write every line that is not 'ok', whole and with its status, as Parquet."""
    classified.where(F.col("status") != "ok").write.mode("overwrite").parquet(path)
    return path
