"""Text keys for matching names regardless of case and spacing.

Spark has no built-in Unicode normalisation or full case folding (where 'ß'
folds to 'ss'), so these run as vectorised pandas UDFs: rows travel in Arrow
batches and the per-value work is one call of Python's own string methods.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers with the UDFs themselves, so Python workers need no copy
# of this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_name(text: str) -> str:
    """Outer white space trimmed and full Unicode case folding applied."""
    return text.strip().casefold()


def title_key(text: str) -> str:
    """NFC-normalised, trimmed, inner white space collapsed, case folded."""
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


def normal_name(text: str) -> str:
    """Case folded, then NFKC-normalised, with single spaces inside and none around."""
    return " ".join(unicodedata.normalize("NFKC", text.casefold()).split())


class _Between(dict):
    """Maps every sign that is not part of a word to a space, as it is met."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code))[0] in "LMN" else 32
        return self[code]


_BETWEEN = _Between()


def name_words(text: str) -> list[str]:
    """The different words of a name: runs of letters, marks and numbers, case folded and NFKC-normalised."""
    return sorted(set(filter(None, unicodedata.normalize("NFKC", text.casefold()).translate(_BETWEEN).split(" "))))


@F.pandas_udf(T.StringType())
def _normal_name_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else normal_name(v))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _name_words_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else name_words(v))


@F.pandas_udf(T.StringType())
def _fold_name_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_name(v))


@F.pandas_udf(T.StringType())
def _title_key_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else title_key(v))


def folded_name(c: Column | str) -> Column:
    """Column form of :func:`fold_name`; NULL stays NULL."""
    return _fold_name_udf(F.col(c) if isinstance(c, str) else c)


def name_key(c: Column | str) -> Column:
    """Column form of :func:`title_key`; NULL stays NULL."""
    return _title_key_udf(F.col(c) if isinstance(c, str) else c)


def normalised_name(c: Column | str) -> Column:
    """Column form of :func:`normal_name`; NULL stays NULL."""
    return _normal_name_udf(F.col(c) if isinstance(c, str) else c)


def words_of_name(c: Column | str) -> Column:
    """Column form of :func:`name_words`; NULL stays NULL."""
    return _name_words_udf(F.col(c) if isinstance(c, str) else c)
