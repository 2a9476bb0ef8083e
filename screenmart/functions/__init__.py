"""Column expressions shared by the staging models and reports."""

from screenmart.functions.columns import (
    MISSING,
    TITLE_URL,
    as_integer,
    as_numeric,
    comparable_rating,
    list_elements,
    rating_level,
    split_list,
    title_link,
)
