"""The dashboard's feed: its three charts as one long table.

The charts answer the catalogue's questions: the most popular films with
their vote totals, the number of released films per year from 1923 to the
current year, and the best-rated films of the current year.  Each chart row
carries its position on the chart, the item's key, its label and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.plans import reports

CHARTS = ("most_popular", "titles_per_year", "top_rated_in_year")


def dashboard_extract(movies: DataFrame, year: int, k: int = 10) -> DataFrame:
    """chart, position, item, label, value for every point of the three charts."""
    popular = reports.most_popular(movies, k).select(
        F.lit("most_popular").alias("chart"), F.col("rank").cast("bigint").alias("position"),
        F.col("tconst").alias("item"), F.col("primary_title").alias("label"),
        F.col("number_of_votes").cast("double").alias("value"),
    )
    per_year = reports.titles_per_year(movies, until=year).select(
        F.lit("titles_per_year").alias("chart"), F.col("start_year").alias("position"),
        F.col("start_year").cast("string").alias("item"), F.col("start_year").cast("string").alias("label"),
        F.col("n_titles").cast("double").alias("value"),
    )
    best = reports.top_rated_in_year(movies, year, k).select(
        F.lit("top_rated_in_year").alias("chart"), F.col("rank").cast("bigint").alias("position"),
        F.col("tconst").alias("item"), F.col("primary_title").alias("label"),
        F.col("average_rating").cast("double").alias("value"),
    )
    return popular.unionByName(per_year).unionByName(best)
