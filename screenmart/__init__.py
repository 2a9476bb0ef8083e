"""screenmart: a Spark-native film and television catalogue mart.

The library lands tab-separated catalogue dumps (titles, people, credits,
ratings, alternative titles, crew and episodes) in a Parquet lake, registers
them as catalog tables, deduplicates and types them into staging relations,
builds title and genre fact tables, checks data quality and answers the
catalogue's reporting questions.  Every transform takes and returns Spark
DataFrames, so Catalyst plans the whole job and no row passes through Python.
"""

__version__ = "0.1.0"
