"""Reading dumps and writing the Parquet lake and its catalog tables."""
