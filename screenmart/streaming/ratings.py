"""A current-ratings table kept up to date from rating dump files read as a stream.

Spark's streaming aggregation keeps the best version of every title in its own
state: the one with the most votes, then the higher rating; NULL and NaN rank
lowest.  After each batch the target table, an ordinary Parquet table with one
row per title, is replaced by what the state holds.

State and progress lie in the checkpoint, so a restart goes on where the last
batch ended, and a batch that is repeated changes nothing.  Several source
folders can feed one target if they are read as one stream (a path may be a
glob).  For more titles than executors hold in memory, run the session with
Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.functions.columns import comparable_rating
from screenmart.plans.staging import stage_rating_columns
from screenmart.schemas import schema_of


def best_ratings(title_ratings: DataFrame) -> DataFrame:
    """The staged rating of every title, as an aggregation that can also run over a stream."""
    version = F.struct("numVotes", comparable_rating("averageRating").alias("averageRating"))
    best = title_ratings.groupBy("tconst").agg(F.max(version).alias("best"))
    return stage_rating_columns(best.select("tconst", "best.*"))


def keep_current_ratings(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream the rating files under ``source`` into the target table, then return it.

    Processes the files available now, in batches of at most
    ``max_files_per_batch`` files, and stops.
    """
    ratings = (
        spark.readStream.schema(schema_of("title_ratings"))
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source)
    )
    query = (
        best_ratings(ratings).writeStream.outputMode("complete")
        .foreachBatch(lambda current, _: current.write.mode("overwrite").parquet(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)
