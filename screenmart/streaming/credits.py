"""Acting credits landed continuously from credit dump files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from screenmart.plans.staging import cast_credits
from screenmart.schemas import schema_of


def land_cast_credits(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_batch: int = 1000
) -> str:
    """Stream the credit files under ``source`` into a Parquet sink of acting credits.

    Every credit whose category starts with 'act' is appended with its input
    multiplicity.  The checkpoint and the sink's commit log make a restart
    resume exactly where the last committed batch ended.  Processes the files
    available now and stops.
    """
    credits = cast_credits(
        spark.readStream.schema(schema_of("title_principals"))
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source)
    )
    query = (
        credits.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return sink
