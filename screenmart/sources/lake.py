"""The Parquet lake: landing dump snapshots and publishing them exactly once.

Layout under a lake root::

    raw/<table>/                   every landed snapshot, appended; named ones in a folder each
    published/<table>/             rows promoted from raw, written by a file-stream sink
    published/_progress/<table>/   the promotion's checkpoint

The published folder and its checkpoint belong together: the sink's
``_spark_metadata`` log lists exactly the committed files, and readers of
the folder see only those.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from screenmart.schemas import schema_of, table_name
from screenmart.sources.tsv import read_tsv


def raw_path(lake: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/raw/{table_name(dataset)}"


def published_path(lake: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/published/{table_name(dataset)}"


def progress_path(lake: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/published/_progress/{table_name(dataset)}"


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``df`` as Parquet, replacing the destination.

    ``files`` spreads the rows evenly over exactly that many files with a
    round-robin shuffle; otherwise every input partition writes its own file.
    """
    if files is not None:
        df = df.repartition(files)
    df.write.mode("overwrite").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ended well, by the mark that Spark leaves then."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def land_once(df: DataFrame, path: str) -> bool:
    """Write a snapshot to a folder of its own, unless it is there; False if it was.

    What a write left that did not end well is replaced.
    """
    if is_complete(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def land(df: DataFrame, lake: str, dataset: str, snapshot: str | None = None) -> str:
    """Add one snapshot of a dataset to its raw folder; earlier snapshots stay.

    Every partition writes its own file straight from the executors.  A named
    snapshot lands once, however often it is landed; one without a name is
    appended each time.
    """
    path = raw_path(lake, dataset)
    if snapshot is None:
        df.write.mode("append").parquet(path)
    else:
        land_once(df, f"{path}/{snapshot}")
    return path


def ingest(
    spark: SparkSession, dataset: str, source: str | list[str], lake: str, spread: int | None = None,
    snapshot: str | None = None,
) -> str:
    """Read one snapshot's dump files with the dataset's fixed schema and land it.

    A gzip file cannot be split, so each file is read by one task however
    large it is.  When a few files hold most of the rows, ``spread`` deals
    the rows out round-robin over that many partitions right after reading,
    so parsing output, landing and all later work run in parallel.  ``snapshot``
    names the landing; see :func:`land`.
    """
    rows = read_tsv(spark, source, schema_of(dataset))
    if spread is not None:
        rows = rows.repartition(spread)
    return land(rows, lake, dataset, snapshot)


def start_promotion(
    spark: SparkSession, lake: str, dataset: str, max_files_per_batch: int = 1000
) -> StreamingQuery:
    """Start publishing every landed raw file of a dataset exactly once.

    The raw folder is read as a file stream with the fixed schema; all files
    present are processed in bounded batches and the query stops.  A rerun
    resumes from the checkpoint, so files already promoted add nothing and
    a stop mid-way neither loses nor repeats rows.  Published files are
    never removed.
    """
    stream = (
        spark.readStream.schema(schema_of(dataset))
        .option("maxFilesPerTrigger", max_files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(raw_path(lake, dataset))
    )
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", progress_path(lake, dataset))
        .trigger(availableNow=True)
        .start(published_path(lake, dataset))
    )
    return query


def promote(spark: SparkSession, lake: str, dataset: str, max_files_per_batch: int = 1000) -> str:
    """Publish every landed raw file of a dataset exactly once; see :func:`start_promotion`."""
    start_promotion(spark, lake, dataset, max_files_per_batch).awaitTermination()
    return published_path(lake, dataset)


def promote_all(spark: SparkSession, lake: str, datasets) -> dict[str, str]:
    """Promote several datasets at once: their streaming queries run side by side."""
    queries = [start_promotion(spark, lake, d) for d in datasets]
    for query in queries:
        query.awaitTermination()
    return {d: published_path(lake, d) for d in datasets}


def ingest_all(
    spark: SparkSession, sources: dict[str, str], lake: str, snapshot: str | None = None
) -> dict[str, str]:
    """Ingest several datasets' dump files; their Spark jobs are submitted concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        landed = {d: pool.submit(ingest, spark, d, src, lake, None, snapshot) for d, src in sources.items()}
        return {d: future.result() for d, future in landed.items()}
