"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor left and the folder
of corpus tables.  All but the last return documents, in the same columns; the
last returns sequences of token ids.

Null texts count as empty.  Rows with a null or repeated id are documents of
their own where their texts differ.  An empty table gives an empty result, and
further columns of any name are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.llm import jobs, mixing, near_documents, packing, privacy, quality
from screenmart.llm.rows import free_name
from screenmart.tables import read_lake_table
from screenmart.workspace import scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, as learned from the labelled ones."""
    model = jobs.quality_model(docs, read_lake_table(spark, folder, "labels"))
    rating = free_name(docs, "score")
    return quality.score(docs, model, into=rating).where(F.col(rating) >= jobs.GOOD).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_documents.keep_one(docs)


def sanitised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by what it was."""
    clean = privacy.sanitise(docs)
    return clean.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat(mixing.mix(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of one document piece each, in lengths that are powers of two."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", sanitised_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each one's result written as Parquet and read again."""
    docs = read_lake_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
