"""Jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality), ``embeddings`` (vec_id, embedding, label),
``conversations`` (conv_id, turn, role, text) and ``benchmark`` (item_id,
text), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenmart.llm import chat, lexical, licenses, likelihood, mixing, near_documents, near_vectors, nearest, packing, passages, privacy, quality, turn_trie
from screenmart.tables import read_lake_table

# Documents with a score of at least this count as good.
GOOD = 0.7


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int) -> Column:
    """A stable fold from 0 for each id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into power-of-two sequences, with a checksum of each one's ids."""
    pieces = packing.pack(read_lake_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """The discriminant of all labelled documents outside the held-out fold."""
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return quality.fit(docs.where(fold("doc_id", 4) != 2), known)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = read_lake_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(docs, read_lake_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_lake_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, columns=["doc_id"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold, read back from the formatted text."""
    read = chat.read_back(chat.format_chats(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector, by inner product."""
    vectors = read_lake_table(spark, folder, "embeddings")
    return nearest.nearest(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and verdict of every vector among those with its label."""
    linked = near_vectors.link_vectors(read_lake_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_documents.link_documents(read_lake_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a lattice model of the documents outside one fold."""
    held_out = fold("doc_id", 7) == 2
    scored = likelihood.score_texts(read_lake_table(spark, folder, "documents"), ~held_out, tokenizer_file())
    return scored.withColumn("held_out", held_out)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the others."""
    cleaned = passages.remove_repeats(read_lake_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that give it away."""
    found = privacy.find_private(read_lake_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "term")
    return found.select(
        "doc_id", *[count(k) for k in privacy.KINDS], F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def documents_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match every benchmark item best, to see what a test leaks into the corpus."""
    return lexical.search(read_lake_table(spark, folder, "documents"), read_lake_table(spark, folder, "benchmark"), k=50)


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Every opening that conversations share, with what reading it once for all of them saves."""
    turns = turn_trie.conversation_turns(read_lake_table(spark, folder, "conversations"))
    return turn_trie.prefix_trie(turns)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences every document names or quotes, where its first and last phrase stand, and how sure that is."""
    found = licenses.find_licenses(read_lake_table(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s.phrase)
    starts = F.transform(phrases, lambda s: s.start)

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"),
    )
