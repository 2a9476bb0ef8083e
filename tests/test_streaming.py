"""Stream jobs end with the same tables as the batch models, also across restarts."""

from __future__ import annotations

from screenmart.plans.staging import cast_credits, ratings
from screenmart.streaming.credits import land_cast_credits
from screenmart.streaming.ratings import best_ratings, keep_current_ratings


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_ratings_match_staged_ratings_across_batches(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/title_ratings.parquet")
    # Older versions arrive after newer ones: split the rows over files in key-hash order.
    raw.repartition(5, "numVotes").write.parquet(f"{scratch}/incoming")
    result = keep_current_ratings(
        spark, f"{scratch}/incoming", f"{scratch}/target", f"{scratch}/ckpt", max_files_per_batch=1
    )
    assert _same(result, ratings(raw))


def test_current_ratings_restart_adds_new_files_only(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/title_ratings.parquet")
    first, second = raw.where("numVotes % 2 = 0"), raw.where("numVotes % 2 = 1 OR numVotes IS NULL")
    first.write.parquet(f"{scratch}/incoming")
    keep_current_ratings(spark, f"{scratch}/incoming", f"{scratch}/target", f"{scratch}/ckpt")
    keep_current_ratings(spark, f"{scratch}/incoming", f"{scratch}/target", f"{scratch}/ckpt")
    assert _same(spark.read.parquet(f"{scratch}/target"), ratings(first))
    second.write.mode("append").parquet(f"{scratch}/incoming")
    result = keep_current_ratings(spark, f"{scratch}/incoming", f"{scratch}/target", f"{scratch}/ckpt")
    assert _same(result, ratings(raw))


def test_several_sources_feed_one_target(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/title_ratings.parquet")
    for number, rest in enumerate(["numVotes % 2 = 0", "numVotes % 2 = 1 OR numVotes IS NULL"]):
        raw.where(rest).write.parquet(f"{scratch}/source{number}")
    result = keep_current_ratings(spark, f"{scratch}/source*", f"{scratch}/target", f"{scratch}/ckpt", max_files_per_batch=1)
    assert _same(result, ratings(raw))


def test_best_versions_rank_missing_values_lowest(spark):
    # Made-up versions: ties on votes, NULL and NaN on either side, a NULL key.
    nan = float("nan")
    rows = [("a", 5.0, 10), ("a", 7.5, 10), ("a", nan, 10), ("a", 9.0, 9), ("b", nan, 3), ("b", None, 3), ("b", 9.0, None),
            ("c", 2.0, None), ("c", None, None), (None, 4.0, 1), (None, 4.0, 2)]
    frame = spark.createDataFrame(rows, "tconst string, averageRating double, numVotes int")
    assert _same(best_ratings(frame), ratings(frame))


def test_cast_credits_stream_keeps_multiplicity(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/title_principals.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/incoming")
    sink = land_cast_credits(spark, f"{scratch}/incoming", f"{scratch}/sink", f"{scratch}/ckpt",
                             max_files_per_batch=1)
    land_cast_credits(spark, f"{scratch}/incoming", f"{scratch}/sink", f"{scratch}/ckpt")
    assert _same(spark.read.parquet(sink), cast_credits(raw))
