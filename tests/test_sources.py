"""Dump parsing, Parquet writing, landing, promotion and catalog registration."""

from __future__ import annotations

import glob
import gzip
import os

from pyspark.sql import types as T

from screenmart.schemas import schema_of
from screenmart.sources import catalog, dumps, lake
from screenmart.sources.tsv import read_tsv

PARSER_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
     T.StructField("yr", T.IntegerType()), T.StructField("tags", T.StringType())]
)

# Made-up dump lines, one per parsing case.
PARSER_LINES = [
    "1\tplain\t1999\ta,b",
    "2\tsent\t\\N\t\\N",
    '3\t"Open quote\t2001\tc',
    '4\t"Whole"\t2002\td',
    '5\t"Part" rest\t2003\te',
    '6\t["A","B"]\t2004\tf',
    "7\t\t2005\t",
    "8\tbad\t19x9\tg",
    "9\tshort",
    "10\tlong\t2006\th\textra",
    "11\tbig\t3000000000\ti",
]

DEFAULT_RESULTS = {
    "1": ("plain", 1999, "a,b"), "2": ("sent", None, "\\N"), "3": ("Open quote\t2001\tc", None, None),
    "4": ("Whole", 2002, "d"), "5": ('"Part" rest', 2003, "e"), "6": ('["A","B"]', 2004, "f"),
    "7": (None, 2005, None), "8": ("bad", None, "g"), "9": ("short", None, None),
    "10": ("long", 2006, "h"), "11": ("big", None, "i"),
}
CLEAN_CHANGES = {"2": ("sent", None, None), "3": ('"Open quote', 2001, "c"), "4": ('"Whole"', 2002, "d")}


def _write_dump(folder: str, lines: list[str], name: str = "part.tsv.gz") -> str:
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as out:
        out.write("id\tname\tyr\ttags\n")
        for line in lines:
            out.write(line + "\n")
    return folder


def _parsed(df):
    return {r.id: (r.name, r.yr, r.tags) for r in df.collect()}


def test_parser_cases_default_and_clean(spark, scratch):
    source = _write_dump(f"{scratch}/dump", PARSER_LINES)
    assert _parsed(read_tsv(spark, source, PARSER_SCHEMA)) == DEFAULT_RESULTS
    assert _parsed(read_tsv(spark, source, PARSER_SCHEMA, clean=True)) == {**DEFAULT_RESULTS, **CLEAN_CHANGES}


def test_untyped_read_keeps_text(spark, scratch):
    source = _write_dump(f"{scratch}/dump", PARSER_LINES)
    df = read_tsv(spark, source)
    assert df.columns == ["id", "name", "yr", "tags"]
    assert all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    assert {r.id: r.yr for r in df.collect()}["8"] == "19x9"


def test_header_skipped_per_file_and_shards_read_together(spark, scratch):
    _write_dump(f"{scratch}/dump/shard=0", PARSER_LINES[:2])
    _write_dump(f"{scratch}/dump/shard=1", PARSER_LINES[2:4] + ["\r"])
    df = read_tsv(spark, f"{scratch}/dump", PARSER_SCHEMA)
    assert sorted(r.id for r in df.collect()) == ["1", "2", "3", "4"]
    assert df.columns == ["id", "name", "yr", "tags"]


def test_write_parquet_replaces_and_spreads_over_files(spark, tiny_dir, scratch):
    akas = spark.read.parquet(f"{tiny_dir}/title_akas.parquet")
    target = f"{scratch}/akas"
    lake.write_parquet(akas, target, files=7)
    lake.write_parquet(akas, target, files=7)
    assert len(glob.glob(f"{target}/*.parquet")) == 7
    back = spark.read.parquet(target)
    assert back.schema == akas.schema
    assert back.exceptAll(akas).count() == 0 and akas.exceptAll(back).count() == 0


def test_land_appends_and_promote_publishes_each_file_once(spark, tiny_dir, scratch):
    ratings = spark.read.parquet(f"{tiny_dir}/title_ratings.parquet")
    n = ratings.count()
    root = f"{scratch}/lake"
    lake.land(ratings, root, "title.ratings")
    published = lake.promote(spark, root, "title.ratings")
    assert spark.read.parquet(published).count() == n
    lake.promote(spark, root, "title.ratings")
    assert spark.read.parquet(published).count() == n
    lake.land(ratings, root, "title.ratings")
    lake.promote(spark, root, "title.ratings")
    back = spark.read.parquet(published)
    assert back.count() == 2 * n
    assert back.exceptAll(ratings.unionAll(ratings)).count() == 0


def test_ingest_binds_the_fixed_schema(spark, scratch):
    # Made-up rating lines, including ones that do not parse.
    lines = ["tt1\t7.5\t10", "tt2\tNaN\t12x", "tt3\t1e3\t3000000000", "tt4\t\\N\t\\N"]
    source = _write_dump(f"{scratch}/dump", lines)
    with gzip.open(f"{source}/part.tsv.gz", "wt") as out:
        out.write("tconst\taverageRating\tnumVotes\n" + "\n".join(lines) + "\n")
    landed = lake.ingest(spark, "title.ratings", source, f"{scratch}/lake")
    rows = {r.tconst: (r.averageRating, r.numVotes) for r in spark.read.parquet(landed).collect()}
    assert rows["tt1"] == (7.5, 10)
    assert rows["tt2"][1] is None and rows["tt2"][0] != rows["tt2"][0]
    assert rows["tt3"] == (1000.0, None)
    assert rows["tt4"] == (None, None)
    assert spark.read.parquet(landed).schema == schema_of("title.ratings")


def test_external_table_reads_files_added_later(spark, tiny_dir, scratch):
    ratings = spark.read.parquet(f"{tiny_dir}/title_ratings.parquet")
    folder = f"{scratch}/published"
    ratings.write.parquet(folder)
    catalog.create_database(spark, "raw_sources_test", f"{scratch}/raw.db")
    catalog.register_external(spark, "raw_sources_test", "title_ratings_data", folder)
    assert catalog.read_table(spark, "raw_sources_test", "title_ratings_data").count() == ratings.count()
    ratings.write.mode("append").parquet(folder)
    catalog.register_external(spark, "raw_sources_test", "title_ratings_data", folder)
    assert catalog.read_table(spark, "raw_sources_test", "title_ratings_data").count() == 2 * ratings.count()


def test_quarantine_holds_every_defective_line(spark, scratch):
    # Made-up dump lines with one defect each.
    rows = [
        ("title.ratings", 0, 0, "tconst\taverageRating\tnumVotes"),
        ("title.ratings", 0, 1, "tt1\t7.5\t10\r"),
        ("title.ratings", 0, 2, ""),
        ("title.ratings", 0, 3, 'tt3\t"7.5\t10'),
        ("title.ratings", 0, 4, "tt4\t7.5"),
        ("title.ratings", 0, 5, "tt5\t7.5\t10\t1"),
        ("title.ratings", 0, 6, "\t7.5\t10"),
        ("title.ratings", 0, 7, "tt7\t1e3\t10"),
        ("title.ratings", 0, 8, "tt8\t7.5\t 12"),
        ("title.ratings", 0, 9, "tt9\t\\N\t\\N"),
        ("title.ratings", 0, 10, "tt10\t7.5\t3000000000"),
    ]
    lines = spark.createDataFrame(rows, "dataset string, shard bigint, line_no bigint, line string")
    classified = dumps.classify_lines(lines)
    status = {r.line_no: r.status for r in classified.collect()}
    assert status == {1: "ok", 2: "blank", 3: "open_quote", 4: "short", 5: "long", 6: "empty_key",
                      7: "bad_number", 8: "bad_number", 9: "ok", 10: "bad_number"}
    target = dumps.quarantine(classified, f"{scratch}/quarantine")
    assert sorted(r.line_no for r in spark.read.parquet(target).collect()) == [2, 3, 4, 5, 6, 7, 8, 10]


def test_ingest_can_spread_one_file_over_many_outputs(spark, scratch):
    # Made-up rating lines in one gzip file.
    source = f"{scratch}/dump"
    os.makedirs(source)
    with gzip.open(f"{source}/one.tsv.gz", "wt") as out:
        out.write("tconst\taverageRating\tnumVotes\n")
        out.writelines(f"tt{i:07d}\t{1 + i % 9}.5\t{i}\n" for i in range(400))
    landed = lake.ingest(spark, "title.ratings", source, f"{scratch}/lake", spread=4)
    assert len(glob.glob(f"{landed}/*.parquet")) == 4
    assert spark.read.parquet(landed).count() == 400


def test_publish_raw_tables_reads_every_row_through_the_catalog(spark, odd_dir):
    from screenmart import jobs
    from screenmart.schemas import TABLES

    result = {r.table_name: (r.n_rows, r.n_columns) for r in jobs.publish_raw_tables(spark, odd_dir).collect()}
    expected = {}
    for table in TABLES:
        df = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        expected[f"{table}_data"] = (df.count(), len(df.columns))
    assert result == expected


def test_named_snapshots_land_and_promote_once(spark, tiny_dir, scratch):
    ratings = spark.read.parquet(f"{tiny_dir}/title_ratings.parquet")
    root, n = f"{scratch}/lake", ratings.count()
    for name, rows in (("may", n), ("may", n), ("june", 2 * n)):
        lake.land(ratings, root, "title.ratings", name)
        assert spark.read.parquet(lake.promote(spark, root, "title.ratings")).count() == rows
    # An unnamed landing beside them is appended each time.
    lake.land(ratings, root, "title.ratings")
    assert spark.read.parquet(lake.promote(spark, root, "title.ratings")).count() == 3 * n
