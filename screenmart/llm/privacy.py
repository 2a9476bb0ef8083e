"""Sanitising personal data, and the terms that give it away, with corpus statistics.

Mail addresses, IP addresses, card and phone numbers are protected entities and
always go.  A term that keeps company with one entity can reveal it all the
same.  With ``p`` the share of all mentions that are the entity's and ``q`` the
share of the term's own occurrences that stand beside it, the term discloses
``1 - log(q) / log(p)`` of the entity's information.  Terms above a threshold
are spans of their own, wherever they stand.

A term needs independent evidence: the text around the entity must differ
between its mentions.  Different surroundings are counted, so copies of one
text, however many, are one piece of evidence and take nothing from the others.
They reach far enough to tell documents apart that end in the same signature.
Counts run over all documents.

A null text has no spans.  Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.llm.rows import free_name, with_ids
from screenmart.workspace import cut_lineage

# Possessive repeats never go back, so texts of any length are read in one pass.
# An address begins where no other sign of a name stands before it, or where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# A whole run of digits, single spaces or hyphens between them, with 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Apostrophes and hyphens belong to a term between letters only, and a possessive ending doesn't.
JOINT = r"(?!['’][sS](?!\p{L}))['’-]"
TERM = rf"(?=\p{{L}}(?:{JOINT})?\p{{L}})\p{{L}}++(?:{JOINT}\p{{L}}++)*+"
# Characters on either side of an entity whose terms are its context.
AROUND = 600
# Elements of a long array that are worked on at once.
PART = 256
KINDS = ("email", "ip", "card", "phone")
TAGS = {"email": "[email]", "ip": "[ip address]", "card": "[card number]", "phone": "[phone number]", "term": "[name]"}


def zero() -> Column:
    return F.lit(0).cast("bigint")


def no_numbers() -> Column:
    return F.array().cast("array<bigint>")


def no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All elements of a bigint array combined up to each one, as in running sums; values are 0 at least.

    An array grows by being copied, so a long one is made of short parts.
    """

    def scan(part: Column, start: Column) -> Column:
        def add(state: Column, value: Column) -> Column:
            return held(combine(state.at, value), lambda at: F.struct(
                at.alias("at"), F.concat(state.all, F.array(at)).alias("all")
            ))

        return F.aggregate(part, F.struct(start.alias("at"), no_numbers().alias("all")), add).all

    def whole(all_values: Column) -> Column:
        last = F.size(all_values) - 1
        return held(F.transform(F.sequence(F.lit(0), last, F.lit(PART)), lambda i: F.slice(all_values, i + 1, PART)), join)

    def join(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, zero(), combine))
        starts = F.concat(F.array(zero()), scan(totals, zero()))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), scan))

    return held(values, lambda v: F.when(F.size(v) > 0, whole(v)).otherwise(no_numbers()))


def excerpt(pieces: Column, start: Column, end: Column, size: int) -> Column:
    """Characters ``start`` to ``end`` of a text cut into ``pieces`` of ``size``, without counting from its beginning."""
    first = F.floor(start / size).cast("int")
    some = F.slice(pieces, first + 1, F.floor(end / size).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), (start - first * size + 1).cast("int"), (end - start).cast("int"))


def pieces_of(text: Column, size: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` as (kind, start, end, value), in code points, end exclusive."""

    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        steps = F.zip_with(matches, gaps, lambda m, gap: (F.length(gap) + F.length(m)).cast("bigint"))
        return F.zip_with(matches, running(steps, lambda a, b: a + b), lambda m, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"), m.alias("value")
        ))

    return held(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, place(m)).otherwise(no_spans()))


def passes_luhn(digits: Column) -> Column:
    """Whether the card checksum of a text of digits is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    ).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def entity_spans(text: Column) -> Column:
    """The protected entities of a text, by kind and then place."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span.value, "[^0-9]", "")

    email = located(text, F.lit(EMAIL), "email")
    ip = F.filter(located(text, F.lit(IP), "ip"), lambda s: s.value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"))
    card = F.filter(located(text, F.lit(CARD), "card"), lambda s: passes_luhn(digits(s)))
    phone = F.filter(located(text, F.lit(PHONE), "phone"), lambda s: F.length(digits(s)).between(9, 15))
    return F.concat(
        F.when(text.contains("@"), email).otherwise(no_spans()), ip, card,
        F.when(text.contains("+"), phone).otherwise(no_spans()),
    )


def companies(text: Column, spans: Column, near: int) -> Column:
    """Of each span the entity, a hash of the terms around it, and the ``near`` terms on either side."""
    reach = max(AROUND, 24 * near)

    def company(pieces: Column, span: Column) -> Column:
        before = F.regexp_extract_all(excerpt(pieces, F.greatest(span.start - reach, zero()), span.start, reach), F.lit(TERM), F.lit(0))
        after = F.regexp_extract_all(excerpt(pieces, span.end, span.end + reach, reach), F.lit(TERM), F.lit(0))
        beside = F.concat(F.slice(F.reverse(before), 1, near), F.slice(after, 1, near))
        return F.struct(
            F.lower(span.value).alias("entity"), F.xxhash64(before, after).alias("context"),
            F.array_distinct(beside).alias("terms"),
        )

    return F.when(F.size(spans) > 0, held(pieces_of(text, reach), lambda pieces: F.transform(spans, lambda s: company(pieces, s))))


def revealing_terms(docs: DataFrame, mentions: DataFrame, disclosed: float, evidence: float) -> DataFrame:
    """Terms (``term``) that disclose an entity, from ``mentions`` (entity, context, terms)."""
    beside = mentions.select("entity", "context", F.explode("terms").alias("term"))
    by_context = beside.groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("n"))
    pairs = by_context.groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts")
    ).where(F.col("contexts") >= evidence)
    pairs = cut_lineage(pairs)
    if pairs.isEmpty():
        return pairs.select("term")
    total = mentions.count()
    entities = mentions.groupBy("entity").agg((F.count(F.lit(1)) / F.lit(total)).alias("p"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    # Counted before any shuffle, so that a common word is a few rows.
    counts = with_ids(words.groupBy("term").agg(F.count(F.lit(1)).alias("n")), pairs.select("term").distinct(), "term")
    q = F.least(F.col("together") / F.col("n"), F.lit(1.0))
    share = F.when(F.col("p") < 1, 1 - F.log(q) / F.log("p")).otherwise(0.0)
    return pairs.join(entities, "entity").join(counts, "term").where(share >= disclosed).select("term").distinct()


def find_private(
    docs: DataFrame, disclosed: float = 0.9, evidence: float = 3.0, near: int = 4
) -> DataFrame:
    """(row, doc_id, spans) for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are (kind, start, end, value): the entities by kind and place,
    then revealing terms, whose kind is ``term``.  ``row`` is a hash of id and
    text.  A term is revealing when it discloses at least the share
    ``disclosed`` of an entity and has stood within ``near`` terms of it in at
    least ``evidence`` different contexts.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumn("spans", entity_spans(F.col("text")))
    found = cut_lineage(found.select(
        "row", "doc_id", "spans", companies(F.col("text"), F.col("spans"), near).alias("company")
    ))
    mentions = found.select(F.explode("company").alias("c")).select("c.*")
    terms = cut_lineage(revealing_terms(texts, mentions, disclosed, evidence))
    found = found.drop("company")
    if terms.isEmpty():
        return found
    words = texts.select("row", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    inside = with_ids(words, terms, "term").groupBy("row").agg(F.collect_set("term").alias("terms"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?<!\p{L}['’-])(?:"), F.array_join("terms", "|"), F.lit(rf")(?!(?:{JOINT})?\p{{L}})"))
    more = texts.join(inside, "row").select("row", located(F.col("text"), pattern, "term").alias("more")).dropDuplicates(["row"])
    return found.join(more, "row", "left").select(
        "row", "doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")).alias("spans")
    )


def sanitise(docs: DataFrame, **settings: float) -> DataFrame:
    """``docs`` with every span of :func:`find_private` in ``text`` generalised to what it was.

    Other columns stay; where spans overlap, the first one's tag stands for all.
    """
    row, spans = free_name(docs, "_row"), free_name(docs, "_spans")
    found = find_private(docs, **settings).where(F.size("spans") > 0).select(F.col("row").alias(row), F.col("spans").alias(spans))
    marked = docs.join(found.dropDuplicates([row]), F.xxhash64("doc_id", "text") == F.col(row), "left")
    tags = F.create_map(*[F.lit(x) for pair in TAGS.items() for x in pair])

    def generalise(ordered: Column, done: Column, pieces: Column) -> Column:
        """Texts before each span that begins after all earlier ones end, and their tags, then the rest."""
        before = F.zip_with(ordered, F.slice(F.concat(F.array(zero()), done), F.lit(1), F.size(done)), lambda s, at: F.when(
            s.start >= at, F.concat(excerpt(pieces, at, s.start, AROUND), tags[s.kind])
        ).otherwise(""))
        end = F.size(pieces).cast("bigint") * AROUND
        return F.concat(F.array_join(before, ""), excerpt(pieces, F.element_at(done, -1), end, AROUND))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    clean = held(ordered, lambda o: held(running(F.transform(o, lambda s: s.end), lambda a, b: F.greatest(a, b)), lambda done: held(
        pieces_of(F.col("text"), AROUND), lambda pieces: generalise(o, done, pieces)
    )))
    return marked.select(*[
        F.when(F.col(row).isNull(), F.col("text")).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns
    ])
