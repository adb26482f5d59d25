"""Removing personal data and the words that give it away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. Then the
corpus tells which words reveal them: a word that is found in the documents of one such
value far more often than elsewhere carries information about it. How much is measured as
pointwise mutual information, in proportion to the information of the value
itself (1: the word never occurs without the value), and trusted the more the more
different texts show it. Words above a threshold are masked in the documents that hold
the value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
# A match can only begin where the search (re)starts or a run of its first
# characters does; saying so keeps long runs linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Whole runs of digits, and only those that are long enough for a card.
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}{3,}"
_BLOCK = 1000  # matches


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: Column, kind: str, valid=None) -> Column:
    """All matches as spans in code points. The parts between the matches give their
    places. Spans are gathered in blocks, so that adding one doesn't copy all before it."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begun = F.struct(done["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return _with(F.aggregate(block, begun, add), lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["blocks"], F.array(new["spans"])).alias("blocks")))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    blocks = _with(pairs, lambda all_pairs: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_pairs) / _BLOCK)),
        lambda block: F.slice(all_pairs, (block * _BLOCK + 1).cast("int"), F.lit(_BLOCK))))
    spans = F.flatten(F.aggregate(blocks, nothing, add_block, lambda done: done["blocks"]))
    return spans if valid is None else F.filter(spans, lambda span: valid(span["value"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = _digits(value)
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.length(digits).between(16, 19) & (F.aggregate(places, F.lit(0), add) % 10 == 0)


def personal_spans(text: Column) -> Column:
    """Spans ``kind, start, end, value`` of emails, IP addresses, card numbers and
    phone numbers, by kind and then by place; ``end`` is exclusive. Matches of one kind
    don't overlap; those of different kinds may."""
    none = F.array().cast(_SPAN)

    def of(test: Column, *found: Column) -> Column:
        return F.when(test, F.concat(*found)).otherwise(none)

    email = _matches(text, F.lit(_EMAIL), "email")
    ip = _matches(text, F.lit(_IP), "ip", lambda v: v.rlike(rf"\A{_IP_PART}(?:\.{_IP_PART}){{3}}\z"))
    card = _matches(text, F.lit(_CARD), "card", lambda v: F.when(
        F.length(_digits(v)).between(16, 19), _passes_luhn(v)).otherwise(F.lit(False)))
    phone = _matches(text, F.lit(_PHONE), "phone", lambda v: F.length(_digits(v)).between(8, 15))
    return F.concat(of(F.contains(text, F.lit("@")), email), of(text.rlike(r"[0-9]\.[0-9]"), ip),
                    of(text.rlike("[0-9]"), card), of(F.contains(text, F.lit("+")), phone))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _entities(span: Column) -> Column:
    """The value and, of an email, what it shares with others: the name part and the domain."""
    value = F.lower(span["value"])
    return F.when(span["kind"] == "email", F.array(
        value, F.concat(F.substring_index(value, "@", 1), F.lit("@")),
        F.concat(F.lit("@"), F.substring_index(value, "@", -1)))).otherwise(F.array(value))


def _setting(words: Column) -> Column:
    """A number that copies of a text share even if some words were changed: the words
    that come first in three different orders."""
    return F.xxhash64(*[F.array_min(F.transform(words, lambda word: F.xxhash64(word, F.lit(order))))
                        for order in range(3)])


def revealing_words(documents: DataFrame, found: DataFrame, threshold: float, doubt: float) -> DataFrame:
    """``entity, word, disclosure`` for the words that reveal a value or a part that values share.

    ``found`` has a row per document that holds values: ``doc_id, entities, words, setting``.
    With document counts n and N documents, a word's information about an entity is
    log(n(entity, word) N / (n(entity) n(word))) / log(N / n(entity)). Disclosure is
    this times s / (s + ``doubt``) for s different settings, so that copies of one text
    prove little. A word that is part of the entity has one setting more.
    """
    total = documents.count()
    pairs = (found.select("setting", "words", F.explode("entities").alias("entity"))
             .select("setting", "entity", F.explode("words").alias("word"))
             .groupBy("entity", "word", "setting").agg(F.count("*").alias("n"))
             .groupBy("entity", "word").agg(F.sum("n").alias("both"), F.count("*").alias("settings")))
    settings = F.col("settings") + F.contains("entity", "word").cast("int")
    # The pairs left out here could not reach the threshold with any word count.
    pairs = stage(pairs.withColumn("trust", settings / (settings + doubt)).where(F.col("trust") >= threshold))
    spread = stage(documents.select(F.explode(_words(F.col("text"))).alias("word"))
                   .groupBy("word").agg(F.count("*").alias("with_word")))
    values = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("with_value"))
    information = F.log(F.lit(float(total)) / F.col("with_value"))
    shared = F.log(F.col("both") * F.lit(float(total)) / (F.col("with_value") * F.col("with_word")))
    return (pairs.join(spread.hint("merge"), "word").join(values, "entity").where(F.col("with_value") < total)
            .select("entity", "word", (F.least(shared / information, F.lit(1.0)) * F.col("trust")).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def find_personal_data(documents: DataFrame, threshold: float = 0.8, doubt: float = 0.4) -> DataFrame:
    """``doc_id, text, spans`` for every row of ``documents``: the original text
    (null: empty) and the spans to mask in it.

    Spans have a ``kind`` (``email``, ``ip``, ``card``, ``phone``, then ``word`` for
    revealing words), a ``start``, an exclusive ``end`` in code points, and their
    ``value``. All words of a document that holds a value are looked at, wherever they
    stand. A revealing word is masked everywhere in such a document, unless a value
    covers it. Rows that repeat a ``doc_id`` get the words of all of them.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = texts.withColumn("spans", personal_spans(F.col("text"))).where(F.size("spans") > 0)
    # Of the values, only emails hold words.
    outside = F.regexp_replace("text", F.lit(_EMAIL), F.lit(" "))
    found = stage(spans.select("doc_id", F.array_distinct(F.flatten(F.transform("spans", _entities))).alias("entities"),
                               _words(outside).alias("words"))
                  .withColumn("setting", _setting(F.col("words"))))
    revealing = stage(revealing_words(texts, found, threshold, doubt))
    masked = stage(found.select("doc_id", "words", F.explode("entities").alias("entity"))
                   .select("doc_id", "entity", F.explode("words").alias("word"))
                   .join(revealing.hint("merge"), ["entity", "word"])
                   .groupBy("doc_id").agg(F.array_sort(F.collect_set("word")).alias("masked")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("masked", "|"), F.lit(r")(?!\p{L})"))
    both = texts.join(masked, "doc_id", "left").withColumn("spans", personal_spans(F.col("text")))
    words = F.filter(_matches(F.col("text"), pattern, "word"), lambda word: ~F.exists(
        "spans", lambda span: (span["start"] < word["end"]) & (word["start"] < span["end"])))
    return both.select("doc_id", "text", F.when(F.col("masked").isNull(), F.col("spans"))
                       .otherwise(F.concat("spans", words)).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of
    overlapping spans, the first by place stands for all."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                        F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            span["start"] >= done["at"], F.concat(done["parts"], F.array(part))).otherwise(done["parts"]).alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))
    return F.aggregate(ordered, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind, a digest of the
    pattern matches and the list of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents")).select("doc_id", "spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    values = F.filter("spans", lambda s: s["kind"] != "word")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(_listing(values).cast("binary"), 256).alias("base_sha256"),
                        _listing(F.col("spans")).alias("spans"))
