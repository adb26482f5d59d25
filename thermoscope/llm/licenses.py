"""Licenses that documents name or quote.

Texts are brought to plain words once. Those that hold one of a few word stems are
searched with ordered rules, each only where its keyword stands. A match that lies
within another one of the same or a higher priority says nothing new and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.license_rules import STEMS, license_rules
from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_ANY_PHRASE = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(text: Column) -> Column:
    """The text's words with one space around each; words are of digits, letters and
    all characters beyond ASCII."""
    small = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    return F.regexp_replace(F.concat(F.lit(" "), small, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _named_phrases(documents: DataFrame) -> DataFrame:
    """``row, doc_id``, the number of words, the places of ``PHRASES``, and the plain text
    of the documents that rules must search."""
    plain = F.col("plain")
    has_phrase = F.lit(False)
    for phrase in PHRASES:
        has_phrase = has_phrase | F.contains(plain, F.lit(f" {phrase} "))
    has_stem = F.lit(False)
    for stem in STEMS:
        has_stem = has_stem | F.contains(plain, F.lit(stem))
    before_last = F.regexp_extract(plain, f"(?s)^(.*){_ANY_PHRASE}", 1)
    labels = [F.when(F.contains(plain, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    texts = documents.select("doc_id", _plain(F.col("text")).alias("plain"))
    return texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (_spaces(plain) - 1).cast("long").alias("n_words"),
        F.when(has_phrase, F.regexp_count(plain, F.lit(_ANY_PHRASE))).otherwise(0).cast("long").alias("n_base"),
        F.when(has_phrase, _spaces(F.substring(plain, F.lit(1), F.regexp_instr(plain, F.lit(_ANY_PHRASE)) - 1)) - 1)
        .cast("long").alias("first_word"),
        F.when(has_phrase, _spaces(before_last) - 1).cast("long").alias("last_word"),
        F.when(has_phrase, F.array_sort(F.array_compact(F.array(*labels)))).otherwise(F.array().cast("array<string>"))
        .alias("base_labels"),
        F.when(has_stem, plain).alias("plain"))


def find_licenses(texts: DataFrame) -> DataFrame:
    """The matches that count in ``row, plain``: ``row, start, end`` (characters of
    ``plain``), ``label, confidence``."""
    rules = texts.sparkSession.createDataFrame(license_rules())  # a few hundred rows, fixed
    keywords = F.array(*[F.lit(k) for k in sorted({rule.keyword for rule in license_rules()})])
    present = F.array_intersect(F.split("plain", " "), keywords)
    searched = (texts.where("plain IS NOT NULL").select("row", "plain", F.explode(present).alias("keyword"))
                .join(F.broadcast(rules), "keyword")
                .withColumn("found", F.expr("regexp_extract_all(plain, pattern, 0)")).where(F.size("found") > 0)
                .withColumn("between", F.expr("split(plain, pattern)")))
    lengths = searched.select("row", "number", "label", "priority", "confidence", F.posexplode(F.arrays_zip(
        F.transform("between", F.length).alias("gap"), F.transform("found", F.length).alias("length"))).alias("i", "match"))
    in_order = Window.partitionBy("row", "number").orderBy("i")
    places = (lengths.withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(in_order))
              .where("match.length IS NOT NULL").withColumn("start", F.col("end") - F.col("match.length")))
    # Whatever holds a match comes before it in this order.
    before = (Window.partitionBy("row").orderBy("start", F.desc("end"), "number")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.coalesce(*[F.when(F.col("priority") == p, F.coalesce(
        F.max(F.when(F.col("priority") <= p, F.col("end"))).over(before), F.lit(0))) for p in (1, 2, 3)])
    return places.withColumn("reach", reach).where("reach < end").select("row", "start", "end", "label", "confidence")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """The licenses of each document.

    Gives one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in
    ``PHRASES``), ``first_word`` and ``last_word`` (where the first and the last of them start,
    in words from 0; null without any), ``base_labels`` and ``labels`` (those of the phrases, and
    of the rules too) and ``score``, the confidence of the surest match. A null text is
    empty and has no words; repeated rows each have their own result; other columns
    are not read.
    """
    rows = stage(_named_phrases(documents))
    found = find_licenses(rows.select("row", "plain")).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("confidence").alias("confidence"))
    none = F.array().cast("array<string>")
    return rows.drop("plain").join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("confidence", F.lit(0.0))).alias("score"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_licenses(read_table(spark, data_dir, "documents"))
