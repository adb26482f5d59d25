"""Exact duplicates by naming blocks.

A text is cut into blocks of fixed size. The distinct blocks are sorted and
numbered; then each pair of adjacent names is named in the same way, and again,
until one name stands for the whole text. Two texts have the same name
exactly when they are equal: names are given to contents, not to hashes of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

BLOCK_CHARS = 4096
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _blocks(text: Column, size: int) -> Column:
    whole = F.length(text) <= size
    return F.when(whole, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def _label(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def _name_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Number the distinct values of ``block``, in sorted order within each
    partition. The result holds a short label of each block beside its name, by
    which rows find it without moving their texts again. Labels are hashes, so
    they are checked to be different for all blocks; should two ever agree, all
    are made anew with another seed. Returns the names and the seed."""
    seed = 0
    while True:
        distinct = blocks.groupBy("block").agg(F.count("*").alias("n")).sortWithinPartitions("block")
        names = stage(distinct.select(_label(F.col("block"), seed).alias("label"),
                                      F.monotonically_increasing_id().alias("name")))
        if names.groupBy("label").count().where("count > 1").isEmpty():
            return names, seed
        seed += 1


def _name_pairs(named: DataFrame) -> DataFrame:
    """Join neighbours: a text of n names becomes one of half as many."""
    even = F.col("place") % 2 == 0
    pairs = stage(named.groupBy("row", F.floor(F.col("place") / 2).alias("place"),
                                F.ceil(F.col("blocks") / 2).alias("blocks")).agg(
        F.max(F.when(even, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
    names = stage(pairs.groupBy("left", "right").agg(F.count("*").alias("n")).sortWithinPartitions("left", "right")
                  .select("left", "right", F.monotonically_increasing_id().alias("name")))
    return stage(pairs.join(names, ["left", "right"]).select("row", "place", "blocks", "name"))


def _name_texts(named: DataFrame) -> DataFrame:
    """One identity for each row: the name it ends with and the number of times
    that pairs were joined, since each level numbers its own names."""
    level = 0
    whole = named.where("blocks = 1").select("row", F.lit(level).alias("level"), "name")
    rest = named.where("blocks > 1")
    while not rest.isEmpty():
        level += 1
        joined = _name_pairs(rest)
        whole = whole.union(joined.where("blocks = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = joined.where("blocks > 1")
    return whole


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group the documents whose texts are equal but for ASCII white space.

    Gives one row per input row: ``doc_id``, ``keep_id`` (the document of its group
    with the most characters in the original text, then the smallest ``doc_id``),
    ``group_size``, ``kept`` (whether that is this one) and ``text_sha256``, the
    digest of the text without white space. Null counts as empty, and all empty
    texts are equal. Rows that repeat a ``doc_id`` and text share their fate.
    """
    original = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(original, _WHITE_SPACE, "")
    names, seed = _name_blocks(documents.select(F.explode(_blocks(bare, block_chars)).alias("block")))
    rows = stage(documents.select("doc_id", F.length(original).alias("chars"), bare.alias("bare")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "chars",
        F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("bare"), block_chars), lambda b: _label(b, seed)).alias("labels")))
    placed = rows.select("row", F.size("labels").cast("long").alias("blocks"),
                         F.posexplode("labels").alias("place", "label"))
    named = stage(placed.join(names, "label").select("row", F.col("place").cast("long").alias("place"),
                                                     "blocks", "name"))
    members = stage(rows.drop("labels").join(_name_texts(named), "row"))
    groups = stage(members.groupBy("level", "name").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size")))
    return members.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_copy(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without exact copies, with their own columns."""
    dropped = stage(exact_duplicates(documents).where("not kept").select("doc_id"))
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
