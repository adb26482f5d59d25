"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits, each the majority vote of the hashes of a document's
word shingles. Documents are linked when their fingerprints differ by two bits
or fewer. To find those pairs by equality joins, a fingerprint is cut into two
segments: of two differing bits, one segment holds at most one. Each segment is
indexed under its variants with one bit wiped out, so that two segments with at
most one differing bit share a variant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.components import components
from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

SEED = 42
MAX_BITS = 2  # with more, both segments could differ by two bits or more
_BLOCK = 1 << 15


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    spans = list(zip(starts[:n].tolist(), ends[len(words) - n:].tolist()))
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[i:i + _BLOCK]], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint as a signed long. Words are separated by ASCII
    white space and compared without regard to the case of A-Z. A text of fewer
    words than a shingle is one shingle; one without words (or null) gives 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _fingerprint(t, shingle_words)).astype("int64")

    return of(F.coalesce(text, F.lit("")))


def _variants(prints: DataFrame) -> DataFrame:
    """Each node under the wiped variants of its segments, one row for each of the
    64 bits. ``variant`` holds the wiped bit's number above the segment without it."""
    return prints.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63)))).select("node", F.expr(
        "shiftleft(CAST(bit AS LONG), 32) | (shiftrightunsigned(fingerprint, 32 * (bit DIV 32))"
        " & 4294967295 & ~shiftleft(1L, bit % 32))").alias("variant"))


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Links among fingerprints that share very common segments.

    Two fingerprints differ by two bits or fewer exactly when some value lies
    within one bit of both. Each is therefore indexed under itself and its 64
    one-bit neighbours, and linked to the smallest node under each value: a
    number of rows in proportion to the fingerprints, however alike they are.
    """
    near = prints.withColumn("value", F.explode(F.concat(
        F.array("fingerprint"),
        F.expr("transform(sequence(0, 63), b -> fingerprint ^ shiftleft(1L, b))"))))
    centres = stage(near.groupBy("value").agg(F.min("node").alias("other"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"))
    return near.join(centres, "value").where("node <> other").select("node", "other").distinct()


def links(prints: DataFrame, max_bits: int = 2, crowd: int = 16) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all that differ
    by at most ``max_bits`` (0 to 2) directly or through others.

    ``prints`` has ``node`` (long) and ``fingerprint``, each value once. Segment
    variants shared by up to ``crowd`` fingerprints are joined with themselves
    and every pair is verified. Pairs among more than that many would grow with
    the square of a group, so for two bits those go through the index of
    one-bit neighbours, which misses none; for fewer bits they are
    joined on whole wiped fingerprints.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}, not {max_bits}")
    variants = _variants(prints)
    shared = stage(variants.groupBy("variant").agg(F.count("*").alias("sharing")).where("sharing > 1"))
    # Merged at any size: both sides grow with the corpus.
    rows = stage(variants.join(shared.hint("merge"), "variant").join(prints, "node"))
    few = rows.where(F.col("sharing") <= crowd).drop("sharing")
    other = few.select("variant", F.col("node").alias("other"), F.col("fingerprint").alias("other_print"))
    pairs = (few.join(other, "variant").where("node > other")
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_print"))) <= max_bits)
             .select("node", "other"))
    crowded = rows.where(F.col("sharing") > crowd).select("node", "fingerprint").distinct()
    if max_bits == 2:
        return pairs.union(_neighbour_links(crowded)).distinct()
    wiped = crowded.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63)))).withColumn(
        "rest", F.expr("fingerprint & ~shiftleft(1L, place)"))
    twins = wiped.groupBy("place", "rest").agg(F.min("node").alias("other"), F.max("node").alias("node"))
    return pairs.union(twins.where("node > other").where(F.lit(max_bits > 0)).select("node", "other")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is the signed 64-bit value; ``component_id`` is the smallest
    ``doc_id`` reachable over links, a document's own included. Texts without
    words share the fingerprint 0 and so one component. Rows that repeat a
    ``doc_id`` each come back. ``doc_id`` must be an integer and not null.
    """
    prints = stage(documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(links(distinct, max_bits))
    named = stage(distinct.join(groups, "node", "left")
                  .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and component."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near-duplicates, and of each group the one with
    the smallest ``doc_id``."""
    groups = near_duplicates(documents)
    dropped = stage(groups.where("doc_id <> component_id").select("doc_id"))
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
