"""Mixing sources to target weights by Poisson replication.

A source that should be twice as present is repeated twice on average. Each
document draws its number of copies from a Poisson distribution with its source's
rate as mean, by inverting the distribution at a uniform number hashed from its
id. A document's draw depends on nothing else, so tasks need not talk to each other
and a rerun gives the same copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

_STEP = 50.0  # a larger rate is drawn as a sum of draws with at most this mean


def _uniform(seed: int, *values: Column) -> Column:
    """A number in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) * F.lit(2.0 ** -53)


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until the rest is below 2^-53."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda acc, k: F.struct(
        (acc["p"] * mean / k).alias("p"),
        F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * mean / k)).alias("cdf")),
        lambda acc: acc["cdf"])


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     evenness: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``source, documents, rate``: how often a document of each source should
    appear, for the mix to hold ``epochs`` times as many documents as now.

    ``weights`` gives the sources' shares of the mix, in any unit; sources that it
    leaves out get none. Without it, a source's share is its number of documents to
    the power ``1 - evenness``: 0 keeps the present shares, 1 makes all equal.
    Documents without a source (null) form a source of their own.
    """
    sizes = documents.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        share = F.pow("documents", F.lit(1.0 - evenness))
    else:
        if any(w < 0 or not math.isfinite(w) for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
        share = F.coalesce(listed[F.col("source")], F.lit(0.0)) if weights else F.lit(0.0)
    shares = stage(sizes.withColumn("share", share))
    total = shares.agg(F.sum("share"), F.sum("documents")).first()
    scale = epochs * total[1] / total[0] if total[0] else 0.0
    return shares.select("source", "documents", (F.col("share") * scale / F.col("documents")).alias("rate"))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document by its Poisson draw and shuffle all copies.

    ``rates`` has one row per ``source`` with its ``rate``; a source it lacks gets
    no copies. The result has the columns of ``documents``, a row for each copy,
    in random order over all partitions. Texts may be anything; rows with the same
    ``doc_id`` share a draw.
    """
    draws = F.greatest(F.ceil(F.col("rate") / _STEP), F.lit(1)).cast("int")
    tables = stage(rates.where("rate > 0").withColumn("draws", draws).select(
        F.struct("source").alias("_source"), "draws", _distribution(F.col("rate") / F.col("draws")).alias("cdf")))
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))
    matched = whole.join(tables, F.struct(F.col("_row.source").alias("source")).eqNullSafe(F.col("_source")))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda total, i: total + F.size(
        F.filter("cdf", lambda p: p <= _uniform(seed, F.col("_row.doc_id"), i))))
    repeated = (matched.withColumn("_copies", copies).where("_copies > 0")
                .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
                .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_row.doc_id", "_copy")))
    return repeated.repartition("_place").sortWithinPartitions("_place").select("_row.*")


def mix_sources(documents: DataFrame) -> DataFrame:
    """The documents, with large sources thinned and small ones repeated so that
    shares follow the square root of size; about as many documents as before."""
    return replicate(documents, repetition_rates(documents))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, data_dir, "documents"))


def mix_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(documents)
