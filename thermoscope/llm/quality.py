"""Quality scores from compression.

Text compresses better with a dictionary of text like it. Two zstandard
dictionaries are built, one from documents labelled good and one from documents
labelled bad. A document's compressed size with the bad dictionary minus that
with the good one, divided by its own size, says which class it resembles; a
logistic curve fitted on other labelled documents turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and curve. Its size is bounded by the fitting parameters."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float
    block_bytes: int = 1024
    level: int = 6

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=self.level)
        return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)

    def difference(self, text: Column) -> Column:
        """(bytes with the bad dictionary - bytes with the good one) / bytes of
        the text. The whole text counts, block by block, so that the
        dictionary matters as much at the end of a long text as at its start.
        Null and empty texts give 0."""
        @F.pandas_udf("double")
        def compressed_difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            good, bad = self._compressor(self.good), self._compressor(self.bad)

            def of(text: str | None) -> float:
                data = (text or "").encode("utf-8", "replace")
                gain = 0
                for start in range(0, len(data), self.block_bytes):
                    block = data[start:start + self.block_bytes]
                    gain += len(bad.compress(block)) - len(good.compress(block))
                return gain / max(len(data), 1)

            for texts in batches:
                yield texts.map(of).astype("float64")

        return compressed_difference(F.coalesce(text, F.lit("")))

    def score(self, text: Column) -> Column:
        """Probability that a document is good, between 0 and 1."""
        if not (self.good and self.bad):
            return F.lit(float(_sigmoid(self.intercept)))
        return 1 / (1 + F.exp(-(self.difference(text) * self.slope + self.intercept)))


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _fit_curve(x: np.ndarray, y: np.ndarray, good_share: float, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a small
    ridge, which keeps them finite when the classes separate. The sample holds
    as many documents of either class as it can, so each class is weighted to
    its share among all labels; that makes the score a probability."""
    scale = float(np.abs(x).max()) or 1.0
    features = np.column_stack([x / scale, np.ones_like(x)])
    weight = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y).mean())
    beta = np.zeros(2)
    for _ in range(steps):
        p = _sigmoid(features @ beta)
        gradient = features.T @ (weight * (p - y)) + 1e-2 * beta
        hessian = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality_model(documents: DataFrame, labels: DataFrame, dictionary_documents: int = 300,
                      curve_documents: int = 2000) -> QualityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values are
    ignored). Per class, the whole texts of ``dictionary_documents`` make up the
    dictionary, and those of ``curve_documents`` others fit the curve. The
    sample is chosen by a hash of the id, so it is the same each run.

    With labels of one class only, every document scores 1 or 0 (nearly);
    without any, 0.5.
    """
    per_class = dictionary_documents + curve_documents
    good_share = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    chosen = None
    for quality in (0, 1):
        own = (labels.where(F.col("quality") == quality).where("doc_id is not null")
               .select("doc_id", F.col("quality").cast("int").alias("quality"),
                       F.xxhash64("doc_id").alias("draw"))
               .distinct().orderBy("draw", "doc_id").limit(per_class))
        chosen = own if chosen is None else chosen.union(own)
    rows = chosen.collect()  # at most twice per_class ids
    counts = [sum(r.quality == q for r in rows) for q in (0, 1)]
    if not all(counts):
        return QualityModel(b"", b"", 0.0, 10.0 * (bool(counts[1]) - bool(counts[0])))
    seen, part = {0: 0, 1: 0}, []
    for r in rows:
        share = counts[r.quality] * dictionary_documents / per_class
        part.append((r.doc_id, r.quality, seen[r.quality] < max(1, share)))
        seen[r.quality] += 1
    spark = documents.sparkSession
    id_type = labels.schema["doc_id"].dataType.simpleString()
    sample = F.broadcast(spark.createDataFrame(part, f"doc_id {id_type}, quality int, teaches boolean"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id")
    teachers = sorted(texts.where("teaches").select("doc_id", "quality", "text").collect())
    content = [" ".join(r.text for r in teachers if r.quality == q).encode() for q in (0, 1)]
    model = QualityModel(content[1], content[0], 0.0, 0.0)
    if not all(len(c) >= 8 for c in content):  # the labelled documents have no text to learn from
        return QualityModel(b"", b"", 0.0, 0.0)
    points = texts.where("not teaches").select("quality", model.difference(F.col("text")).alias("x")).toPandas()
    if points["quality"].nunique() < 2:
        return QualityModel(content[1], content[0], 100.0, 0.0)
    slope, intercept = _fit_curve(points["x"].to_numpy(), points["quality"].to_numpy(dtype="float64"), good_share)
    return QualityModel(content[1], content[0], slope, intercept)


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_on_folder(spark: SparkSession, data_dir: str, documents: DataFrame) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_quality_model(documents, labels)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_on_folder(spark, data_dir, documents)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents predicted good, with their own columns."""
    model = fit_on_folder(spark, data_dir, documents)
    return documents.where(model.score(F.col("text")) >= 0.5)
