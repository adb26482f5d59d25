"""Phrases whose words stand together more often than apart.

Phrases are counted as nodes of a tree of word sequences that is cut off at four words.
Counts of single words and of pairs tell which pairs can begin a longer phrase at all,
and how many sequences each of them leads. Pairs are then put into groups that fit a
task's memory; each group's part of the tree is built by itself, and a node's count is
the sum of the leaves below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

_ENDS = b".,;:!?\n\v\f\r"  # characters that no phrase crosses
_PLAIN = bytes.maketrans(_ENDS + b"\t", b"." * len(_ENDS) + b" ")
_AT_ONCE = 4_000_000  # bytes of text
_FILTER_BITS = 1 << 26


class _Words:
    """The words of some texts of one language: the distinct ones, and all in order as
    places among them (-1 where no phrase goes on)."""

    def __init__(self, lang: str, texts: list[bytes]):
        text = b" . ".join(texts).lower().translate(_PLAIN).replace(b".", b" . ") + b" ."
        words = pc.split_pattern(pa.array([text], pa.large_binary()).cast(pa.large_string()), " ").flatten()
        coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
        codes, end = coded.indices.to_numpy(), pc.index(coded.dictionary, ".").as_py()
        self.lang = lang
        self.codes = np.where(codes == end, -1, codes - (codes > end)).astype(np.int64)
        self.distinct = pa.concat_arrays([coded.dictionary[:end], coded.dictionary[end + 1:]]).cast(pa.string())

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.append(_hashes(self.distinct), np.uint64(0))  # code -1 finds the last one

    def frequent_pairs(self, words: _Filter) -> np.ndarray:
        """Where two frequent words stand side by side."""
        known = words.has(self.hashes)
        known[-1] = False
        here = known[self.codes]
        return np.flatnonzero(here[:-1] & here[1:])

    def text(self, codes: np.ndarray) -> pa.Array:
        return self.distinct.take(pa.array(codes))


def _map_words(documents: DataFrame, count: Callable[[_Words], dict], schema: str) -> DataFrame:
    """Apply ``count`` to the words of some texts at a time. Texts are split into words
    again for each count, which takes less than storing their words would."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: Counter[str] = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary())):
                lang, text = lang.as_py(), text.as_py()
                waiting.setdefault(lang, []).append(text)
                sizes[lang] += len(text)
                if sizes[lang] >= _AT_ONCE:
                    yield pa.RecordBatch.from_pydict(count(_Words(lang, waiting.pop(lang))))
                    sizes[lang] = 0
        while waiting:
            yield pa.RecordBatch.from_pydict(count(_Words(*waiting.popitem())))

    return documents.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ (mixed >> np.uint64(32))


class _Filter:
    """Which phrases are frequent: surely not those whose bit is unset. Its size is fixed.
    A bit that several phrases share costs some work later on, and changes no count."""

    def __init__(self, phrases: DataFrame):
        @F.pandas_udf("long")
        def place(phrases: pd.Series) -> pd.Series:
            words = [pa.array(w) for w in zip(*phrases.str.split(" "))]
            hashes = _hashes(words[0]) if len(words) == 1 else _joined(*map(_hashes, words))
            return pd.Series((hashes % np.uint64(_FILTER_BITS)).astype("i8") + 1)

        places = phrases.select(place("phrase").alias("at"))
        pieces = places.groupBy(F.bitmap_bucket_number("at").alias("piece")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()  # 8 MB at most
        bits = np.zeros((_FILTER_BITS >> 15, 1 << 12), dtype=np.uint8)
        for piece, data in pieces:
            bits[piece - 1] = np.frombuffer(data, dtype=np.uint8)
        self._bits = phrases.sparkSession.sparkContext.broadcast(bits.ravel())

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes % np.uint64(_FILTER_BITS)
        return (self._bits.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _word_counts(documents: DataFrame) -> DataFrame:
    def count(text: _Words) -> dict:
        counts = np.bincount(text.codes[text.codes >= 0], minlength=len(text.distinct))
        return {"lang": pa.repeat(text.lang, len(counts)), "phrase": text.distinct, "n": counts.astype("i8")}

    return _map_words(documents, count, "lang string, phrase string, n long")


def _pair_counts(documents: DataFrame, words: _Filter) -> DataFrame:
    def count(text: _Words) -> dict:
        at, size = text.frequent_pairs(words), max(len(text.distinct), 1)
        pairs, counts = np.unique(text.codes[at] * size + text.codes[at + 1], return_counts=True)
        return {"lang": pa.repeat(text.lang, len(pairs)), "n": counts,
                "phrase": pc.binary_join_element_wise(text.text(pairs // size), text.text(pairs % size), " ")}

    return _map_words(documents, count, "lang string, n long, phrase string")


def _leaves(documents: DataFrame, words: _Filter, pairs: _Filter, groups: int, crowded: np.ndarray) -> DataFrame:
    """Sequences of three words and, where it may count, a fourth, with their number in
    some texts. A sequence's first pair decides its group. The few pairs that are too
    frequent for any group are ``spread``: there the whole sequence decides."""
    def cut(text: _Words) -> dict:
        codes, size = text.codes, len(text.distinct) + 1
        at = text.frequent_pairs(words)
        pair = _joined(text.hashes[codes[at]], text.hashes[codes[at + 1]])
        good = np.zeros(len(codes) + 2, dtype=bool)
        good[at] = pairs.has(pair)
        heads = good[at] & good[at + 1]
        at, pair = at[heads], pair[heads]
        last = np.where(good[at + 2], codes[np.minimum(at + 3, len(codes) - 1)], size - 1)
        key = np.unique(codes[at] * size + codes[at + 1], return_inverse=True)[1]
        key = np.unique(key * size + codes[at + 2], return_inverse=True)[1] * size + last
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        at, pair, last = at[first], pair[first], last[first]
        spread = np.isin(pair, crowded)
        whole = _joined(_joined(pair, text.hashes[codes[at + 2]]), text.hashes[last])
        return {"part": (np.where(spread, whole, pair) % np.uint64(groups)).astype("i8"), "spread": spread,
                "lang": pa.repeat(text.lang, len(at)),
                "head": pc.binary_join_element_wise(*[text.text(codes[at + i]) for i in range(3)], " "),
                "last": text.distinct.take(pa.array(last, mask=last == size - 1)), "n": counts}

    return _map_words(documents, cut, "part long, spread boolean, lang string, head string, last string, n long")


def _long_phrases(leaves: DataFrame, least: int) -> DataFrame:
    """Phrases of three and four words, each group's part of the tree being built alone."""
    def add_up(table: pa.Table) -> pa.Table:
        keys = ["lang", "spread", "head"]
        heads = table.group_by(keys).aggregate([("n", "sum")])
        full = table.filter(pc.is_valid(table["last"])).group_by([*keys, "last"]).aggregate([("n", "sum")])
        found = pa.concat_tables([
            pa.table({"lang": t["lang"], "phrase": phrase, "spread": t["spread"], "n": t["n_sum"]})
            for t, phrase in ((heads, heads["head"]), (full, pc.binary_join_element_wise(full["head"], full["last"], " ")))])
        return found.filter(pc.or_(found["spread"], pc.greater_equal(found["n"], least))).drop(["spread"])

    return leaves.groupBy("part").applyInArrow(add_up, "lang string, phrase string, n long")


def count_phrases(documents: DataFrame, least: int = 30, group_size: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """The number of words per ``lang``, and ``lang, phrase, n`` for each phrase of one to
    four words that occurs ``least`` times. ``group_size`` bounds the leaves per group."""
    def added(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))

    all_words = stage(added(_word_counts(documents)))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = all_words.where(F.col("n") >= least)
    word_filter = _Filter(words)
    pairs = stage(added(_pair_counts(documents, word_filter)).where(F.col("n") >= least))
    leaves = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    crowded = [r[0].split(" ") for r in pairs.where(F.col("n") > group_size).select("phrase").collect()]  # leaves / group_size
    hashes = _joined(*[_hashes(pa.array([pair[i] for pair in crowded], pa.string())) for i in range(2)])
    parts = _leaves(documents, word_filter, _Filter(pairs), leaves // group_size + 1, hashes)
    longer = stage(added(_long_phrases(parts, least)).where(F.col("n") >= least))
    return totals, words.union(pairs).union(longer)


def _parts(size: int) -> list[tuple[int, int]]:
    """Start and length of the phrases within one of ``size`` words."""
    return [(start, length) for length in range(2, size) for start in range(1, size - length + 2)]


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how closely they hold together.

    Texts are split at ``.,;:!?`` and line ends into pieces and these at blanks into words;
    A-Z count as a-z. A phrase is scored where it is cut most easily: ``a`` is its count, ``l``
    and ``r`` those of the words before and after the cut, and the score is 2000000 a / (l + r).
    A phrase within a longer one that has 80 % of its count goes. A null text is empty, a
    null language ``und``; repeated rows count again; an empty table gives no rows.
    """
    totals, counts = count_phrases(documents, least)
    phrases = counts.where(F.contains("phrase", F.lit(" "))).withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    parts = F.when(size == 4, F.array(*[F.array_join(F.slice("words", *p), " ") for p in _parts(4)])).otherwise(
        F.array(*[F.array_join(F.slice("words", *p), " ") for p in _parts(3)]))
    inside = (phrases.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"),
                          F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                          F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("rest"))
    exact = "decimal(20,0)"
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"(2000000 * CAST(a AS {exact})) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(inside, ["lang", "phrase"], "left")
              .where(F.expr(f"longer IS NULL OR 100 * CAST(longer AS {exact}) < 80 * CAST(a AS {exact})"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # One language may have most phrases: each share of them is cut to its own best ones first.
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(
        F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(read_table(spark, data_dir, "documents"))
