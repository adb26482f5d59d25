"""Removing passages that already stood elsewhere in the corpus.

A text is read as words and as lines. Of all short groups of either that lie in a window
the one with the smallest hash is selected (winnowing), so equal passages as long as
a window have a selected group in common. Each group is joined with its first place in the
corpus, and the texts around both places are compared, as far as they agree in both
directions. What agrees is removed from the later place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.staging import stage

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_GROUP = 30  # words
_TEXT = re.compile(rb"[0-9A-Za-z\x80-\xff]")
_AT_ONCE = 200  # texts
_QUOTED = 1 << 23  # bytes
_BUCKETS = 1 << 20
_TASKS = 10_000
_SHARES = 64


def _parts(text: bytes, lines: bool) -> list[bytes]:
    """The words, or the lines with a letter or digit (others, such as braces, say nothing)."""
    return [line for line in text.split(b"\n") if _TEXT.search(line)] if lines else text.split()


def _over(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """``combine`` over each ``length`` values in a row, by doubling; parts may overlap."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    return mixed ^ (mixed >> np.uint64(32))


def _select(parts: list[list[bytes]], group: int, window: int) -> tuple[np.ndarray, ...]:
    """Text, hash and place of the groups selected in all windows of the texts' parts."""
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    flat = np.fromiter(chain.from_iterable(parts), dtype=object, count=sizes.sum())
    owner = np.repeat(np.arange(len(parts)), sizes)
    whole = np.flatnonzero(owner[:max(len(flat) - window + 1, 0)] == owner[window - 1:])
    if not len(whole):
        return (whole,) * 3
    hashes = _over(pd.util.hash_array(flat, categorize=False), group, _joined)
    least = _over(np.arange(len(hashes)), window - group + 1, lambda a, b: np.where(hashes[b] <= hashes[a], b, a))
    least = least[whole]
    picked = least[np.diff(least, prepend=-1) > 0]  # they never move back
    return owner[picked], hashes[picked].view("i8"), picked - (np.cumsum(sizes) - sizes)[owner[picked]]


def _among(rows: DataFrame, doc_id: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows that may have one of the ids (or, with ``left_anti``, the others). Ids are
    told apart by about a million buckets, so what is broadcast has a fixed bound."""
    def bucket(name: str):
        return F.pmod(F.xxhash64(name), F.lit(_BUCKETS))

    buckets = ids.select(bucket("doc_id").alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket(doc_id)).join(F.broadcast(buckets), "_bucket", how).drop("_bucket")


def repeated_places(documents: DataFrame, least_lines: int = 3, least_words: int = 50) -> DataFrame:
    """Where passages may repeat earlier ones: ``doc_id, lines`` (whether places count lines),
    ``start`` and ``length`` in the document, and what stood there first: ``back``, how far back
    it is in the same document, or 0 and ``earlier``, the text of another one. Documents are
    ordered by ``doc_id``, passages by their place."""
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    group_words = min(_GROUP, least_words)
    around = least_words - group_words

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                some = batch.iloc[at:at + _AT_ONCE]
                data = [text.encode() for text in some["text"]]
                for lines, group, window in ((False, group_words, least_words), (True, least_lines, least_lines)):
                    owner, hashes, place = _select([_parts(d, lines) for d in data], group, window)
                    yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy()[owner], "lines": lines, "hash": hashes,
                                        "place": place})

    def quote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["source", "lines", "from", "to", "earlier"]
        quoted, size = [], 0
        for batch in batches:
            for doc_id, text, *spans in batch.itertuples(index=False, name=None):
                data, parts = text.encode(), {}
                for lines, start, end in zip(*spans):
                    if lines not in parts:
                        parts[lines] = _parts(data, lines)
                    earlier = (b"\n" if lines else b" ").join(parts[lines][start:end])
                    quoted.append((doc_id, lines, start, end, earlier))
                    size += len(earlier) + 100
                    if size > _QUOTED:
                        yield pd.DataFrame(quoted, columns=columns)
                        quoted, size = [], 0
        yield pd.DataFrame(quoted, columns=columns)

    marks = stage(texts.mapInPandas(select, f"{key}, lines boolean, hash long, place int"))
    firsts = stage(marks.groupBy("lines", "hash").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                                      F.count("*").alias("n")).where("n > 1"))
    # A group that holds over one in _TASKS of all places is spread over many tasks. There are fewer than _TASKS such groups.
    least = marks.count() / _TASKS
    frequent = firsts.where(F.col("n") > least)
    marks = marks.join(F.broadcast(frequent.select("lines", "hash", "n")), ["lines", "hash"], "left").withColumn(
        "share", F.when(F.col("n").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id", "place"), F.lit(_SHARES)).cast("int")))
    firsts = firsts.where(F.col("n") <= least).withColumn("share", F.lit(0)).unionByName(
        frequent.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))).drop("n")
    # Joins are merged at any size: both sides grow with the corpus.
    back = F.col("place") - F.col("first.place")
    runs = (marks.join(firsts.hint("merge"), ["lines", "hash", "share"]).where(F.struct("doc_id", "place") != F.col("first"))
            .groupBy("doc_id", F.col("first.doc_id").alias("source"), "lines", back.alias("back"))
            .agg(F.min("place").alias("start"), F.max("place").alias("end")))
    before = F.when(F.col("lines"), 0).otherwise(F.least(F.lit(around), "start", F.col("start") - F.col("back")))
    after = F.when(F.col("lines"), least_lines).otherwise(group_words + around)
    runs = stage(runs.select("doc_id", "source", "lines", "back", (F.col("start") - before).alias("start"),
                             (F.col("start") - before - F.col("back")).alias("from"),
                             (F.col("end") + after - F.col("back")).alias("to")))
    own = F.col("source") == F.col("doc_id")
    length = (F.col("to") - F.col("from")).alias("length")
    elsewhere = runs.where(~own)
    spans = elsewhere.groupBy(F.col("source").alias("doc_id")).agg(F.collect_set(F.struct("lines", "from", "to")).alias("spans"))
    quotes = (_among(texts, "doc_id", elsewhere.select(F.col("source").alias("doc_id"))).join(spans.hint("merge"), "doc_id")
              .select("doc_id", "text", "spans.lines", "spans.from", "spans.to")
              .mapInPandas(quote, f"source {key.split(' ', 1)[1]}, lines boolean, from int, to int, earlier binary"))
    quoted = elsewhere.join(quotes.hint("merge"), ["source", "lines", "from", "to"]).select(
        "doc_id", "lines", "start", length, F.lit(0).alias("back"), "earlier")
    return quoted.unionByName(runs.where(own).select("doc_id", "lines", "start", length, "back"), allowMissingColumns=True)


def _runs(which: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where at least ``least`` places in a row are true."""
    return [run.span() for run in re.finditer(b"\x01{%d,}" % least, which.tobytes())]


def _repeated(parts: list[bytes], places: list[tuple], lines: bool, group: int, least: int) -> np.ndarray:
    """Which parts go: those that agree with earlier texts for ``group`` parts at a time
    and ``least`` in all. Of a text that repeats itself, the first ``least`` parts stay."""
    agree, gone = np.zeros(len(parts), dtype=bool), np.zeros(len(parts), dtype=bool)
    known: dict[bytes, int] = {}
    own = any(back and of_lines == lines for of_lines, _, _, back, _ in places)
    numbers = np.array([known.setdefault(part, len(known)) for part in parts] if own else [], dtype=np.int32)
    for of_lines, start, length, back, text in places:
        if of_lines != lines:
            continue
        if back:
            later = numbers[start:start + length]
            same = later == numbers[start - back:start - back + len(later)]
        else:
            same = np.fromiter(map(eq, parts[start:start + length], _parts(text, lines)), dtype=bool)
        for a, b in _runs(same, group):
            agree[start + a:start + b] = True
            gone[start + (max(a, a - back + least) if back else a):start + b] = True
    long = np.zeros(len(parts), dtype=bool)
    for a, b in _runs(agree, least):
        long[a:b] = True
    return gone & long


def cut(text: str, places: list[tuple], least_lines: int, least_words: int) -> tuple[str, int]:
    """The text without what agrees with the earlier texts (see
    ``repeated_places``), and the number of lines that went as a whole. What is left of a line
    stays on it."""
    data = text.encode()
    gone = np.append(_repeated(_parts(data, False), places, False, min(_GROUP, least_words), least_words), False)
    gone_lines = iter(_repeated(_parts(data, True), places, True, least_lines, least_lines).tolist())
    before = [0, *np.cumsum(gone).tolist()]  # words that go before each word
    kept, at, lines = [], 0, text.split("\n")
    for line, raw in zip(lines, data.split(b"\n")):
        words = len(raw.split())
        out = before[at + words] - before[at]
        inside = out == words if words else at > 0 and gone[at - 1] and gone[at]
        at += words
        if (_TEXT.search(raw) and next(gone_lines)) or inside:
            continue
        if out:
            spans = [m.span() for m in _WORD.finditer(line)]
            stays = np.flatnonzero(~gone[at - words:at])
            pieces = np.split(stays, np.flatnonzero(np.diff(stays) != 1) + 1)
            line = " ".join(line[spans[p[0]][0] if p[0] else 0:spans[p[-1]][1] if p[-1] < len(spans) - 1 else None]
                            for p in pieces)
        kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def remove_repeated_lines(documents: DataFrame, least_lines: int = 3, least_words: int = 50) -> DataFrame:
    """The documents without passages of ``least_words`` words or ``least_lines`` whole lines
    that stood earlier, with their own columns and ``removed_lines``, the number of
    lines that went as a whole (in place of a column of that name).

    The first occurrence of a passage stays, also within one text. A passage of words may be
    put together from several earlier texts if each has 30 of its words in a row. Lines without
    a letter or digit don't count as lines. A document may end up empty. Null texts stay
    null. Rows that repeat a ``doc_id`` count as one document; a row without ``doc_id`` is
    left as it is. Text written without spaces counts by lines only."""
    @F.pandas_udf("text string, removed int")
    def shorten(text: pd.Series, lines: pd.Series, start: pd.Series, length: pd.Series, back: pd.Series,
                earlier: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None or places[0] is None
                             else cut(t, list(zip(*places)), least_lines, least_words)
                             for t, *places in zip(text, lines, start, length, back, earlier)], columns=["text", "removed"])

    places = stage(repeated_places(documents, least_lines, least_words))
    ids = places.select("doc_id").distinct()
    by_document = places.groupBy(F.struct("doc_id").alias("_key")).agg(
        F.collect_list(F.struct("lines", "start", "length", "back", "earlier")).alias("_places"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"))
    others = [c for c in documents.columns if c != "removed_lines"]
    both = (_among(rows, "_row.doc_id", ids).join(by_document.hint("merge"), F.col("_row.doc_id") == F.col("_key.doc_id"), "left")
            .withColumn("_cut", shorten(F.when(F.col("_places").isNotNull(), F.col("_row.text")),
                                        *[f"_places.{c}" for c in ("lines", "start", "length", "back", "earlier")])))
    text = F.when(F.col("_places").isNotNull() & F.col("_row.text").isNotNull(), F.col("_cut.text")).otherwise(F.col("_row.text"))
    changed = both.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in others],
                          F.col("_cut.removed").alias("removed_lines"))
    return changed.unionByName(_among(rows, "_row.doc_id", ids, "left_anti").select(
        *[F.col(f"_row.`{c}`") for c in others], F.lit(0).alias("removed_lines")))


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
