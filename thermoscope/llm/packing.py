"""Training sequences without padding, by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two
that n is the sum of (as many of the longest as fit, then each smaller one at most
once). Every piece is a sequence of its own, so no sequence mixes documents and
none needs padding. Pieces of equal length are laid side by side, ready to be
read as batches of one shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table
from thermoscope.llm.tokens import WordTokenizer, tokenizer_json

END_OF_DOCUMENT = 2


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def binary_pieces(documents: DataFrame, tokenizer: str, max_tokens: int = 4096,
                  end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of binary length.

    ``tokenizer`` is the tokenizer file's content; ``max_tokens`` is a power of
    two. Gives one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``doc_tokens``. Each document ends with ``end_id``, so a null or empty text is
    one piece of one token. Repeated rows are documents of their own.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"max_tokens must be a power of two, not {max_tokens}")
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"])):
                data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                total, start = len(data) // 4, 0
                for length in piece_lengths(total, max_tokens):
                    rows.append((doc_id, start, length, data[4 * start:4 * (start + length)], total))
                    start += length
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long")


def sequences(pieces: DataFrame, spread: int = 1024) -> DataFrame:
    """Lay pieces of equal length side by side and number them as sequences.

    Adds ``sequence_id``, unique in the result, and ``offset``, the piece's place
    in its sequence (0, since each fills its own). Any other columns stay. One
    length may hold most rows, so each is dealt to up to ``spread`` tasks. Within a
    length the order is shuffled, copies of a document included.
    """
    shuffled = pieces.withColumn("_shuffled", F.xxhash64("doc_id", "start", F.monotonically_increasing_id()))
    return (shuffled.repartition("length", F.pmod("_shuffled", F.lit(spread)))
            .sortWithinPartitions("length", "_shuffled").drop("_shuffled")
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def pack(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents as sequences of at most 4096 tokens, each
    described by a checksum of its ids."""
    pieces = binary_pieces(documents, tokenizer_json(tokenizer_file))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return sequences(digests).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack(read_table(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The given documents as training sequences, with their token ids."""
    return sequences(binary_pieces(documents, tokenizer_json()))
