"""Token counts of a document's sections.

The whole document is encoded once, so the counts add up to what a model reads.
Each token's place in the text follows from the lengths of the tokens before it.
A token that crosses from one section to the next counts for the one it begins in.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.tables import read_table

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
Section = tuple[str, int, int]


def lines(text: str) -> list[Section]:
    """A section for each line, named by its number from 1, its line feed included."""
    found, start = [], 0
    for number, line in enumerate(text.split("\n"), 1):
        end = min(start + len(line) + 1, len(text))
        found.append((str(number), start, end))
        start = end
    return found


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens of a rank file; by default the byte-level file in the folder
    that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _token_starts(encoding: tiktoken.Encoding, lengths: np.ndarray, text: str) -> np.ndarray:
    """The character in which each token begins."""
    tokens = np.asarray(encoding.encode_to_numpy(text, disallowed_special=()), dtype=np.int64)
    ends = np.cumsum(lengths[tokens])
    starts = ends - lengths[tokens]
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(data) == len(text):
        return starts
    return np.cumsum((data & 0xC0) != 0x80)[starts] - 1


def section_tokens(documents: DataFrame, ranks: dict[bytes, int],
                   sections: Callable[[str], list[Section]] = lines) -> DataFrame:
    """``doc_id, section, start, end, tokens, doc_tokens``: a row for each section of
    each document.

    ``sections`` gives the names and character spans of a text's sections, in order and
    without overlaps; ``end`` is exclusive. Tokens that begin outside all sections
    count in ``doc_tokens`` only. A null text counts as empty. Repeated rows are counted
    one by one.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "section", "start", "end", "tokens", "doc_tokens"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                starts = _token_starts(encoding, lengths, text)
                own = sections(text)
                edges = np.array([[start, end] for _, start, end in own], dtype=np.int64).reshape(-1, 2)
                counts = np.diff(np.searchsorted(starts, edges, side="left"), axis=1).ravel().tolist()
                rows += [(doc_id, *section, n, len(starts)) for section, n in zip(own, counts)]
            yield pd.DataFrame(rows, columns=columns)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        count, f"doc_id {id_type}, section string, start long, end long, tokens long, doc_tokens long")


def count_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of each line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"), read_ranks())
