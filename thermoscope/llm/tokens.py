"""Token ids of whole texts from a word-level tokenizer file."""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
_LETTERS = r"[^\W\d_]+"
_OTHERS = r"(?:[^\w\s']|[\d_])+"
# A part ends only where a run of letters meets a run of other characters. An
# apostrophe stays with both its neighbours, since "'s" and the like are units.
_PARTS = re.compile(rf" |(?:{_LETTERS}|{_OTHERS}|'+)(?:'+|(?<=')(?:{_LETTERS}|{_OTHERS}))*")
_SEGMENT = 4_000_000
_BETWEEN = b"\xff" * 4  # stands between words; no id has these bytes


def _unassigned() -> str:
    """Ranges of the characters that Python's tables don't know; the tokenizer's may."""
    known = np.array([unicodedata.category(chr(i)) != "Cn" for i in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(known, prepend=True, append=True))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist())


# Special tokens, and characters that count as white space in Python only.
_UNLIKE = re.compile(r"<\||[\x1c-\x1f\x85]")
_UNASSIGNED = re.compile(f"[{_unassigned()}]")
_BELOW_UNASSIGNED = re.compile(r"[\x00-\u0377]*\Z")
_ONE_WORD = re.compile(rf"{_LETTERS}\Z")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, to be sent to the tasks. By default the
    word-level file in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts by way of their distinct words.

    The tokenizer drops white space, ignores case and never joins letters with
    other characters, so a text's ids are its words' ids in order. Each distinct
    word of a batch is looked up once. Words and their parts, which are slow to
    encode, are remembered across batches, up to ``remember`` of each.
    """

    def __init__(self, content: str, remember: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self._tokenizer = Tokenizer.from_str(content)
        model = json.loads(content)["model"]
        vocabulary = model["vocab"]
        self._ends = np.zeros(max(vocabulary.values()) + 3, dtype=bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(model["end_of_word_suffix"])]] = True
        self._remember = remember
        self._parts = {" ": _BETWEEN}
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_parts(self, parts: list[str]) -> None:
        words = [p for p in parts if _ONE_WORD.match(p)]
        if words:  # all in one call; each word's last token carries the end-of-word mark
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids,
                           dtype="<u4")
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) == len(words) and ends[-1] == len(ids):
                data, cuts = ids.tobytes(), (4 * ends).tolist()
                self._parts.update(zip(words, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
        for part in parts:
            if part not in self._parts:
                self._parts[part] = self._encode(part)

    def _word_ids(self, words: list[str]) -> list[bytes]:
        text = " ".join(words)
        if (_UNLIKE.search(text) or not unicodedata.is_normalized("NFC", text)
                or not _BELOW_UNASSIGNED.match(text) and _UNASSIGNED.search(text)):
            if len(words) > 1:  # find the few words that need it
                middle = len(words) // 2
                return self._word_ids(words[:middle]) + self._word_ids(words[middle:])
            return [self._encode(text)]
        parts = _PARTS.findall(text)
        self._learn_parts(list(set(parts).difference(self._parts)))
        return b"".join(map(self._parts.__getitem__, parts)).split(_BETWEEN)

    def _segment_ids(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments in a row, and where each segment's begin and end."""
        split = pc.split_pattern(pa.array(segments, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        if len(self._parts) > self._remember:
            self._parts = {" ": _BETWEEN}
        if len(self._words) > self._remember:
            self._words = {}
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self._words]:
            self._words.update(zip(new, self._word_ids(new)))
        word_ids = list(map(self._words.__getitem__, words))
        pool = np.frombuffer(b"".join(word_ids), dtype="<u4")
        lengths = np.fromiter(map(len, word_ids), dtype=np.int64, count=len(word_ids)) // 4
        word = coded.indices.to_numpy()
        counts = lengths[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(lengths) - lengths)[word] - ends[:-1]
        return pool[np.repeat(shift, counts) + np.arange(ends[-1])], ends[split.offsets.to_numpy()]

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers. Work goes by segments of
        about ``_SEGMENT`` characters, long texts being cut at a space."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            if "Σ" not in text:  # its small form depends on its place in Python, not in the tokenizer
                text = text.lower()
            own, start = [], 0
            while len(text) - start > _SEGMENT and (cut := text.find(" ", start + _SEGMENT)) >= 0:
                own.append(text[start:cut])
                start = cut + 1
            waiting.append([*own, text[start:]])
            size += len(text)
            if size >= _SEGMENT:
                yield from self._flush(waiting)
                waiting, size = [], 0
        if waiting:
            yield from self._flush(waiting)

    def _flush(self, waiting: list[list[str]]) -> Iterator[np.ndarray]:
        if len(waiting) == 1:
            yield np.concatenate([self._segment_ids([segment])[0] for segment in waiting[0]])
            return
        ids, ends = self._segment_ids([segment for own in waiting for segment in own])
        first = 0
        for own in waiting:
            yield ids[ends[first]:ends[first + len(own)]]
            first += len(own)
