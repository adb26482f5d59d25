"""Repair of conversations whose turns are damaged.

Each turn becomes one letter: who speaks and what is wrong with it. Conversations with
the same letters need the same edits, and those that end alike share the end of their
answer. So the letters are sorted from the end: what follows a turn is then a node that
all conversations ending in this way pass through, and its cheapest edits are worked out
once for each state of the grammar ``(system? (user assistant)+)?``.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.staging import stage

DELETE, REROLE, INSERT, LEFT_TRUNCATED = 2, 1, 5, 5  # costs; keeping a turn is free
_ROLES = "?sua"
_FAULTS = ("", "blank", "duplicate", "truncated")
_LETTERS = "0123456789abcdef"  # fault * 4 + role
_ALTERNATING = {"su", "ua", "au"}
# States: nothing yet, after system, after user, after assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DUE = (2, 2, 3, 2)  # the state after the user or assistant turn that is due
_FINAL = (0, 3)


def _meaning(letter: str) -> tuple[str, str]:
    fault, role = divmod(_LETTERS.index(letter), 4)
    return _FAULTS[fault], _ROLES[role]


@lru_cache(maxsize=None)
def _cheapest(letter: str | None, below: tuple[int, ...] | None) -> tuple[tuple[int, ...], int, str]:
    """The node of a turn, given the costs of its successor; ``None`` is the end.

    Gives each state's cost above the least one, that least one, and each state's best
    next edit (``.`` to stop). No two edits to choose from have the same initial, so
    the first initials decide ties between whole audits. Few arguments occur."""
    options: list[list[tuple[int, str]]] = [[] for _ in _AFTER]
    for state, due in enumerate(_DUE):
        if letter is None:
            if state in _FINAL:
                options[state].append((0, "."))
            continue
        fault, role = _meaning(letter)
        options[state].append((DELETE + below[state], "D"))
        if fault not in ("blank", "duplicate"):
            stay = LEFT_TRUNCATED if fault == "truncated" else 0
            options[state].append((stay + REROLE + below[due], "R"))
            if role in _AFTER[state]:
                options[state].append((stay + below[_AFTER[state][role]], "K"))
    costs = [min(o)[0] if o else 1 << 30 for o in options]
    for _ in _AFTER:  # a turn inserted here may need another one after it
        costs = [min(cost, INSERT + costs[due]) for cost, due in zip(costs, _DUE)]
    edits = [min([*o, (INSERT + costs[due], "I")])[1] for o, due in zip(options, _DUE)]
    least = min(costs)
    return tuple(c - least for c in costs), least, "".join(edits)


def _audit(letters: str, edits: list[str]) -> str:
    """The edits from the first turn on; ``edits[k]`` belongs to the last ``k`` turns."""
    found, state, left = [], 0, len(letters)
    while (edit := edits[left][state]) != ".":
        found.append(edit)
        if edit == "K":
            state = _AFTER[state][_meaning(letters[left - 1])[1]]
        elif edit != "D":
            state = _DUE[state]
        left -= edit != "I"
    return "".join(found)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk sorted words, each a conversation's letters from the end. The path of
    nodes that a word has in common with the one before it is not computed again."""
    costs, least, edits = _cheapest(None, None)
    path, totals, choices, before = [costs], [least], [edits], ""
    for batch in batches:
        rows = []
        for word in batch["letters"]:
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:], totals[shared + 1:], choices[shared + 1:]
            for letter in word[shared:]:
                costs, least, edits = _cheapest(letter, path[-1])
                path.append(costs)
                totals.append(totals[-1] + least)
                choices.append(edits)
            before = word
            meanings = {letter: _meaning(letter) for letter in set(word)}
            faults = Counter()
            for letter, n in Counter(word).items():
                faults[meanings[letter][0]] += n
            pairs = Counter(zip(word[1:], word))
            illegal = sum(n for (a, b), n in pairs.items() if meanings[a][1] + meanings[b][1] not in _ALTERNATING)
            rows.append((word, faults["blank"], faults["duplicate"], faults["truncated"], illegal,
                         totals[-1] + path[-1][0], _audit(word, choices)))
        yield pd.DataFrame(rows, columns=["letters", *_FAULTS[1:], "illegal", "cost", "audit"])


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``number`` in its conversation.

    Turns are sorted over all tasks at once, so a conversation of any length is
    spread; only its number of turns in each task is added up."""
    order = ["conv_id", "turn", "role", "text"]
    placed = stage(turns.where("conv_id is not null")
                   .select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id())
                   .withColumn("task", F.shiftright("place", 33)))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (placed.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("turns"))
             .withColumn("before", F.coalesce(F.sum("turns").over(earlier), F.lit(0))))
    return placed.join(tasks, ["conv_id", "task"]).select(*order, (F.col("place") - F.col("first") + F.col("before")).alias("number"))


def _letters(numbered: DataFrame) -> DataFrame:
    """``conv_id, letters``: a letter for each turn, from the last to the first."""
    said = [F.col("conv_id"), F.col("role"), F.sha2(F.col("text").cast("binary"), 256).alias("digest")]
    firsts = (numbered.groupBy(*said).agg(F.min("number").alias("number"))
              .select("conv_id", "number", F.lit(True).alias("new")))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    short = numbered.select("conv_id", "number", last.alias("last"), F.substring("role", 1, 1).alias("initial"))
    fault = (F.when(F.col("last") == "", 1).when(F.col("new").isNull(), 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.instr(F.lit(_ROLES), F.col("initial")) - 1).otherwise(0)
    letter = F.substring(F.lit(_LETTERS), fault * 4 + role + 1, F.lit(1))

    def joined(rows: DataFrame, order: str, *keys: str) -> DataFrame:
        sorted_rows = F.sort_array(F.collect_list(F.struct(order, "letters")), asc=False)
        return rows.groupBy(*keys).agg(F.array_join(sorted_rows["letters"], "").alias("letters"))

    # A conversation ends up as one string, as its audit does; until then it goes by blocks.
    letters = short.join(firsts, ["conv_id", "number"], "left").select(
        "conv_id", "number", F.shiftright("number", 16).alias("block"), letter.alias("letters"))
    return joined(joined(letters, "number", "conv_id", "block"), "block", "conv_id")


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation: its ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns, and the ``cost`` and ``audit`` of its cheapest repair."""
    letters = stage(_letters(numbered))
    solved = (letters.select("letters").distinct().repartitionByRange("letters").sortWithinPartitions("letters")
              .mapInPandas(_solve, "letters string, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string"))
    return letters.join(solved, "letters")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits: ``conv_id, step`` (their order), ``edit, role, text``."""
    id_type = numbered.schema["conv_id"].dataType.simpleString()

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, size = [], 0
            for at, (letters, audit) in enumerate(zip(batch["letters"], batch["audit"])):
                edits = np.frombuffer(audit.encode(), dtype="S1")
                numbers = np.cumsum(edits != b"I") - 1
                stays = np.flatnonzero(edits != b"D")
                if not len(stays):
                    continue
                opening = edits[stays[0]] == b"K" and _meaning(letters[-1 - numbers[stays[0]]])[1] == "s"
                done.append((np.full(len(stays), at), stays, edits[stays], (np.arange(len(stays)) - opening) % 2,
                             np.where(edits[stays] == b"I", -1, numbers[stays])))
                size += len(stays)
                if size >= 100_000:
                    yield table(batch, done)
                    done, size = [], 0
            if done:
                yield table(batch, done)

    def table(batch: pd.DataFrame, done: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        at, step, edit, due, number = map(np.concatenate, zip(*done))
        return pd.DataFrame({"conv_id": batch["conv_id"].to_numpy()[at], "step": step, "edit": edit.astype("U1"),
                             "due": np.array(["user", "assistant"], dtype=object)[due], "number": number})

    steps = plans.select("conv_id", "letters", "audit").mapInPandas(
        follow, f"conv_id {id_type}, step long, edit string, due string, number long")
    return steps.join(numbered, ["conv_id", "number"], "left").select(
        "conv_id", "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each conversation's ``role:text`` lines.
    Lines are read in order and not kept, so memory doesn't grow with a conversation."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return (repaired.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line")
            .mapInPandas(digest, f"conv_id {id_type}, repaired_sha256 string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``conv_id, turn, role, text``, and its repair.

    Turns are taken by ``turn`` (nulls first), then role and text. A turn's first fault
    counts: blank; duplicate (same role and text as an earlier one); truncated (its last
    character ends no sentence). ``gaps`` are missing turn numbers. The repair keeps,
    reroles, deletes and inserts turns so that roles alternate; blank and duplicate
    turns go. ``audit`` holds the edits' initials. A null role or text counts as one
    space; rows without ``conv_id`` belong to no conversation; other columns are
    not read. An empty table gives an empty report.
    """
    numbered = stage(number_turns(turns))
    gaps = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    plans = stage(plan_repairs(numbered))
    digests = digest_turns(repaired_turns(numbered, plans))
    return (plans.join(gaps, "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", *_FAULTS[1:], "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
