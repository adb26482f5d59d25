"""Quality, privacy, tokens, packing, mixing and preferences on small tables.
All texts, addresses and numbers are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from thermoscope.llm import mixing, packing, privacy, quality, sections
from thermoscope.llm.preferences import preference_pairs
from thermoscope.llm.tables import read_table
from thermoscope.llm.tokens import WordTokenizer, tokenizer_json
from pyspark.sql import functions as F

ODD_TEXTS = ["", " ", "  a  b ", "don't O'Neil's !'s a'b '' 'tis x's,y", "Σίσυφος ΟΔΟΣ", "été É", "a² ½ ①",
             "<|endoftext|> x<|endoftext|>y", "a\x1cb \x85 c d", "İstanbul ß ẞ", "12,345.6_7 a_b", "日本語 中文,字",
             "\n\na\nb\t c", "👍🏽 a👍b", "x" * 3000, "word " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_word_ids_equal_the_tokenizers():
    content = tokenizer_json()
    plain = Tokenizer.from_str(content)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]
    assert [ids.tolist() for ids in WordTokenizer(content).encode(ODD_TEXTS)] == expected
    rare = [f"a{chr(c)}b {chr(c)}" for c in range(0x21, 0x20000, 7) if not 0xD800 <= c < 0xE000]
    assert [ids.tolist() for ids in WordTokenizer(content).encode(rare)] == [
        e.ids for e in plain.encode_batch(rare, add_special_tokens=False)]
    forgetful = WordTokenizer(content, remember=1)
    assert [next(forgetful.encode([t])).tolist() for t in ODD_TEXTS] == expected


def test_pieces_rebuild_each_document(spark):
    content = tokenizer_json()
    plain = Tokenizer.from_str(content)
    pieces = packing.sequences(packing.binary_pieces(documents(spark, [*ODD_TEXTS, None]), content, 64)).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length & (p.length - 1) == 0 and p.length <= 64 and p.offset == 0 for p in pieces)
    for i, text in enumerate([*ODD_TEXTS, ""]):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert {p.doc_tokens for p in own} == {len(ids)}
    with pytest.raises(ValueError):
        packing.binary_pieces(documents(spark, []), content, 100)


def test_section_tokens_add_up(spark):
    ranks = sections.read_ranks()
    texts = ["one two\n\nthrée\nfour", "", None, "unbelievable"]
    rows = sections.section_tokens(documents(spark, texts), ranks).collect()
    for i in range(4):
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.tokens for r in own) == own[0].doc_tokens
    halves = sections.section_tokens(documents(spark, ["unbelievable"]), ranks,
                                     lambda t: [("a", 0, 1), ("b", 1, len(t))]).collect()
    assert halves[0].tokens == 1 and sum(r.tokens for r in halves) == halves[0].doc_tokens


def test_personal_spans_and_masks(spark):
    texts = ["a.b@c.de_x@d.e 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (555) 010-9999.", None, "é x@y.zz", "4111111111111112"]
    found = {r.doc_id: r for r in privacy.find_personal_data(documents(spark, texts)).withColumn(
        "clean", privacy.mask(F.col("text"), F.col("spans"))).collect()}
    assert [(s.kind, s.value) for s in found[0].spans] == [
        ("email", "a.b@c.de"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert found[0].clean == "[EMAIL][EMAIL] [IP] 999.1.1.1, [CARD], [PHONE]."
    assert found[1].text == "" and found[1].spans == [] and found[3].spans == []
    assert [(s.start, s.end) for s in found[2].spans] == [(2, 8)]


def test_words_that_reveal_a_value_are_masked(spark):
    fillers = ["red", "blue", "green", "grey", "black"]
    texts = [f"the {w} desk of Zoltan zoltan@mail.test and the {w} door" for w in fillers]
    texts += [f"the {w} desk and the other door" for w in fillers * 4]
    rows = privacy.find_personal_data(documents(spark, texts)).where("doc_id < 5").collect()
    assert {s.value for r in rows for s in r.spans} == {"Zoltan", "zoltan@mail.test"}


def test_names_seen_with_a_value_once_or_twice_are_masked(spark):
    others = [" ".join(f"{a}{b}{c}" for c in "uvwxyz") for a in ("ka", "lo", "mi") for b in "bcdfghjklmnp"]
    texts = [f"{others[0]} Zoltan {others[1]} +1 (555) 010-9999 {others[2]}",
             f"{others[3]} Zoltan {others[4]} +1 (555) 010-9999 {others[5]}",
             f"{others[6]} Ottilie {others[7]} ottilie.b@mail.test {others[8]}", *others]
    rows = privacy.find_personal_data(documents(spark, texts)).collect()
    assert {(r.doc_id, s.value) for r in rows for s in r.spans if s.kind == "word"} == {
        (0, "Zoltan"), (1, "Zoltan"), (2, "Ottilie")}


def test_names_far_from_a_value_are_masked(spark):
    fillers = [" ".join(f"{a}{b}{c}" for b in "bcdfg" for c in "uvwxyz") for a in ("ka", "lo", "mi", "nu")]
    texts = [f"Zoltan\n{f}\nzoe@mail.test" for f in fillers] + fillers * 5
    rows = privacy.find_personal_data(documents(spark, texts)).collect()
    assert {(r.doc_id, s.value) for r in rows for s in r.spans if s.kind == "word"} == {(i, "Zoltan") for i in range(4)}


def test_long_runs_take_no_longer_than_their_length(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1." * 100_000, "a." * 100_000 + "@"]
    assert privacy.find_personal_data(documents(spark, texts)).where("size(spans) > 0").count() <= 1


def spans_by_hand(text):
    """The pattern matches of a text as ``kind:start:end``, found with Python's ``re``."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15)}
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in checks.items()
            for m in re.finditer(pattern, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_pattern_matches_equal_a_plain_search(spark):
    # Random characters made up for the test, with numbers that pass the card check among them.
    draw = random.Random(5)
    pieces = [*"0123456789 .-+()@aé\n", "4111 1111 1111 1111", "1.2.3.4", "+49 30 1234567", "a.b@c.de", "0" * 16, "\U0001F600"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(3000)]
    found = documents(spark, texts).select("doc_id", privacy.personal_spans(F.col("text")).alias("spans")).collect()
    assert sum(len(r.spans) for r in found) > 1000
    for row in found:
        assert [f"{s.kind}:{s.start}:{s.end}" for s in row.spans] == spans_by_hand(texts[row.doc_id]), texts[row.doc_id]


def test_many_matches_in_one_text(spark):
    texts = ["1.2.3.4, 12345\n" * 100_000]
    spans = documents(spark, texts).select(privacy.personal_spans(F.col("text")).alias("spans"))
    last = spans.select(F.size("spans").alias("n"), F.element_at("spans", -1).alias("last")).first()
    assert (last.n, last["last"].start) == (100_000, 15 * 99_999)


def test_held_out_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = quality.score_documents(spark, data_dir).where("held_out").join(read_table(spark, data_dir, "labels"), "doc_id")
    right, good = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                             F.avg(F.when(F.col("quality") == 1, F.col("predicted")))).first()
    assert right > 0.95 and good > 0.97


def test_quality_without_labels(spark):
    texts = documents(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality_model(texts, none)
    assert [r[0] for r in texts.select(model.score(F.col("text"))).collect()] == [0.5, 0.5]


def test_copies_follow_the_rates(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "IF(id < 15000, 'big', IF(id < 19000, 'small', NULL)) AS source",
                                          "1 AS rate", "2 AS _copy")
    rates = mixing.repetition_rates(rows, {"big": 1, "small": 3})
    mixed = mixing.replicate(rows, rates)
    assert mixed.columns == rows.columns
    counts = Counter(r.source for r in mixed.collect())
    assert abs(counts["big"] - 5000) < 300 and abs(counts["small"] - 15000) < 500 and None not in counts
    per_document = Counter(mixed.where("source = 'small'").groupBy("doc_id").count().toPandas()["count"])
    assert abs(per_document[4] / 4000 - 0.1936) < 0.03  # a Poisson distribution with mean 3.75
    assert mixing.mix_sources(rows.where("false")).count() == 0


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string"
    start = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", None), (3, 0, "user", "only here")]
    chosen = spark.createDataFrame([*start, (1, 1, "assistant", "good"), (1, 2, "user", "ok")], schema)
    rejected = spark.createDataFrame([*start[:3], (1, 1, "assistant", "bad")], schema)
    rows = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [rows[1].chosen[s.start:s.end] for s in rows[1].chosen_spans] == ["good<|im_end|>"]
    assert [rows[1].rejected[s.start:s.end] for s in rows[1].rejected_spans] == ["bad<|im_end|>"]
    assert (rows[2].prompt_turns, rows[2].chosen, rows[2].rejected_spans) == (1, "", [])
