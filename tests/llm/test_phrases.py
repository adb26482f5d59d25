"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter

from thermoscope.llm.phrases import collocations, count_phrases

SCHEMA = "lang string, text string, phrase int"


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    likely = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    for (lang, *words), a in likely.items():
        score, _, left, right = min((2000000 * a // (l + r), k, l, r) for k in range(1, len(words)) for l, r in [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])])
        if not any(p[0] == lang and len(p) > len(words) + 1 and 100 * n >= 80 * a
                   and any(list(p[i:i + len(words)]) == words for i in range(1, len(p))) for p, n in likely.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["New", "york", "city", "é", "日本", "of", "the", "a", "a", "a.", "b,", "x\ty", "rare"]
    rows = [(draw.choice(["en", "en", "fr", None]), draw.choice(["  ", "\n"]).join(
        " ".join(draw.choices(words, range(len(words), 0, -1), k=12)) for _ in range(5)), 1) for _ in range(60)]
    rows += [("de", "", 1), ("de", None, 1), ("xx", "a a a a a a a a a", 1), ("en", "new york city hall " * 20, 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in collocations(frame, 5, 40).collect()} == expected(rows, 5, 40)
    assert collocations(frame.where("false")).count() == 0


def test_groups_do_not_change_counts(spark):
    rows = [("en", "one two three four five six one two three " * 10, i) for i in range(10)]
    frame = spark.createDataFrame(rows, SCHEMA)
    once, many = ({tuple(r) for r in count_phrases(frame, 5, size)[1].collect()} for size in (1_000_000, 30))
    assert once == many and len(once) > 20
