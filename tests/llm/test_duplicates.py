"""Exact and near duplicates, compared with brute force. All texts are made up."""

import hashlib
import random
import re
from collections import defaultdict

import xxhash

from thermoscope.llm.exact import exact_duplicates, keep_one_copy
from thermoscope.llm.lines import remove_repeated_lines
from thermoscope.llm.simhash import keep_one_of_each, links, near_duplicates
from thermoscope.operators.components import components

SCHEMA = "doc_id long, text string, _row string, source string"
TEXTS = [None, "", " \t\n", "a b", "ab", "a  b", "ab ", "x" * 30, "x" * 29 + " x", "x" * 31, "Ab", "é" * 9, "é" * 9]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)


def test_exact_groups_match_brute_force(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for _, i in g}
    found = exact_duplicates(documents(spark, TEXTS), block_chars=4)  # up to eight blocks
    assert {tuple(r) for r in found.collect()} == expected
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_one_copy_stays_with_its_columns(spark):
    kept = keep_one_copy(spark, documents(spark, TEXTS), "")
    assert kept.columns == ["doc_id", "text", "_row", "source"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6, 8, 9, 10, 11]


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def smallest_reachable(prints, max_bits):
    label = dict.fromkeys(prints)
    for start in sorted(prints):
        if label[start] is None:
            todo = [start]
            while todo:
                node = todo.pop()
                if label[node] is None:
                    label[node] = start
                    todo += [n for n in prints if ((prints[n] ^ prints[node]) & (2**64 - 1)).bit_count() <= max_bits]
    return label


def test_fingerprints_and_components(spark):
    rng = random.Random(0)
    long = [rng.choice(["the", "Of", "rain", "été", "sun"]) + str(rng.randrange(50)) for _ in range(40_000)]
    texts = [*TEXTS, "one", "one two", "One  two\nthree four", "one two three four", " ".join(long), " ".join(long[1:])]
    found = near_duplicates(documents(spark, texts)).collect()
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints, 2)
    kept = keep_one_of_each(spark, documents(spark, texts), "")
    assert {r.doc_id for r in kept.collect()} == set(smallest_reachable(prints, 2).values())


def test_crowds_lose_no_link(spark):
    rng = random.Random(1)
    values = set()
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(60):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            values.add(value - (value >> 63 << 64))
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame(list(prints.items()), "node long, fingerprint long")
    for max_bits in (0, 1, 2):
        found = dict(map(tuple, components(links(table, max_bits, crowd=4)).collect()))
        assert {n: found.get(n, n) for n in prints} == smallest_reachable(prints, max_bits)


def test_repeated_runs_of_lines_go(spark):
    shared = "one\ntwo\nthree\nfour"
    texts = [f"a\n{shared}\nb", f"{shared}\nc", "x\none\ntwo\ny", None, "", f"d\n{shared}", "p\np\np\np\np\np"]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], "c", texts[2], None, "", "d", "p\np\np"]
    assert [rows[i].removed_lines for i in range(7)] == [0, 4, 0, 0, 0, 4, 3]
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_long_passages_go_however_few_lines_they_have(spark):
    def words(n, first):
        return " ".join(f"w{first + i}" for i in range(n))

    passage, pair, short = words(60, 0), words(30, 100) + "\n" + words(30, 200), words(49, 300)
    texts = [f"a\n{passage}\nb", f"c\n{passage}", f"d\n{pair}\ne", f"{pair}\nf", short, f"{short}\ng", passage]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(7)] == [texts[0], "c", texts[2], "f", texts[4], texts[5], ""]


def test_long_passages_go_from_inside_lines(spark):
    passage = [f"w{i}" for i in range(50)]
    broken = " ".join(passage[:20]) + "\n\n" + " ".join(passage[20:])
    texts = [f"a b {' '.join(passage)} c", f"d  e {' '.join(passage)} f  g\nh", f"i {broken} j", f"k {' '.join(passage[1:])} l"]
    rows = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "d  e f  g\nh", "i\nj", texts[3]]
    assert [rows[i].removed_lines for i in range(4)] == [0, 0, 1, 0]


def test_removed_words_match_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["ha " * 99 + "ha", "ho ho", "c d e f g h i j k l m n " * 3]
    seen, expected = {}, []
    for number, words in enumerate(map(str.split, texts)):
        gone = set()
        for i in range(len(words) - 11):
            first, place = seen.setdefault(tuple(words[i:i + 12]), (number, i))
            if (first, place) != (number, i):  # a text's own first occurrence stays whole
                gone |= set(range(max(i, place + 12) if first == number else i, i + 12))
        expected.append(" ".join(w for i, w in enumerate(words) if i not in gone))
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts), least_words=12).collect()}
    assert [rows[i] for i in range(63)] == expected and expected[60] == "ha " * 11 + "ha"


def test_braces_and_blanks_are_no_passage(spark):
    texts = ["def f():\n  {\n  }\n\n}\n}", "def g():\n  {\n  }\n\n}\n}"]
    assert sorted(r.text for r in remove_repeated_lines(documents(spark, texts)).collect()) == texts


def test_runs_go_though_their_parts_stood_earlier_elsewhere(spark):
    texts = [f"{i}\none\ntwo\n{i}" for i in range(5)] + [f"{i}\ntwo\nthree\n{i}" for i in range(5, 10)]
    texts += ["x\none\ntwo\nthree\ny", "z\none\ntwo\nthree\nw"]
    rows = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(12)] == [*texts[:11], "z\nw"]
