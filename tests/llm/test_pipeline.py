"""The whole pipeline on a few texts made up for the test."""

import random

import corpus_pipeline
from thermoscope.llm.tokens import WordTokenizer, tokenizer_json

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def test_pipeline_keeps_good_documents_once(spark, tmp_path):
    draw = random.Random(8)
    words = [a + b + c for a in ("ka", "lo", "mi", "su") for b in ("ra", "ne", "to") for c in ("n", "s", "l", "")]
    good = [" ".join(draw.choices(words, k=80)) + "." for _ in range(60)]
    bad = ["$$ %% " * 20 + str(draw.random()) * 8 for _ in range(60)]
    texts = [*good, *bad, good[0], good[0] + " ", good[1], None, ""]
    rows = [(i, text, "en", draw.choice(["a", "b", None]), None) for i, text in enumerate(texts)]
    labels = [(i, int(i < 60), 0) for i in range(120)]
    for name, full in (("full", True), ("empty", False)):
        spark.createDataFrame(rows if full else [], DOCUMENTS).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame(labels if full else [], "doc_id long, quality int, toxic int").write.parquet(
            str(tmp_path / name / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    kept = {p.doc_id for p in pieces}
    assert not kept & set(range(60, 120)) and len(kept & set(range(60))) > 25
    assert len(kept & {0, 120, 121}) <= 1 and len(kept & {1, 122}) <= 1 and len(kept & {123, 124}) <= 1
    ids = dict(zip(range(len(texts)), WordTokenizer(tokenizer_json()).encode([t or "" for t in texts])))
    assert all(p.doc_tokens == len(ids[p.doc_id]) + 1 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
