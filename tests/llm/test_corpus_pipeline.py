"""Stages of the corpus pipeline on small made-up documents."""

import random

from corpus_pipeline import distinct_documents, distinct_lines, known_language, packed, run, unseen_by_benchmarks


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    rows = [(1, "some plain words", None), (2, "漢字", None), (3, "12 -- !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, known_language(spark, docs, "").collect())) == rows[:2]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = ("".join(f"{name}{i} " for i in range(30)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (3, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, distinct_documents(spark, docs, "").collect()), key=lambda r: r[1])
    assert got == [(None, a), (None, b), (7, c), (3, d)]


PASSAGE = "which of these made up words names the tallest of all invented towers"


def crawl(spark, folder):
    """Random words made up for this test, with copies, a repeated line, a benchmark passage and odd rows."""
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "nu") for b in ("ber", "dun", "fil", "gor", "hap")]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(6)) for _ in range(12)]
    texts += [texts[0], f"{texts[1]}\n{texts[2].splitlines()[0]}", f"{' '.join(rng.choices(words, k=30))} {PASSAGE.upper()}!", None, "", "12 -- 3"]
    docs = spark.createDataFrame([(i, t, "xx", "made") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", "kaber"), ("q3", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    docs = crawl(spark, scratch)
    lines = distinct_lines(spark, docs, scratch)
    assert lines.columns == docs.columns and lines.count() == docs.count()
    assert {r.doc_id for r in lines.where("text = ''").collect()} == {12, 13, 16}
    clean = unseen_by_benchmarks(spark, docs, scratch)
    assert clean.columns == docs.columns and {r.doc_id for r in docs.collect()} - {r.doc_id for r in clean.collect()} == {14}
    assert {r.doc_id for r in packed(spark, docs, scratch).collect()} == set(range(18))


def test_the_whole_run(spark, scratch):
    crawl(spark, scratch)
    rows = run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert kept >= set(range(12)) - {1} and kept.isdisjoint({14, 15, 16, 17}) and len(kept & {1, 13}) == 1
    assert all(r.length > 0 and r.offset + r.length <= 4096 for r in rows)
