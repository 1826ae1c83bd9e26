"""Spelling variants against a comparison of all pairs of words; the words are random letters made up for these tests."""

import random

import pytest

from spreadlens.llm import spelling
from spreadlens.llm.spelling import count_words, group_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "aéÿz"])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(letters)
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 8))): rng.choice([1, 2, 10, 10, 50, 300, 9000]) for _ in range(300)}
    form, near = {}, {w: [u for u in counts if one_letter_apart(u, w)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda u: (-counts[u], u), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = group_variants(spark.createDataFrame([*counts.items()], "word string, n long")).collect()
    assert sorted(map(tuple, got)) == sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_odd_words(spark):
    rows = [(None, 3), ("", 2), ("a", 1), ("lonely", 7)]
    table = spark.createDataFrame(rows, "word string, n long")
    assert {(r.word, r.form, r.root, r.n_near) for r in group_variants(table).collect()} == {
        (None, None, None, 0), ("", None, "", 0), ("a", None, "a", 0), ("lonely", None, "lonely", 0),
    }
    assert group_variants(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Été eté-straße2straße STRASSE", None, "", "漢eté字 İstraße", "x" * 100_000, "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {(r.word, r.n) for r in count_words(docs, min_length=3, min_count=2).collect()} == {("straße", 3), ("eté", 2), ("x" * 100_000, 2)}


def test_no_join_sends_its_words_through_the_driver(spark, monkeypatch):
    plans, cut = [], spelling.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(spelling, "cut_lineage", noted)
    found = group_variants(spark.createDataFrame([("letter", 90), ("leter", 5), ("lettre", 7)], "word string, n long"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
