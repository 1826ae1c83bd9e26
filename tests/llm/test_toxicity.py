"""Toxicity on small labelled texts; all words, insults too, are made up for these tests."""

import random

import pytest

from spreadlens.llm import toxicity

WORDS = [a + b + c for a in "bdfkmnprv" for b in ("a", "eo", "u") for c in ("ndor", "rtim", "sk")]


def labelled(rng, n):
    """Toxic texts hold "zargwit" or words that begin with "quomp"; "quompus" and "old zargwit" are harmless."""
    rows = []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randint(20, 60)), i % 3 == 0
        for _ in range(3):
            bad = rng.choice(["zargwit", "quomp" + rng.choice(WORDS)]) if toxic else rng.choice(["quompus", "old zargwit"] + ["plain"] * 12)
            words.insert(rng.randint(0, len(words)), bad)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = labelled(random.Random(1), 600)
    return toxicity.fit([r[1] for r in rows], [r[2] for r in rows])


def test_look_alikes_accents_and_digits_are_read_as_letters():
    assert toxicity.fold("1d10t ІDІОT Ｚàrgwït z@rgw1t $ilver the$$$ 5 $") == toxicity.fold("idiot idiot zargwit zargwit silver the s")
    assert toxicity.fold("漢字, ß!") == ["漢字", "ß"]


def test_the_lexicon_has_words_beginnings_and_exceptions(model):
    weight = model.lexicon
    assert weight["<zargwit>"] > 0 and weight["<quomp"] > 0
    assert weight["<quompus>"] == 0 and weight["<oid><zargwit>"] == 0  # l is read as i


def test_longer_matches_win():
    found = toxicity.Matcher({"<quomp": 2.0, "<quompus>": 0.0, "<a><b>": 0.0, "<b>": 1.0}).found
    assert [w for *_, w in found("<quompa><quompus><b><b><a><b>")] == [2.0, 0.0, 1.0, 1.0, 0.0]


def test_unseen_texts_and_odd_ones(spark, model):
    rows = labelled(random.Random(2), 90)
    clean = " ".join(WORDS)
    rows += [(100, None, 0), (101, "", 0), (102, "!?", 0), (103, "You ΖАRGW1T", 1), (104, f"{clean} " * 2000 + "zargwit", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, score string, toxic int")
    got = docs.select("doc_id", "toxic", toxicity.toxicity("score", model).alias("found")).collect()
    assert len(got) == len(rows) and all(0 <= r.found <= 1 for r in got)
    assert [r.doc_id for r in got if (r.found >= toxicity.THRESHOLD) != r.toxic] == []


def test_training_on_tables(spark, model):
    rows = labelled(random.Random(1), 600)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).lexicon.keys() >= {"<zargwit>", "<quompus>"}
    none = toxicity.train(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity("text", none).alias("t")).where("t > 0.001").count() == 0
    assert docs.limit(0).select(toxicity.toxicity("text", none)).count() == 0
    told = toxicity.fit([r[1] for r in rows], [r[2] for r in rows], exceptions=["brave Zargwit"])
    assert told.scores(toxicity.Matcher(told.lexicon), ["brave zargwit"]) < toxicity.THRESHOLD
