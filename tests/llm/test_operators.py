"""Training-text operators against brute-force versions on small made-up rows.

The texts are random words made up for these tests, with nulls, empty texts, repeated
rows and columns whose names clash with those of results.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadlens.llm import fingerprints, language_id, quality
from spreadlens.llm.components import components
from spreadlens.llm.decontamination import find_contamination
from spreadlens.llm.line_dedup import dedup_lines
from spreadlens.llm.packing import Places, pack_documents, plan
from spreadlens.llm.revisits import canonical_url, resolve_revisits
from spreadlens.llm.simhash import near_duplicates, near_links, within
from spreadlens.llm.substring_dedup import COVER, PERIOD, dedup_passages

SCHEMA = "doc_id long, text string, row string, hash int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = [a + b for a in "bdfklmnprst" for b in ("a", "eo", "iu", "onk")]
    shared = " ".join(rng.choices(words, k=40))
    out = [None, "", " \n ", "one", "Ünïcode ﬁne 漢字 <|endoftext|>", shared, shared, f"x {shared} y"]
    out += ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))) for _ in range(40)]
    return out + [t.replace("a", "a ", 1) for t in out[-10:]] + ["a " * 3000 + shared]


def test_lines_one_edit_apart_go_and_the_first_stays(spark):
    rows = ["a b c d e f\nhead\nx y z w v u", "A b  c d e f\nx y z Q v u\nnew line of six words here", "new line of words here\nb a c d e f\nhead", None, "", "a b c d e f g"]
    got = {r.doc_id: (r.text, r.n) for r in dedup_lines(table(spark, rows), removed="n").collect()}
    assert got == {
        0: (rows[0], 0), 1: ("new line of six words here", 2), 2: ("b a c d e f", 2), 3: (None, 0), 4: ("", 0), 5: ("", 1),
    }
    assert dedup_lines(table(spark, rows).limit(0)).count() == 0
    assert dedup_lines(table(spark, rows)).columns == ["doc_id", "text", "row", "hash"]


def test_short_lines_go_only_as_exact_repeats(spark):
    rows = ["All rights reserved.\n\nhome", "all  rights reserved. \n\n \nall rights", "home\nHome page\nhome", "one two three four five\none two three four"]
    got = {r.doc_id: (r.text, r.n) for r in dedup_lines(table(spark, rows), removed="n").collect()}
    assert got == {0: (rows[0], 0), 1: ("\n \nall rights", 1), 2: ("Home page", 2), 3: (rows[3], 0)}


def test_passages_match_a_count_of_all_windows(spark, texts):
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in dedup_passages(table(spark, texts)).collect()}
    for i, w in enumerate(split):
        gone = {k for s in range(len(w) - 34) if seen[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_bit_planes_count_distances():
    rng = random.Random(1)
    rows = [rng.getrandbits(64) for _ in range(30)]
    rows += [r ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ rng.choice([0, 1 << 9]) for r in rows]
    planes = [sum((r >> b & 1) << i for i, r in enumerate(rows)) for b in range(64)]
    for distance in range(5):
        near = within(planes, 30, (1 << 30) - 1, distance)
        assert [near >> i & 1 for i in range(30)] == [int((rows[i] ^ rows[i + 30]).bit_count() <= distance) for i in range(30)]


@pytest.mark.parametrize("piece", [7, 2048])
def test_near_links_join_what_all_pairs_join(spark, piece):
    rng = random.Random(2)
    prints = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(200):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    prints = sorted(set(prints))
    root = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 2 and root[p] != root[q]:
                low, high = sorted((root[p], root[q]))
                root = {k: low if v == high else v for k, v in root.items()}
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), piece=piece)
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert {p: got.get(p, p) for p in prints} == root


def test_near_duplicates_of_odd_rows(spark, texts):
    got = near_duplicates(table(spark, texts).union(table(spark, texts[:1]))).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(texts) + 1
    assert by_id[0].fingerprint == by_id[1].fingerprint == 0 and by_id[2].component_id == 0
    assert by_id[5].component_id == by_id[6].component_id
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 50_000])
def test_benchmark_passages_and_their_places(spark, block):
    item = "One, two three; four FIVE six seven eight nine ten eleven"
    docs = table(spark, ["Été: " + item.upper().replace(" ", " - ") + "!", "three four five", "short ITEM. here", None, ""])
    bench = spark.createDataFrame([("q1", item), ("q2", "short item"), ("q3", None), (None, "  ")], "item_id string, text string")
    got = {r.doc_id: r.hash for r in find_contamination(docs, bench, block=block, into="hash").collect()}
    assert got[0]["items"] == ["q1"] and got[0]["hits"] == list(range(1, 12)) and got[0]["n_words"] == 12
    (span,) = got[0]["spans"]
    text = docs.first().text
    assert text[span["start"] : span["end"]].startswith("ONE,") and text[span["start"] : span["end"]].endswith("ELEVEN")
    assert got[1]["hits"] == [] and got[2]["items"] == ["q2"] and got[3]["n_words"] == 0
    assert find_contamination(docs, bench.limit(0)).where("size(contamination.hits) > 0").count() == 0


def test_packing_is_gapless_and_ids_match_the_tokenizer(spark, texts):
    import os
    import zlib

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(table(spark, texts)).collect()
    ends, spots = Counter(), {}
    for r in rows:
        ids = np.array([*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")[r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32 and r.start == 4096 * r.piece
        ends[r.sequence_id] += r.length
        spots[r.sequence_id, r.offset] = r.length
    assert max(ends.values()) <= 4096
    for sequence, total in ends.items():
        at = 0
        while at < total:
            at += spots[sequence, at]
    assert pack_documents(table(spark, texts).limit(0)).count() == 0


def test_plan_needs_no_more_than_plain_best_fit():
    rng = np.random.default_rng(0)
    for top in (40, 100):
        count = np.bincount(rng.integers(1, top + 1, 500), minlength=101)
        plain = Places(count)
        plain.best_fit()
        made = plan(count)
        assert not made.left.any() and made.sequences <= plain.sequences


def test_window_entropy_and_likeness():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 110, 500).astype(np.uint8)
    for i, h in enumerate(fingerprints.window_entropy(data)):
        share = np.bincount(data[i : i + 64]) / 64
        assert h == pytest.approx(-(share[share > 0] * np.log2(share[share > 0])).sum())
    text = " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(900))
    other = text[: len(text) // 2] + text[: len(text) // 2][::-1]
    same, half, none, empty = fingerprints.digests([text, other, text[::-1], None])
    assert fingerprints.likeness(same, same) == 1.0 and 0.3 < fingerprints.likeness(same, half) < 0.9
    assert fingerprints.likeness(same, none) < 0.2 and fingerprints.likeness(empty, same) == 0 and fingerprints.likeness(empty, empty) == 1


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = np.random.default_rng(9).integers(97, 123, 9_000).astype(np.uint8)
    data, bounds = np.append(text, np.zeros(fingerprints.AROUND, np.uint8)), (np.array([0]), np.array([len(text)]))
    whole = fingerprints._features(data, *bounds)[0]
    monkeypatch.setattr(fingerprints, "BLOCK", 1000)
    assert fingerprints._all_features(data, *bounds)[0].tolist() == whole.tolist() and len(whole) > 100


def test_fingerprint_columns(spark, texts):
    made = table(spark, texts).withColumn("hash", fingerprints.fingerprint("text"))
    got = made.select("doc_id", "hash", fingerprints.fingerprint_likeness("hash", "hash").alias("same")).collect()
    assert {r.same for r in got} == {1.0} and got[0].hash == "" and got[5].hash == got[6].hash != got[3].hash


def test_revisits(spark):
    records = spark.sql("""
        select * from values
        (1, 'response', 'http://www.A.org:80/x/?b=2&a=1&utm_source=z#t', timestamp'2026-01-01', map('ETag', '"1"', 'Content-Type', 'text/html', 'Age', '0')),
        (2, 'revisit', 'https://a.org/x?a=1&b=2', timestamp'2026-01-02', map('etag', 'W/"1"', 'Age', '9', 'AGE', '10', 'Content-Type', 'x')),
        (3, 'response', 'https://a.org/x?a=1&b=2', timestamp'2026-01-03', map('etag', '"2"')),
        (4, 'revisit', 'https://a.org/x?a=1&b=2', timestamp'2026-01-04', map('etag', '"1"')),
        (5, 'revisit', 'https://a.org/x?a=1&b=2', timestamp'2026-01-01', map('etag', '"1"')),
        (6, 'revisit', 'https://a.org/x?a=1&b=2', timestamp'2026-01-05', null),
        (7, 'revisit', null, null, null), (8, 'request', 'https://a.org/x', timestamp'2026-01-05', null)
        as t(record_id, record_type, url, captured_at, headers)""")
    got = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert {k: (r.state, r.response_id) for k, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("unchecked", None), 7: ("missing", None),
    }
    assert got[2].headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "10"}
    assert records.select(canonical_url(F.col("url"))).first()[0] == "a.org/x?a=1&b=2"
    assert resolve_revisits(records.limit(0)).count() == 0


def made_up(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_of_switched_text(spark):
    rng = random.Random(5)
    kinds = {"aa": "abcdefgh", "zz": "stuvwxyz"}
    learn = [(made_up(rng, letters, 60), name) for name, letters in kinds.items() for _ in range(40)]
    model = language_id.fit(*zip(*learn))
    mixed = f"{made_up(rng, 'abcdefgh', 30)} {made_up(rng, 'stuvwxyz', 10)}"
    rows = table(spark, [mixed, made_up(rng, "stuvwxyz", 5), None, "12 -- !", ""])
    got = [r.found for r in rows.select(language_id.language("text", model).alias("found")).collect()]
    assert [g.lang for g in got] == ["aa", "zz", "und", "und", "und"]
    assert got[0].shares["aa"] == pytest.approx(0.75, abs=0.05)
    empty = language_id.train(rows.withColumn("lang", F.lit(None).cast("string")))
    assert rows.select(language_id.language("text", empty)["lang"]).distinct().collect() == [("und",)]


def test_quality_scores_equal_all_pairs_and_learn(spark):
    rng = random.Random(6)
    texts = [made_up(rng, "abcdef", 40) for _ in range(60)] + [made_up(rng, "abcdef", 40).upper() for _ in range(60)]
    model = quality.fit(texts[::2], [1] * 30 + [0] * 30)
    scores = model.scores(quality.read(texts[1::2], quality.buckets()))
    assert scores[:30].min() > 0.5 > scores[30:].max()
    text = "aa bb aa C!"
    words = text.lower().encode().split()
    parts = [(model.words[quality.buckets()[w]], 1 / 4) for w in words] + [*zip(model.stats, quality.structure(text.encode(), 4))]
    value = sum(v[0] * x for v, x in parts) + sum(v[1:] @ u[1:] * x * y for i, (v, x) in enumerate(parts) for u, y in parts[:i])
    assert model.forward(quality.read([text], quality.buckets()))[0][0] == pytest.approx(value)
    labels = spark.createDataFrame([(0, None)], "doc_id long, quality int")
    blank = quality.train(table(spark, texts[:1]), labels)
    assert 0 <= table(spark, [None, ""]).select(quality.quality("text", blank).alias("q")).first().q <= 1
