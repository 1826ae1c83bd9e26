"""Training-text operators against plain versions that compare everything, on random rows made up for these tests."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spreadlens.llm import language_id
from spreadlens.llm.decontamination import FOLD, find_contamination
from spreadlens.llm.line_dedup import dedup_lines
from spreadlens.llm.revisits import resolve_revisits
from spreadlens.llm.simhash import fingerprint


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("seed", range(3))
def test_lines_equal_a_comparison_with_all_earlier_lines(spark, seed):
    rng = random.Random(seed)
    texts = ["\n".join(" ".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(rng.randint(1, 5))) for _ in range(25)] + [None, ""]
    earlier, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            gone = any(w == words or (min(len(w), len(words)) >= 5 and one_word_apart(w, words)) for w in earlier) if words else False
            kept += [] if gone else [line]
            earlier += [words] if words else []
        want[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == want


def test_fingerprint_bits_are_majorities(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["A", "bb", "Cé", "d"], k=rng.randint(0, 12))) for _ in range(40)] + [None, "one two"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").select("doc_id", fingerprint("text").alias("bits")).collect()
    for row in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[row.doc_id] or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert row.bits % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("length", [2, 3])
def test_benchmark_hits_equal_a_search_at_every_word(spark, length):
    rng = random.Random(length)

    def text(most):
        return "".join(rng.choice(["x", "Y", "zé"]) + rng.choice([" ", ", ", "-"]) for _ in range(rng.randint(0, most)))

    docs, items = [text(30) for _ in range(40)] + [None], [text(5) for _ in range(6)] + [None]
    split = [[(t or "").encode().translate(FOLD).split() for t in part] for part in (docs, items)]
    got = find_contamination(
        spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"), spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string"), length=length,
    ).collect()
    for row in got:
        words, hits, found = split[0][row.doc_id], set(), set()
        for i, item in enumerate(split[1]):
            for window in [item[k : k + length] for k in range(max(1, len(item) - length + 1))] if item else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hits |= set(range(at, at + len(window)))
                        found.add(str(i))
        assert (row.contamination.n_words, row.contamination.hits, row.contamination["items"]) == (len(words), sorted(hits), sorted(found))


def test_forward_backward_equals_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    model = language_id.Model(["a", "b", "c"], rng.normal(0, 1, (language_id.BUCKETS + 1, 3)).astype(np.float32), rng.normal(0, 1, (3, 3)))
    model.weights[-1] = 0
    texts = ["uno dos tres", "uno", "dos 12 uno tres", "", "tres tres"]
    got = language_id.Labeller(model).shares(texts)
    for text, shares in zip(texts, got):
        words, want, whole = text.split(), np.zeros(3), 0.0
        for labels in np.ndindex(*[3] * len(words)) if words else ():
            score = sum(model.weights[language_id.features(w) or [language_id.BUCKETS]][:, y].sum() for w, y in zip(words, labels))
            weight = np.exp(score + sum(model.moves[a, b] for a, b in zip(labels, labels[1:])))
            whole += weight
            for word, y in zip(words, labels):
                want[y] += weight * word.isalpha()
        assert shares == pytest.approx(want / max(whole, 1e-9), rel=1e-3, abs=1e-4)


def test_revisits_equal_a_search_through_all_responses(spark):
    rng, start = random.Random(4), datetime(2026, 1, 1)
    rows = []
    for i in range(300):
        headers = {"ETag": rng.choice(["1", "2"])} if rng.random() < 0.6 else {"last-modified": rng.choice(["x", "y"])} if rng.random() < 0.7 else {}
        rows.append((i, rng.choice(["response", "revisit", "revisit"]), rng.choice(["http://a/", "https://a", "http://b/?q"]), start + timedelta(hours=rng.randrange(60)), headers))
    want = {}
    for i, kind, url, time, headers in rows:
        if kind == "revisit":
            page = url.split("//")[1].rstrip("/")
            full = [(t, j, {k.lower(): v for k, v in h.items()}) for j, k, u, t, h in rows if k == "response" and u.split("//")[1].rstrip("/") == page and t < time]
            own = {k.lower(): v for k, v in headers.items()}
            latest = max(full, key=lambda r: r[:2]) if full else None
            name = next((n for n in ("etag", "last-modified") if n in own), None)
            state = "missing" if latest is None else "unchecked" if name is None else "resolved" if latest[2].get(name) == own[name] else "changed"
            want[i] = (state, latest[1] if state == "resolved" else None)
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at timestamp, headers map<string, string>")
    assert {r.record_id: (r.state, r.response_id) for r in resolve_revisits(records).collect()} == want
