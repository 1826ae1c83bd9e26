"""Toxicity of texts by a weighted lexicon, learned from labelled texts.

Texts are folded first, so that look-alike letters of other scripts, accents, and digits that
stand for letters are read as plain letters. An Aho-Corasick automaton then finds every entry
in one pass: words, beginnings of words, and exceptions, which are longer words and phrases
that take an entry's weight away. The weights found, taken per word of the text, give its score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spreadlens.llm.samples import labelled_texts, remainder

#: Labelled documents of each class that the lexicon is learned from.
SAMPLE = 1500
THRESHOLD = 0.3
#: How surprising an entry's share of toxic texts must be, as a log-likelihood ratio.
SURPRISE = 20.0
BEGINNINGS = range(4, 9)
#: Cyrillic, Greek and Armenian letters with the Latin letters that they look like, capitals first.
LOOK_ALIKES = (
    ("АВЕЅІЈКМНОРСТХУ", "ABESIJKMHOPCTXY"), ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("асԁеһіјкмопрԛгѕтуѵԝх", "acdehijkmonpqrstyvwx"), ("αβεηικνορτυχω", "abenikvoptuxw"), ("օսո", "oun"),
)
_DIGITS = str.maketrans("01345789l", "oieastbgi")  # l, 1 and i can't be told apart
_LETTERS = {ord(other): latin for others, latins in LOOK_ALIKES for other, latin in zip(others, latins, strict=True)}
_MARKS = re.compile("[̀-ͯ]+")
_SIGNS = re.compile(r"[@$](?=[^\W_]|[@$]+[^\W_])")
_WORDS = re.compile(r"[^\W_]+")


def fold(text: str) -> list[str]:
    """The words of a text in plain letters."""
    if not text.isascii():
        text = _MARKS.sub("", unicodedata.normalize("NFKD", text)).translate(_LETTERS)
    low = text.lower()
    if "$" in low or "@" in low:
        low = _SIGNS.sub(lambda sign: "a" if sign[0] == "@" else "s", low)
    return _WORDS.findall(low.translate(_DIGITS))


def _line(words: Iterable[str]) -> str:
    """Words as a string in which their bounds can be matched."""
    return f"<{'><'.join(words)}>"


def _entries(word: str) -> list[str]:
    """What a word can match: itself and its beginnings, from short to long."""
    return [f"<{word[:n]}" for n in BEGINNINGS if n < len(word)] + [f"<{word}>"]


def _surprise(bad: float, good: float, share: float) -> float:
    """Log-likelihood ratio of ``bad`` toxic and ``good`` clean texts where a ``share`` is toxic; below 0 if fewer are toxic."""
    n, share = bad + good, min(max(share, 1e-3), 1 - 1e-3)
    ratio = 2 * sum(seen * np.log(seen / (n * part)) for seen, part in ((bad, share), (good, 1 - share)) if seen)
    return ratio if bad > n * share else -ratio


class Matcher:
    """Finds the entries of a lexicon; of overlapping ones the first and longest counts."""

    def __init__(self, lexicon: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(entry, (len(entry), weight))
        self.automaton.add_word("\0", (1, 0.0))  # in no folded text; an automaton needs an entry
        self.automaton.make_automaton()

    def found(self, line: str) -> Iterator[tuple[int, int, float]]:
        """(start, end, weight) of each match, in order."""
        longest = {end + 1 - size: (end + 1, weight) for end, (size, weight) in self.automaton.iter(line)}
        upto = 0
        for start in sorted(longest):
            if start >= upto:
                end, weight = longest[start]
                upto = max(end - 1, start + 1)  # the closing bound may open the next match
                yield start, end, weight

    def measure(self, words: list[str]) -> tuple[float, float]:
        """The weight found per hundred words and the whole weight, on a log scale."""
        weight = sum(w for *_, w in self.found(_line(words)))
        return np.log1p(100 * weight / max(1, len(words))), np.log1p(weight)


def _shorter(entry: str) -> str:
    """The next shorter entry that matches wherever ``entry`` does, or nothing."""
    size = min(len(entry.rstrip(">")) - 2, BEGINNINGS[-1])
    return entry[: size + 1] if size >= BEGINNINGS[0] else ""


def learn_lexicon(texts: list[list[str]], toxic: list[bool]) -> dict[str, float]:
    """Entries with the log of how much more frequent they are in toxic texts (folded words); exceptions have 0.

    An entry is kept where its share of toxic texts differs clearly from that of the longest
    kept entry that begins it, or for the first one from the share among all texts. A beginning
    that toxic texts mostly continue in one way leaves its place to the longer entry.
    """
    n_bad, n_good = sum(toxic), len(texts) - sum(toxic)
    if not n_bad or not n_good:
        return {}
    words, entries = [set(t) for t in texts], {}
    for distinct, is_bad in zip(words, toxic):
        if is_bad:
            entries.update((w, _entries(w)) for w in distinct.difference(entries))
    bad = Counter(chain.from_iterable({e for w in distinct for e in entries[w]} for distinct, is_bad in zip(words, toxic) if is_bad))
    bad = {e: n for e, n in bad.items() if n > 3}
    entries = {w: [e for e in _entries(w) if e in bad] for w in set().union(*words)}
    good = Counter(chain.from_iterable({e for w in distinct for e in entries[w]} for distinct, is_bad in zip(words, toxic) if not is_bad))
    longer: dict[str, int] = {}
    for entry, n in bad.items():
        longer[_shorter(entry)] = max(n, longer.get(_shorter(entry), 0))
    shares, lexicon = {}, {}
    for entry in sorted(bad, key=lambda e: (len(e), e)):
        n, m = bad[entry], good[entry]
        within = next((entry[:size] for size in range(len(entry) - 1, 0, -1) if entry[:size] in shares), None)
        surprise = _surprise(n, m, shares[within] if within else n_bad / len(texts))
        if longer.get(entry, 0) < 0.9 * n and (surprise > SURPRISE or (within and surprise < -SURPRISE)):
            shares[entry] = (n + 0.5) / (n + m + 1)
            lexicon[entry] = max(0.0, float(np.log((n + 0.5) / (n_bad + 1)) - np.log((m + 0.5) / (n_good + 1))))
    return lexicon | _exceptions(texts, toxic, lexicon, shares)


def _exceptions(texts: list[list[str]], toxic: list[bool], lexicon: dict[str, float], shares: dict[str, float]) -> dict[str, float]:
    """Words that continue an entry, and phrases of two words with one, that are clearly less often found in toxic texts."""
    matcher, seen, inside, known = Matcher(lexicon), {True: Counter(), False: Counter()}, {}, {}
    for words, is_bad in zip(texts, toxic):
        for word in set(words).difference(known):
            line = _line([word])
            known[word] = next((line[start:end] for start, end, weight in matcher.found(line) if weight), None)
        hits = {w: known[w] for w in set(words) if known[w]}
        found = {_line([w]): entry for w, entry in hits.items() if entry != _line([w])}
        if hits:
            found |= {_line(pair): next(hits[w] for w in pair if w in hits) for pair in pairwise(words) if pair[0] in hits or pair[1] in hits}
        inside |= found
        seen[bool(is_bad)].update(found.keys())
    return {p: 0.0 for p, n in seen[False].items() if _surprise(seen[True][p], n, shares[inside[p]]) < -SURPRISE}


@dataclass
class Model:
    """A lexicon and how its measures of a text turn into a chance."""

    lexicon: dict[str, float]
    slopes: np.ndarray

    def scores(self, matcher: Matcher, texts: list[str | None]) -> np.ndarray:
        measures = np.array([(1.0, *matcher.measure(fold(t or ""))) for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-(measures @ self.slopes).clip(-30, 30)))


def _slopes(measures: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, slightly drawn to 0; each row stands for ``counts`` rows."""
    slopes, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(measures @ slopes).clip(-30, 30)))
        curve = (measures * (counts * p * (1 - p))[:, None]).T @ measures + ridge
        slopes = slopes + np.linalg.solve(curve, measures.T @ (counts * (toxic - p)) - ridge @ slopes)
    return slopes


def fit(texts: list[str], toxic: list[int], counts: list[float] | None = None, exceptions: Iterable[str] = ()) -> Model:
    """A model from labelled texts; ``counts`` tells how many texts each stands for, ``exceptions`` are harmless phrases.

    The chances are learned from measures by lexicons that have not seen the text. Without texts of both labels nothing is toxic.
    """
    y = np.array(toxic, float)
    if not 0 < y.sum() < len(y):
        return Model({}, np.array([-30.0, 0.0, 0.0]))
    measures, words, marked = np.ones((len(y), 3)), [fold(t) for t in texts], [bool(t) for t in toxic]
    for part in (0, 1):
        matcher = Matcher(learn_lexicon(words[1 - part :: 2], marked[1 - part :: 2]))
        measures[part::2, 1:] = [matcher.measure(w) for w in words[part::2]]
    harmless = {_line(phrase): 0.0 for phrase in map(fold, exceptions) if phrase}
    return Model(learn_lexicon(words, marked) | harmless, _slopes(measures, y, np.array(counts if counts else np.ones(len(y)))))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", each: int = SAMPLE, exceptions: Iterable[str] = ()
) -> Model:
    """A model from a bounded sample: about ``each`` whole texts of each label 0 and 1."""
    rows = sorted(set(labelled_texts(docs, labels, key, text, label, each)))
    return fit([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], exceptions)


def toxicity(text: str | Column, model: Model) -> Column:
    """Each text's chance, from 0 to 1, of being toxic; null texts are scored as empty ones."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(model.lexicon)
        for texts in batches:
            parts = [model.scores(matcher, texts.slice(at, 500).to_pylist()) for at in range(0, len(texts), 500)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]))

    return arrow_udf(of, "double").asNondeterministic()(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and class, learned from labels of three quarters of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(True))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
