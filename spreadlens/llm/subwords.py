"""Token ids of a word-level BPE vocabulary, remembered by word.

The vocabulary's split pattern never joins text across white space, so a text's ids are
those of its words in order, and frequent words need the tokenizer only once.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from spreadlens.llm.remembered import Remembered

VOCABULARY = "word_bpe_49k.json"
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds:
    """Little-endian unsigned 32-bit ids of words; ``vocabulary`` is the tokenizer's JSON text."""

    def __init__(self, vocabulary: str, remember: int = 500_000):
        self.tokenizer, self.letters = Tokenizer.from_str(vocabulary), _byte_letters()
        self.parts, self.words = Remembered(self._part, remember), Remembered(self._word, remember)

    def pieces(self, part: str, kind: str = "I") -> bytes:
        """Ids of a string that is merged as one, as numbers of the array type ``kind``."""
        plain = part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(self.letters)
        return array(kind, [t.id for t in self.tokenizer.model.tokenize(plain)]).tobytes()

    def _part(self, part: str) -> bytes:
        return self.pieces(part)

    def _word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if "<|" in word:  # may name a special token
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        low = word if word.isascii() else unicodedata.normalize("NFC", word)
        low = "".join(map(str.lower, low)) if "Σ" in low else low.lower()  # each letter by itself
        if low[:-1].isalpha() and low[-1] in ".,":
            return self.parts[low[:-1]] + self.parts[low[-1]]
        return b"".join(map(self.parts.__getitem__, (low,) if low.isalpha() else _PARTS.findall(low)))

    def text(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@lru_cache(1)
def word_ids(vocabulary: str) -> WordIds:
    """The ids of one vocabulary, remembered for as long as the Python worker lives."""
    return WordIds(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or else the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()
