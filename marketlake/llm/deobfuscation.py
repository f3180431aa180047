"""Restore disguised words by decoding a character lattice under a character model.

Writers hide words with look-alike characters (``1d10t``), letter spacing
(``i d i o t``, ``i.d.i.o.t``) and repetition (``idiooot``). Each suspicious
piece of text becomes a lattice: every character offers the letters it may
stand for, a separator may be kept or dropped, and a run of one letter may
stand for one or two. The Viterbi path under a letter trigram model of the
corpus is the restored text.
"""

from __future__ import annotations

import re

import numpy as np

# Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l",
}
SEPARATORS = " .-_*~"

# Symbols of the character model: 0 is anything but a letter, then a-z, then
# the letters U+00DF to U+00FF, then one symbol for every other letter.
SYMBOLS = 61
_OTHER = SYMBOLS - 1
_LOW = np.zeros(256, np.int64)
_LOW[97:123] = np.arange(1, 27)
_LOW[0xDF:0x100] = np.arange(27, 60)
_LOW[0xF7] = 0  # the division sign

# Worth decoding: single characters set apart, with punctuation around them or
# not; a word that mixes letters with look-alikes or separators or has a letter
# twice in a row; and a word of look-alikes only.
_EDGES = ".,;:?!\"'()[]"
_EDGE = f"[{re.escape(_EDGES)}]*"
_SIGN = r"(?:[^\W_]|[@$!|€£+])"
_SPACED = re.compile(rf"(?<!\S){_EDGE}({_SIGN}(?:\s+{_SIGN}){{2,}}){_EDGE}(?!\S)")
_MIXED = re.compile(r"[0-9@$!|€£+.\-_*~][^\W\d_]|([^\W\d_])\1|[^\W\d_][0-9@$|€£+]")
_SIGNS = re.compile(r"[0-9@$!|€£+][0-9@$!|€£+.\-_*~]+")
_DIGIT = re.compile(r"[0-9]")
_RUNS = re.compile(r"(.)\1*", re.S)


def symbol(char: str) -> int:
    """The character model's symbol of one lower-cased character."""
    code = ord(char)
    return int(_LOW[code]) if code < 256 else (_OTHER if char.isalpha() else 0)


def trigram_counts(texts, chunk: int = 1 << 19) -> np.ndarray:
    """Counts of the texts' letter trigrams, as a flat table of ``SYMBOLS`` cubed cells.

    Texts are counted in groups of about ``chunk`` characters; nulls count nothing.
    """
    total = np.zeros(SYMBOLS**3, np.int64)
    group, held = [], 0
    for text in [*texts, None]:
        if text:
            group.append(text)
            held += len(text)
        if group and (held >= chunk or text is None):
            joined = "  ".join(["", *group, ""]).lower()
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            low = _LOW[np.minimum(codes, 255)]
            low[codes > 255] = _OTHER
            total += np.bincount((low[:-2] * SYMBOLS + low[1:-1]) * SYMBOLS + low[2:], minlength=SYMBOLS**3)
            group, held = [], 0
    return total


class Restorer:
    """Decodes disguised pieces of text with trigram counts of a corpus."""

    # Log-probabilities of the channel: leaving a separator out, and writing
    # a doubled letter for a single one.
    DROP, DOUBLE = -1.0, -3.0

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
        pair, single = table.sum(0), table.sum((0, 1))
        letter = (single + 1) / (single.sum() + SYMBOLS)
        after_one = (pair + 5 * letter) / (pair.sum(1, keepdims=True) + 5)
        after_two = (table + 5 * after_one[None]) / (table.sum(2, keepdims=True) + 5)
        self._log = np.log(after_two).tolist()

    def restore(self, text: str) -> str:
        """The lower-cased text with disguised words replaced by their most likely reading."""
        text = _SPACED.sub(lambda m: self._viterbi(" ".join(m[1].split())), text.lower())
        return re.sub(r"\S+", lambda m: self.word(m[0]), text)

    def word(self, word: str) -> str:
        """Reading of one lower-cased word, without punctuation at its edges."""
        core = word.strip(_EDGES)
        if _MIXED.search(word):
            return self._viterbi(core)
        if _SIGNS.fullmatch(core):
            return self._viterbi(core, number=bool(_DIGIT.search(core)))
        return core

    def plain(self, word: str) -> str:
        """One lower-cased word as it is written, without punctuation at its edges."""
        return word.strip(_EDGES)

    def spaced(self, text: str) -> list[str]:
        """Readings of the lower-cased text's runs of single characters that stand apart."""
        return [self._viterbi(" ".join(m[1].split())) for m in _SPACED.finditer(text)]

    def _viterbi(self, piece: str, number: bool = False) -> str:
        """Best reading of a piece; paths are kept by their last two symbols.

        A piece that may be a number stays if the corpus has such signs more
        often than the letters they may stand for.
        """
        paths = {(0, 0): (0.0, None)}
        for run in _RUNS.finditer(piece):
            readings = self._readings(run[1], len(run[0]))
            nxt: dict = {}
            for (a, b), (score, trail) in paths.items():
                for letters, symbols, cost in readings:
                    x, y, s = a, b, score + cost
                    for z in symbols:
                        s += self._log[x][y][z]
                        x, y = y, z
                    if (x, y) not in nxt or s > nxt[x, y][0]:
                        nxt[x, y] = (s, (letters, trail))
            paths = nxt
        best, trail = max(
            ((s + self._log[x][y][0], t) for (x, y), (s, t) in paths.items()), key=lambda p: p[0]
        )
        if number and (len(piece) + 1) * self._log[0][0][0] >= best:
            return piece
        out = []
        while trail:
            out.append(trail[0])
            trail = trail[1]
        return "".join(reversed(out))

    def _readings(self, char: str, count: int) -> list[tuple[str, list[int], float]]:
        """(text, symbols, log-probability) of each reading of a character written ``count`` times."""
        if char in SEPARATORS:
            return [(" ", [0], 0.0), ("", [], self.DROP)]
        found = []
        for letter in LOOKALIKES.get(char, char):
            code = symbol(letter)
            if count == 1:
                found.append((letter, [code], 0.0))
            else:
                found.append((letter, [code], self.DOUBLE if count == 2 else 0.0))
                found.append((letter * 2, [code] * 2, 0.0))
        return found
