"""Byte-level BPE encoding by proposal and check, and decoding.

Merging byte by byte is slow and rarely needed. A greedy longest match proposes
the tokens of each new word; a proposal is the true encoding exactly when every
pair of neighbours is what merging would leave side by side, which is looked up
for all pairs of a batch at once. Only words with a pair that fails are merged
step by step. Text is split into words, and special tokens are found, as the
tokenizer file states.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import small_batches

# The word pattern of byte-level tokenizers: contractions, then letters, digits
# or other signs with the space before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for texts whose characters all lie in the ranges below, where the
# letters are plain ranges: a faster pattern with equal results.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ƺ"
_PLAIN_WORDS = re.compile(
    rf" ?[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+"
)
_NOT_PLAIN = re.compile("[^\n -~¡-©«-±´¶-¸»¿-ƺ‐-‧]")
_APART = "\u0100"
MAX_WORDS = 150_000  # words that a worker remembers, and pairs of tokens
GROUP = 500_000  # characters encoded together


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with the content of a ``tokenizer.json`` of a byte-level BPE."""

    def __init__(self, spec: str):
        found = json.loads(spec)
        model, split = found["model"], found["pre_tokenizer"] or {}
        plain = not (found["normalizer"] or model.get("unk_token") or model.get("ignore_merges") or model.get("dropout"))
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not plain:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in found["added_tokens"]):
            raise ValueError("special tokens that take white space or whole words are not supported")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        self.size = 1 + max([*self.ids.values(), *special.values()])
        self.bytes = [b""] * self.size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in special.items())]:
            self.bytes[i] = token
        names = model["vocab"]
        self.merges: dict[int, int] = {}  # rank of a pair of ids, as one number
        self.merged: list[int] = []  # id that the pair of each rank becomes
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault(names[a] * self.size + names[b], rank)
            self.merged.append(names[a + b])
        self.no_merge = len(self.merged)
        self._longest = ahocorasick.Automaton()
        for token, i in self.ids.items():
            text = token.decode("latin-1")
            self._longest.add_word(text, i)
        self._longest.make_automaton()
        self._special = special
        self._split = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._words = regex.compile(WORDS)
        self._known: dict[str | int, bytes] = {}  # ids of words seen before, as 32-bit numbers
        self._pairs: dict[int, bool] = {}

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Exact encoding: merge the pair of lowest rank, the leftmost of equals, until none is left."""
        ids = [self.ids[word[i : i + 1]] for i in range(len(word))]
        if len(ids) > 64:
            return self._merge_long(ids)
        size, get, none = self.size, self.merges.get, self.no_merge
        ranks = [get(a * size + b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != none:
            i = ranks.index(rank)
            ids[i : i + 2] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] * size + ids[i], none)
            if i < len(ranks):
                ranks[i] = get(ids[i] * size + ids[i + 1], none)
        return tuple(ids)

    def _merge_long(self, ids: list[int]) -> tuple[int, ...]:
        """The same with a heap of candidate pairs, for words whose length would make a scan slow."""
        size, get = self.size, self.merges.get
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        pairs = ((get(a * size + b), i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])))
        heap = [p for p in pairs if p[0] is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (rank := get(ids[left] * size + ids[right])) is not None:
                    heapq.heappush(heap, (rank, left, ids[left], ids[right]))
        return tuple(i for i in ids if i >= 0)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by longest match from the left, and where each word's tokens end."""
        joined = b"".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # A character that no token holds keeps the matches within their words.
        text = _APART.join(w.decode("latin-1") for w in words)
        found = np.fromiter(chain.from_iterable(self._longest.iter_long(text)), np.int64).reshape(-1, 2)
        ends = np.searchsorted(found[:, 0], np.cumsum(sizes) + np.arange(len(words)), side="left")
        if sum(len(self.bytes[i]) for i in found[:, 1].tolist()) != len(joined):
            raise ValueError("the proposed tokens do not cover the words")
        return found[:, 1], ends

    def check(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For pairs of tokens: whether merging their joined bytes gives just the two."""
        pairs, where = np.unique(left.astype(np.int64) * self.size + right, return_inverse=True)
        known = self._pairs
        for code in set(pairs.tolist()).difference(known):
            a, b = divmod(code, self.size)
            known[code] = self.merge(self.bytes[a] + self.bytes[b]) == (a, b)
        return np.fromiter((known[c] for c in pairs.tolist()), bool, len(pairs))[where]

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and remember them."""
        if not words:
            return
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        flat, ends = self.propose(data)
        inner = np.ones(len(flat), bool)
        inner[ends - 1] = False  # a word's last token has no neighbour
        at = np.flatnonzero(inner)
        failing = at[~self.check(flat[at], flat[at + 1])]
        redo = set(np.searchsorted(ends, failing, side="right").tolist())
        redo.update(np.flatnonzero(np.diff(ends, prepend=0) == 1).tolist())  # no pair to check
        ids, start = flat.astype(np.int32).tobytes(), 0
        for i, (word, end) in enumerate(zip(words, (4 * ends).tolist())):
            self._known[word] = array("i", self.merge(data[i])).tobytes() if i in redo else ids[start:end]
            start = end

    def _pieces(self, text: str) -> Iterator[str | int]:
        """The text's words in order, with special tokens as their ids."""
        words = self._words if _NOT_PLAIN.search(text) else _PLAIN_WORDS
        at = 0
        for m in self._split.finditer(text) if self._split else ():
            yield from words.findall(text[at : m.start()])
            yield self._special[m[0]]
            at = m.end()
        yield from words.findall(text[at:] if at else text)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        split = [list(self._pieces(t)) if t else [] for t in texts]
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        if len(self._pairs) > MAX_WORDS:
            self._pairs.clear()
        new = set(chain.from_iterable(split)).difference(self._known)
        self._known.update({i: array("i", [i]).tobytes() for i in new if isinstance(i, int)})
        self._learn([w for w in new if isinstance(w, str)])
        known = self._known
        return [np.frombuffer(b"".join(map(known.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids) -> str:
        """Text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def read_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send the tokenizer file (a few megabytes) to every executor."""
    small_batches(spark)
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_CODECS: dict[int, Codec] = {}


def codec(spec: Broadcast) -> Codec:
    """This worker's codec for a tokenizer; it keeps what it knows of words between tasks."""
    key = hash(spec.value)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(spec.value)
    return _CODECS[key]


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """Texts in order, in groups of about ``GROUP`` characters."""
    group, held = [], 0
    for value in texts:
        group.append(text := value.as_py())
        held += len(text or "")
        if held >= GROUP:
            yield group
            group, held = [], 0
    if group:
        yield group


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode(text: Column, spec: Broadcast) -> Column:
    """Array of token ids of a text column; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for texts in batches:
            yield _lists([r for group in _groups(texts) for r in own.encode(group)])

    return ids(text)


def round_trip(text: Column, spec: Broadcast) -> Column:
    """Struct of a text's token ids and the text decoded from them, made in one pass."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for texts in batches:
            rows = [r for group in _groups(texts) for r in own.encode(group)]
            decoded = pa.array([own.decode(r) for r in rows], pa.string())
            yield pa.StructArray.from_arrays([_lists(rows), decoded], ["ids", "decoded"])

    return both(text)


def decode(ids: Column, spec: Broadcast) -> Column:
    """Text of a column of token id arrays; null gives null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(spec)
        for rows in batches:
            yield pa.array([None if not r.is_valid else own.decode(r.values.to_numpy()) for r in rows], pa.string())

    return text(ids)


def tokenize(documents: DataFrame, path: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of ``text`` in column ``name``."""
    return documents.withColumn(name, encode(F.col(text), read_tokenizer(documents.sparkSession, path)))
