"""Document fingerprints from closed syncmers.

A piece of ``K`` characters is an anchor if the smallest hash of the shorter
pieces inside it lies at its first or last place. That depends on the piece
alone, so a passage has the same anchors wherever it stands, and an edit moves
only the anchors it touches. A fingerprint keeps the smallest anchor hash in
each of a fixed number of bins; the share of equal bins estimates how much of
two texts is common. Anchors that two texts share, with their positions, tell
where: each is extended to the whole passage around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

K, INNER = 20, 8  # characters of an anchor and of the pieces inside it
BINS = 128
_EMPTY = 0xFFFF
_STRIDE = 1 << 18  # characters hashed at once
_FACTOR = 0x9E3779B97F4A7C15


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread neighbouring values over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _piece_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` codes: runs of doubling lengths are joined."""
    out, done, power, span, width = None, 0, _FACTOR, codes, 1
    while True:
        if size & width:
            rest = span[done : done + len(codes) - size + 1]
            out = rest.copy() if out is None else out * np.uint64(power) + rest
            done += width
        width *= 2
        if width > size:
            return _scramble(out)
        span = span[: -(width // 2)] * np.uint64(power) + span[width // 2 :]
        power = power * power % (1 << 64)


def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's closed syncmers.

    A text shorter than ``K`` is one anchor; a null or empty text has none.
    """
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) < K:
        codes = np.concatenate([codes, np.zeros(K - len(codes), codes.dtype)])
        return np.zeros(1, np.int64), _piece_hashes(_scramble(codes.astype(np.uint64)), K)
    found = []
    for at in range(0, len(codes) - K + 1, _STRIDE):
        part = _scramble(codes[at : at + _STRIDE + K - 1].astype(np.uint64))
        inner = _piece_hashes(part, INNER)
        many = K - INNER + 1
        # Smallest of each ``many`` neighbours, from minima over doubling spans.
        least, span = inner, 1
        while 2 * span <= many:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        count = len(part) - K + 1
        least = np.minimum(least[:count], least[many - span : many - span + count])
        chosen = np.flatnonzero((inner[:count] == least) | (inner[many - 1 : many - 1 + count] == least))
        found.append((chosen + at, _piece_hashes(part, K)[chosen]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each of ``BINS`` bins, as 16-bit numbers; empty bins are 65535."""
    least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (hashes % np.uint64(BINS)).astype(np.int64), hashes)
    values = (_scramble(least) % np.uint64(_EMPTY)).astype(np.uint16)
    values[least == np.iinfo(np.uint64).max] = _EMPTY
    return values


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text as hexadecimal digits, four for each bin."""
    return sketch(anchors(text)[1]).astype(">u2").tobytes().hex()


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many codes two arrays have in common from their start."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        end = min(at + step, n)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return n


def _anchored(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4"), *anchors(text)


def _passages(left: tuple, right: tuple) -> list[tuple[int, int, int]]:
    """Start and end in the left text, and start in the right one, of the passages that both hold."""
    (codes, places, hashes), (others, at, keys) = left, right
    order = np.argsort(keys, kind="stable")
    first = np.searchsorted(keys[order], hashes)
    many = np.searchsorted(keys[order], hashes, "right") - first
    hits = np.flatnonzero(many)
    found, free = [], np.ones(len(places), bool)
    # Anchors with one place in the right text come first: they settle the offset of repeated ones around them.
    for i in hits[np.argsort(many[hits], kind="stable")].tolist():
        if not free[i]:
            continue
        p, q = int(places[i]), int(at[order[first[i]]])
        ahead = _agree(codes[p:], others[q:])
        if ahead < min(K, len(codes)):
            continue
        back = _agree(codes[:p][::-1], others[:q][::-1])
        found.append((p - back, p + ahead, q - back))
        free[np.searchsorted(places, p - back) : np.searchsorted(places, p + ahead - K, "right")] = False
    return sorted(found)


def passages(left: str | None, right: str | None) -> list[tuple[int, int, int]]:
    """Start and end in the left text, and start in the right one, of each passage that both hold.

    Passages are as long as the texts agree, and have at least one anchor. One
    that the right text repeats is given at one of its places.
    """
    return _passages(_anchored(left), _anchored(right))


def shared(left: Column, *right: Column) -> Column:
    """For each text on the right, an array of the ``passages`` (start, end, other) it shares with the left one."""

    @F.pandas_udf("array<array<struct<start:long,end:long,other:long>>>")
    def found(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            out = []
            for text, *others in zip(*columns):
                own = _anchored(text)
                rows = [_passages(own, _anchored(o)) for o in others]
                out.append([[dict(zip(("start", "end", "other"), s)) for s in r] for r in rows])
            yield pd.Series(out, dtype=object)

    return found(left, *right)


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text; null and empty texts have one without anchors."""

    @F.pandas_udf("string")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t) for t in texts], dtype=object)

    return made(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of the bins that either fingerprint fills in which both agree; 1 for two empty ones, null if one is null."""

    @F.pandas_udf("double")
    def shared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            both = a.notna() & b.notna()
            x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), ">u2").reshape(-1, BINS) for s in (a, b))
            filled = ((x != _EMPTY) | (y != _EMPTY)).sum(1)
            equal = ((x == y) & (x != _EMPTY)).sum(1)
            out = pd.Series(np.nan, index=a.index)
            out[both] = np.where(filled > 0, equal / np.maximum(filled, 1), 1.0)
            yield out

    return shared(left, right)
