"""Byte-level scans of text columns, vectorised over blocks of documents.

Tasks receive texts as Arrow arrays.  ``blocks`` cuts such an array into
pieces of a quarter megabyte (a longer text is a piece of its own), so a task's
working memory does not depend on how many rows Arrow sends at once.  Words are
runs of bytes other than space and ``\\x09-\\x0D``; those are single bytes in
UTF-8 and never part of another character, so words can be cut from bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters; parts of other characters count as letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """BASE (or its inverse modulo 2**64) to the powers 0 to n - 1."""
    size = BLOCK_BYTES + 1
    while size < n:
        size *= 2
    base = pow(int(BASE), -1, 1 << 64) if inverse else int(BASE)
    return _powers(base, size)[:n]


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of an Arrow array as one run of
    bytes; ``bounds`` holds where each row's text starts, and the end."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def running_hash(self, lower: bool = False) -> np.ndarray:
        """Sums from which ``span_hash`` takes the hash of any byte span."""
        codes = BYTE_CODE[LOWER[self.data] if lower else self.data]
        out = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(len(codes)), out=out[1:])
        return out

    def words(self, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each row the index of its
        first word (one entry more than rows).  ``separator`` tells for each
        byte value whether it stands between words."""
        inside = ~separator[self.data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        begin[cuts] = inside[cuts]
        end[cuts - 1] = inside[cuts - 1]
        starts = np.flatnonzero(begin)
        return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, self.bounds)


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes have equal hashes anywhere."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The array's texts (null: empty) in blocks of about ``limit`` bytes."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts), first + limit // 16)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def window_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring word hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * BASE + hashes[i:i + n]
    return mixed(out)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``span_hash`` gives for these words."""
    if not words:
        return np.zeros(0, np.uint64)
    out = []
    for block in blocks(pa.array(words, pa.string())):
        out.append(span_hash(block.running_hash(), block.bounds[:-1], block.bounds[1:]))
    return np.concatenate(out)


def find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted ``table``, or -1."""
    if len(table) == 0:
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
