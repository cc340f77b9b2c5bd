"""Word shingles, MinHash signatures and exact set overlap, vectorised over a batch of texts.

A word is a run of letters, digits or underscores, in lower case.  A shingle is `size`
consecutive words; a shorter text with at least one word has one shingle, all its words.
Nulls and texts without words have no shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

PUNCTUATION = re.compile("[ -©«-´¶-¹»-¿ -⁯　-〿]+")
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True
SEED = np.random.default_rng(20240229)
BYTE_CODES = SEED.integers(0, 2**64, size=64 * 256, dtype=np.uint64)
ODD = SEED.integers(0, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def portions(texts: list[str | None], characters: int = CHUNK) -> Iterator[slice]:
    """Slices of a batch that hold about so many characters, to bound the memory of array work."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= characters:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, where each text's words begin (one more entry than
    texts), and each word's first byte in the UTF-8 form of all texts, one byte apart."""
    plain = [t.lower() if t else "" for t in texts]
    encoded = [(t if t.isascii() else PUNCTUATION.sub(" ", t)).encode("utf-8", "replace") for t in plain]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    inside = WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    hashes, done = np.zeros(len(starts), np.uint64), 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + CHUNK)))
        sizes = lengths[done:upto]
        first = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(first, sizes)
        letters = data[within + np.repeat(starts[done:upto], sizes)]
        hashes[done:upto] = np.add.reduceat(BYTE_CODES[(within & 63) * 256 + letters], first)
        done = upto
    return mixed(hashes), np.r_[0, np.searchsorted(starts, ends)], starts - 1


def shingle_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, and where each text's shingles begin."""
    counts = np.diff(begins)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.r_[0, np.cumsum(shingles)]
    total = np.zeros(len(words), np.uint64)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    for k in range(size):
        total += padded[k : k + len(total)] * ODD[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[begins[i] : begins[i + 1]]
        total[begins[i]] = (own * ODD[: len(own)]).sum(dtype=np.uint64)
    return mixed(total[np.arange(offsets[-1]) + np.repeat(begins[:-1] - offsets[:-1], shingles)]), offsets


def signatures(shingles: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """MinHash signatures (texts x width, 32 bits); texts without shingles get zeros."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, width), np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(width if len(full) else 0):
        multiplier, mask = np.uint32(ODD[k] >> np.uint64(32) | np.uint64(1)), np.uint32(ODD[k] & np.uint64(0xFFFFFFFF))
        out[full, k] = np.minimum.reduceat((low ^ mask) * multiplier, offsets[full])
    return out


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set with every other set; each set holds distinct values."""
    out = np.zeros((len(sets), len(others)), np.int64)
    values = np.concatenate(others)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(others)), [len(s) for s in others])[order]
    for i, own in enumerate(sets):
        low = np.searchsorted(values, own, "left")
        hits = np.searchsorted(values, own, "right") - low
        before = np.cumsum(hits) - hits
        at = np.arange(hits.sum()) + np.repeat(low - before, hits)
        out[i] = np.bincount(owner[at], minlength=len(others))
    return out
