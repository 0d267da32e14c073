"""Finding and hashing the words of whole batches of texts with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z.  A word's hash depends on its bytes alone, so
tasks on different machines agree on it without sharing a vocabulary.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in stretches of about so many bytes, which bounds the working arrays.
STRETCH = 1 << 20


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; words do not run on from one text into the next.

    ``between`` marks the byte values that separate words."""
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first, last = offsets[filled], offsets[filled + 1] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin among them."""
    hashes, bounds, _, _ = hash_words_at(texts)
    return hashes, bounds


def hash_words_at(texts: pa.Array, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`hash_words`, with each word's first byte and end within all the texts' bytes."""
    data, offsets = text_bytes(texts)
    begins, ends = word_spans(data, offsets, between)
    hashes = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        upto = max(at + 1, int(np.searchsorted(ends, begins[at] + STRETCH, "right")))
        low, high = int(begins[at]), int(ends[upto - 1])
        size = max(STRETCH, 1 << (high - low).bit_length())
        powers, inverses = _powers(size + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[LOWER[data[low:high]]] * powers[: high - low], out=sums[1:])
        first, end = begins[at:upto] - low, ends[at:upto] - low
        hashes[at:upto] = (sums[end] - sums[first]) * inverses[first]
        at = upto
    return mix(hashes), np.searchsorted(begins, offsets), begins, ends


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes, and where each text's begin.

    A text with fewer words has its whole sequence as its one shingle; one without words has none."""
    counts = np.diff(bounds)
    rolled = np.zeros(max(0, len(hashes)), np.uint64)
    for k in range(size):
        shifted = np.zeros_like(rolled)
        shifted[: len(hashes) - k] = hashes[k:]
        rolled = mix(rolled * np.uint64(3) + shifted)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - bounds[owner]
    whole = place + size <= counts[owner]
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for i, text in enumerate(short):
        value = np.zeros(1, np.uint64)
        for h in hashes[bounds[text] : bounds[text + 1]]:
            value = mix(value * np.uint64(5) + h)
        extra[i] = value[0]
    owners = np.concatenate((owner[whole], short))
    values = np.concatenate((rolled[whole], extra))
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[fresh], np.searchsorted(owners[fresh], np.arange(len(counts) + 1))


def minhash_bands(sets: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys of every set, one column per band: two sets share a key when ``rows`` of their
    minimum hashes agree, which happens with probability (Jaccard similarity) ** rows.

    ``sets`` holds sorted hashes, as :func:`shingle_sets` gives them; no set may be empty."""
    keys = np.empty((len(bounds) - 1, bands), np.uint64)
    if not len(keys):
        return keys
    factors = np.random.default_rng(4).integers(1, 2**63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for band in range(bands):
        key = np.full(len(keys), band + 1, np.uint64)
        for factor in factors[band]:
            key = mix(key * np.uint64(7) + np.minimum.reduceat(sets * factor, bounds[:-1]))
        keys[:, band] = key
    return keys
