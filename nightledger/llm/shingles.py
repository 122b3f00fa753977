"""Hashed shingles (runs of words) of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
_BYTES = np.arange(256)
# Letters and digits make words, as does every character beyond ASCII.
IN_WORD = (np.char.isalnum(_BYTES.astype(np.uint8).view("S1").reshape(-1)) | (_BYTES >= 0x80))
# First bytes of East Asian scripts, which are written without spaces: each character is a word.
OWN_WORD = (_BYTES >= 0xE3) & (_BYTES <= 0xED)
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(0, count - 1), base)]), dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, ignoring case and punctuation, and the bounds of each text's words."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    word = IN_WORD[raw]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    starts |= OWN_WORD[raw]
    inner = bounds[:-1][bounds[:-1] < len(raw)]
    starts[inner] = word[inner]
    at = np.flatnonzero(word)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = np.flatnonzero(starts[at])
    number = np.cumsum(starts[at]) - 1
    place = np.arange(len(at)) - first[number]
    weighted = (raw[at].astype(np.uint64) + np.uint64(1)) * _powers(BASE, int(place.max()) + 1)[place]
    return mixed(np.add.reduceat(weighted, first)), np.searchsorted(at[first], bounds)


def labelled_shingles(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles of ``width`` words, in order, and each text's bounds.

    A shingle that occurs again in its text is labelled with its occurrence number, so all hashes of a text
    differ. A text of fewer words is one shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.cumsum(shingles)
    owner = np.repeat(np.arange(len(counts)), shingles)
    if not len(owner):
        return np.zeros(0, np.uint64), np.concatenate([[0], ends])
    at = bounds[:-1][owner] + np.arange(len(owner)) - (ends - shingles)[owner]
    out = np.zeros(len(owner), np.uint64)
    for k in range(width):
        inside = at + k < bounds[1:][owner]
        out = out * STEP + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
    out = mixed(out)
    by_text = mixed(out + owner.astype(np.uint64) * BASE)
    order = np.argsort(by_text, kind="stable")
    new = np.concatenate([[True], by_text[order][1:] != by_text[order][:-1]])
    run = np.flatnonzero(new)
    again = np.empty(len(order), np.uint64)
    again[order] = np.arange(len(order)) - run[np.cumsum(new) - 1]
    return np.where(again > 0, mixed(out + again * STEP), out), np.concatenate([[0], ends])


def text_groups(texts: pa.Array, limit: int = 2_000_000):
    """Cut an array of texts into slices of about ``limit`` bytes, at least one text each."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        used = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, used + limit, side="right")))
        yield begin, texts.slice(begin, end - begin)
        begin = end
