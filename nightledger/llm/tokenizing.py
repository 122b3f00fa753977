"""Encode texts with a ``tokenizers`` file, each distinct stretch of text once.

A byte-pair encoder of the ``tokenizers`` library splits a text before it merges anything, and none of the
splits depends on what lies beyond the nearest white space. So a text can be cut there, each chunk encoded
on its own and remembered: the ids are exactly those of the whole text, at a fraction of the time. Cutting, finding
the distinct chunks and joining their ids work on whole Arrow arrays, without a step of Python per chunk of a text.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.shingles import text_groups

_BYTES = np.arange(256)
# Bytes that begin a character which is certainly not white space; those that begin some kind of it are left out.
NOT_WHITE = ((_BYTES > 0x20) & (_BYTES < 0x7F)) | ((_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))
LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
LAST_WHITE = np.isin(_BYTES, [ord(" "), ord("\n")])
STOP = np.isin(_BYTES, [ord(","), ord(".")])


def can_be_cut(spec: dict) -> bool:
    """Whether texts may be cut at white space for this tokenizer file; if not, only whole texts are safe."""
    split = spec.get("pre_tokenizer") or {}
    steps = split.get("pretokenizers", [split])
    if spec.get("normalizer") is None and steps == [split] and split.get("type") == "ByteLevel" \
            and split.get("use_regex") and not split.get("add_prefix_space"):
        return True
    first = steps[0]
    return bool(first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
                and "[^\\s" in first["pattern"].get("Regex", "") and not any(s.get("add_prefix_space") for s in steps))


def chunk_starts(raw: np.ndarray) -> np.ndarray:
    """Marks the bytes of a text before which it may be cut.

    The last space before a word belongs to the word, a line break before it stands alone, and a comma or full stop
    after a lower-case letter always starts a new split.
    """
    starts = np.zeros(len(raw), bool)
    white = NOT_WHITE[raw[1:]]
    starts[:-1] = LAST_WHITE[raw[:-1]] & white
    starts[1:] |= ((raw[:-1] == ord("\n")) & white) | (STOP[raw[1:]] & LOWER[raw[:-1]])
    return starts


# Bytes of text whose new chunks are encoded in one call.
TOGETHER = 16_000_000
# Longer chunks are hardly met again, so they are not remembered.
LONGEST = 200


class ChunkEncoder:
    """Token ids of texts as bytes, with a bounded memory of chunks seen before.

    ``spec`` is the text of a tokenizer file. Ids are little-endian, two bytes each if the vocabulary allows it
    (see ``dtype``). Special strings inside a text are handled as the library does by default. ``remember``
    bounds the characters held; when they are used up, the older half is forgotten.
    """

    def __init__(self, spec: str, remember: int = 8_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        parsed = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.cut = can_be_cut(parsed)
        self.whole = [t["content"] for t in parsed.get("added_tokens", [])]
        # a text between words that is one token of its own, so many words can be encoded as one text
        alone = [(between, ids[0]) for between in ("\n", " | ") if self.cut and len(ids := self.tokenizer.encode(between, add_special_tokens=False).ids) == 1]
        self.between = alone[0] if alone else None
        self.remember = remember // 2
        self.known: dict = {}
        self.older: dict = {}
        self.held = 0

    def values(self, chunks: list[str]) -> list:
        """Encode chunks: plain words as one text, whose ids are cut apart again, and all others one by one."""
        words = [c for c in chunks if self.between and c[1:].isalnum() and (c[0] == " " or c[0].isalnum())]
        if not words:
            return self.each(chunks)
        text, token = self.between
        ids = np.array(self.tokenizer.encode_batch_fast([text.join(words)], add_special_tokens=False)[0].ids, self.dtype)
        width, raw = self.dtype.itemsize, ids.tobytes()
        ends = (np.append(np.flatnonzero(ids == token), len(ids)) * width).tolist()
        found = {word: raw[i:j] for word, i, j in zip(words, [0] + [end + width for end in ends[:-1]], ends, strict=True)}
        others = [c for c in chunks if c not in found]
        found.update(zip(others, self.each(others)))
        return [found[c] for c in chunks]

    def each(self, chunks: list[str]) -> list[bytes]:
        return [self.value(found.ids) for found in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def value(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def combine(self, values: list, places: pa.Array, bounds: np.ndarray) -> list:
        """One value per text from those of its chunks: ``places`` names them, ``bounds`` tells where each text's begin."""
        chunks = pa.array(values, pa.large_binary()).take(places)
        _, offsets, data = chunks.buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds] if len(chunks) else np.zeros(len(bounds), np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")]).to_pylist()

    def encode(self, texts: pa.Array | list[str]) -> list:
        """One value per text. Chunks not seen before are encoded together, for about ``TOGETHER`` bytes of text at a time."""
        texts = (pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())).fill_null("")
        out = []
        for _, group in text_groups(texts, TOGETHER):
            chunks, bounds = self.chunks(group)
            distinct = chunks.dictionary_encode()
            out += self.combine(self._remembered(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), distinct.indices, bounds)
        return out

    def _remembered(self, chunks: list[str]) -> list:
        """Values of distinct chunks, from memory where they were seen before."""
        found = list(map(self.known.get, chunks))
        missing = [i for i, value in enumerate(found) if value is None]
        fresh = []
        for i in missing:
            found[i] = self.older.get(chunks[i])
            if found[i] is None:
                fresh.append(i)
        for i, value in zip(fresh, self.values([chunks[i] for i in fresh])):
            found[i] = value
        kept = [i for i in missing if len(chunks[i]) <= LONGEST]
        self.known.update((chunks[i], found[i]) for i in kept)
        self.held += sum(len(chunks[i]) for i in kept)
        if self.held > self.remember:
            self.known, self.older, self.held = {}, self.known, 0
        return found

    def chunks(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The chunks of all texts, one after another, and the number of the first chunk of each text, then of all chunks."""
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        filled = np.flatnonzero(np.diff(ends))
        starts = chunk_starts(raw) if self.cut and len(raw) else np.zeros(len(raw), bool)
        # white space at the end of a text belongs together
        starts[ends[1:][filled] - 1] &= ~LAST_WHITE[raw[ends[1:][filled] - 1]]
        # a special string also ends the white space before it, so its text is encoded as a whole
        for special in self.whole:
            for i in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                starts[ends[i]:ends[i + 1]] = False
        starts[ends[:-1][filled]] = True
        at = np.flatnonzero(starts)
        cuts = np.append(at, len(raw)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(cuts), pa.py_buffer(raw)), np.searchsorted(at, ends)


@lru_cache(maxsize=1)
def worker_encoder(spec: str) -> ChunkEncoder:
    """This process's encoder: tasks that follow one another in a worker go on with the chunks it remembers."""
    return ChunkEncoder(spec)


class ChunkCounter(ChunkEncoder):
    """Token counts instead of ids. ``frequent`` holds lengths known beforehand; they are never forgotten."""

    def __init__(self, spec: str, frequent: dict[str, int] | None = None, remember: int = 8_000_000):
        super().__init__(spec, remember)
        self.frequent = frequent or {}

    def values(self, chunks: list[str]) -> list[int]:
        unknown = [chunk for chunk in chunks if chunk not in self.frequent]
        counted = dict(zip(unknown, map(len, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False))))
        return [self.frequent[chunk] if chunk in self.frequent else counted[chunk] for chunk in chunks]

    def combine(self, values: list, places: pa.Array, bounds: np.ndarray) -> list[int]:
        totals = np.cumsum(np.append(0, np.array(values, np.int64)[places.to_numpy()]))
        return np.diff(totals[bounds]).tolist()


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
