"""Token ids of whole texts with a byte-level BPE vocabulary.

Most words of a corpus recur, so a text is cut at single spaces between words,
where no token of this kind of vocabulary can lie across, and each distinct
piece is encoded once for each Python worker. The ids equal those of the
``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from . import textblocks as tb

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern means it, in runs that are too long for its engine.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")
#: Distinct pieces that a worker remembers at most; it starts anew beyond.
MOST_PIECES = 1_500_000

#: Last and first bytes of characters that may be white space outside ASCII
#: (all of them begin with one of these bytes).
WIDE_SPACE = np.zeros(256, bool)
WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts, remembering the ids of pieces by their hashes."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        """The ids of a text. The pattern's engine gives up on very long white space,
        so that is taken out first: all of it makes one piece, except that the last
        character belongs to what follows, if anything does before a special token."""
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.bpe.special_tokens_set), end):
                end -= 1
            ids += self.bpe.encode(text[at:run.start()], allowed_special="all")
            ids += self.bpe._encode_single_piece(text[run.start():end])
            at = end
        return ids + self.bpe.encode(text[at:], allowed_special="all")

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16 if self.bpe.max_token_value < 1 << 16 else np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """``hashes`` are sorted and not known yet."""
        if len(self.known) + len(pieces) > MOST_PIECES:
            self._forget()
        ids = [self._ids(p) for p in pieces]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), self.ids.dtype, int(count.sum()))))
        slot = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, slot, hashes)
        self.at, self.count = np.insert(self.at, slot, at), np.insert(self.count, slot, count)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, flattened, and the offsets of each text's ids."""
        data, offsets = tb.utf8(texts)
        if not len(data):
            return self.ids[:0], np.zeros(len(texts) + 1, np.int64)
        # A space is a cut if both neighbours surely aren't white space.
        blank = data <= 0x20
        wide = WIDE_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            cut[1:-2] = (data[1:-1] == 0x20) & ~blank[:-2] & ~blank[2:] & ~wide[2:]
            cut[2:-2] &= ~wide[:-3]
            cut[3:-2] &= ~wide[:-4]
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        hashes = tb.span_hashes(data, starts, ends)
        distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = slot < len(self.known)
        new[inside] = self.known[slot[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            if len(self.known) + new.sum() > MOST_PIECES:
                new[:] = True  # everything is forgotten first
            self._learn(distinct[new], [raw[a:b].decode() for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist())])
            slot = np.searchsorted(self.known, distinct)
        slot = slot[which]
        count = self.count[slot]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.repeat(self.at[slot] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return Encoder(vocabulary)
