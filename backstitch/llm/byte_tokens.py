"""Token ids of a byte-level BPE vocabulary for whole blocks of texts.

A space before a character that is no white space always begins a token, so
texts are cut there, and a piece seen before is looked up instead of encoded.
"""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import tiktoken

from backstitch.llm.arrays import PrefixHash, byte_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The table of known pieces, and the ids it may refer to before it is emptied.
SLOT_BITS = 20
POOL_IDS = 1 << 22


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteTokenizer:
    """Ids as the ``tokenizers`` library gives them for the JSON file at ``path``, without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token.encode() not in self.special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.size[i] = len(token)
        # A space is a border unless what follows may be white space: ASCII controls and some 2- and 3-byte characters.
        self.solid = np.ones(256, bool)
        self.solid[:0x21] = self.solid[0x80:0xC3] = self.solid[0xE1:0xE4] = False

    def _forget(self) -> None:
        """Empty the table of known pieces: per slot a piece's hash, and where its ids are in the pool."""
        self.key = np.zeros(1 << SLOT_BITS, np.uint64)
        self.begin = np.zeros(1 << SLOT_BITS, np.int64)
        self.count = np.zeros(1 << SLOT_BITS, np.int64)
        self.pool, self.used = [], 0

    def _alone(self, piece: bytes) -> np.ndarray:
        ids: list[int] = []
        while piece:
            at, name = min(((piece.find(s), s) for s in self.special if s in piece), default=(len(piece), b""))
            ids += self.encoding.encode_ordinary(piece[:at].decode())
            if name:
                ids.append(self.special[name])
            piece = piece[at + len(name):]
        return np.array(ids, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids in order, number of ids per text)."""
        n = len(data)
        border = np.zeros(n + 1, bool)
        if n:
            border[:n - 1] = (data[:-1] == 0x20) & self.solid[data[1:]]
        border[offsets[:-1]] = True
        start = np.flatnonzero(border[:n])
        if not len(start):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        end = np.append(start[1:], n)
        key = PrefixHash(byte_table(lower=False)[data]).range(start, end)
        slot = (key >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if self.used > POOL_IDS:
            self._forget()
        missing = np.flatnonzero(self.key[slot] != key)
        _, first = np.unique(key[missing], return_index=True)
        first = missing[first]
        raw = data.tobytes()
        marked = np.zeros(len(start), bool)
        for name in self.special:
            at = raw.find(name)
            while at >= 0:
                marked[np.searchsorted(start, at, "right") - 1] = True
                at = raw.find(name, at + 1)
        spaced = (data[start[first]] == 0x20) & ~marked[first]
        # Pieces that begin with a space stay apart when they are joined, so one call encodes them all.
        joined = [raw[a:b] for a, b in zip(start[first[spaced]].tolist(), end[first[spaced]].tolist())]
        ids = np.array(self.encoding.encode_ordinary(b"".join(joined).decode()), np.uint32)
        counts = np.zeros(len(first), np.int64)
        borders = np.cumsum([len(piece) for piece in joined], dtype=np.int64)
        at = np.searchsorted(np.cumsum(self.size[ids]), borders, "left") + 1 if joined else np.empty(0, np.int64)
        counts[spaced] = np.diff(at, prepend=0)
        alone = [self._alone(raw[start[i]:end[i]]) for i in first[~spaced].tolist()]
        counts[~spaced] = [len(piece) for piece in alone]
        begins = np.empty(len(first), np.int64)
        begins[spaced] = at - counts[spaced]
        begins[~spaced] = len(ids) + np.cumsum(counts[~spaced]) - counts[~spaced]
        begins += self.used
        self.pool.append(np.concatenate([ids, *alone]).astype(np.uint32))
        self.used += len(self.pool[-1])
        self.pool = [np.concatenate(self.pool)]
        # Pieces that share a slot take turns in it, so this block's own are found by their keys.
        new = np.searchsorted(key[first], key[missing])
        where, each = self.begin[slot], self.count[slot]
        where[missing], each[missing] = begins[new], counts[new]
        self.key[slot[first]], self.begin[slot[first]], self.count[slot[first]] = key[first], begins, counts
        ends = np.cumsum(each)
        result = self.pool[0][np.arange(ends[-1]) + np.repeat(where - ends + each, each)]
        texts = np.searchsorted(offsets, start, "right") - 1
        return result, np.bincount(texts, each, len(offsets) - 1).astype(np.int64)
