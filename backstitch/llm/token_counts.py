"""Token counts of a BPE vocabulary with word ends, by merging whole arrays of words at once.

A batch of pre-tokens is one flat array of symbol ids. In each round every word
finds the pair with its lowest merge rank and merges it wherever it stands, all
words together; words without a pair left are done, and their symbols are the
tokens. White space never lies inside a pre-token, so texts are cut there, and
each different piece is counted once and then looked up.

The counts are those of the ``tokenizers`` library for the same file without
added special tokens; special strings inside a text count as one token each.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backstitch.llm.arrays import PrefixHash, byte_table, space_separated, text_blocks, words
from backstitch.tables import read_table

LIMIT = 2048
# The table of known pieces has this many slots, and a worker remembers this many pre-tokens.
SLOT_BITS = 20
KNOWN_WORDS = 1 << 20
NO_PAIR = np.int64(1 << 40)
MARK = "\0"
# Words of more characters, as scripts without spaces have, are merged one by one.
LONG_WORD = 200


class TokenCounter:
    """Counts tokens for the vocabulary file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.vocabulary = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([self.vocabulary[a] << 32 | self.vocabulary[b] for a, b in pairs], np.int64)
        made = np.array([self.vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.pair, self.made = keys[self.rank], made
        self.rank_of = {(key >> 32, key & 0xFFFFFFFF): rank for rank, key in enumerate(keys.tolist())}
        self.known: dict[str, int] = {}
        self.key = np.zeros(1 << SLOT_BITS, np.uint64)
        self.count = np.zeros(1 << SLOT_BITS, np.int64)

    def ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the symbols at each place and the next one, or ``NO_PAIR``."""
        after = np.minimum(at + 1, len(ids) - 1)
        key = (ids[at] << 32) | ids[after]
        found = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where((self.pair[found] == key) & (word[at] == word[after]) & (after > at), self.rank[found], NO_PAIR)

    def merge(self, tokens: list[str]) -> np.ndarray:
        """Symbols left of each pre-token when no merge applies any more."""
        counts = np.zeros(len(tokens), np.int64)
        long = [i for i, t in enumerate(tokens) if len(t) > LONG_WORD]
        for i in long:
            counts[i] = self.merge_long(tokens[i])
        short = np.setdiff1d(np.arange(len(tokens)), long)
        if not len(short):
            return counts
        ids = np.array([self.vocabulary[c] for i in short for c in (*tokens[i][:-1], tokens[i][-1] + self.suffix)], np.int64)
        word = np.repeat(short, [len(tokens[i]) for i in short])
        rank = self.ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(begins, append=len(ids))
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == NO_PAIR
            counts[word[begins[done]]] = sizes[done]
            lowest = np.repeat(lowest, sizes)
            hit = np.flatnonzero((rank == lowest) & (lowest != NO_PAIR))
            # In a row of equal symbols pairs overlap; every other one merges, from the left.
            row = np.flatnonzero(np.r_[True, np.diff(hit) != 1]) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - np.repeat(row, np.diff(row, append=len(hit)))) % 2 == 0]
            ids[hit] = self.made[rank[hit]]
            keep = lowest != NO_PAIR
            keep[hit + 1] = False
            place = (np.cumsum(keep) - 1)[hit]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            # Only pairs beside a merge have changed.
            for at in (place, place[place > 0] - 1):
                rank[at] = self.ranks(ids, word, at)
        return counts

    def merge_long(self, token: str) -> int:
        """The same for one long word: the places of each rank are kept, so a round costs what it merges."""
        ids = [self.vocabulary[c] for c in (*token[:-1], token[-1] + self.suffix)]
        n = len(ids)
        rank = self.ranks(np.array(ids), np.zeros(n, np.int64), np.arange(n)).tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        places: dict[int, list[int]] = {}
        for at, r in enumerate(rank):
            places.setdefault(r, []).append(at)
        places.pop(int(NO_PAIR), None)
        waiting = list(places)
        heapq.heapify(waiting)
        left = n
        while waiting:
            lowest = heapq.heappop(waiting)
            for at in sorted(places.pop(lowest)):
                if rank[at] != lowest:  # an earlier merge took one of the two symbols
                    continue
                gone = after[at]
                ids[at], after[at], rank[gone] = int(self.made[lowest]), after[gone], -1
                if after[at] < n:
                    before[after[at]] = at
                left -= 1
                for first in (before[at], at):
                    if first < 0:
                        continue
                    second = after[first]
                    rank[first] = self.rank_of.get((ids[first], ids[second]), -1) if second < n else -1
                    if rank[first] >= 0:
                        if rank[first] not in places:
                            places[rank[first]] = []
                            heapq.heappush(waiting, rank[first])
                        places[rank[first]].append(first)
        return left

    def pieces(self, texts: list[str]) -> list[int]:
        """Tokens of each piece; no piece has ASCII white space in it."""
        odd = {i for i, t in enumerate(texts) if MARK in t or self.special.search(t)}
        plain = [t for i, t in enumerate(texts) if i not in odd]
        groups: list[list[str]] = [[]]
        mark = self.split(MARK)[0][0]
        for token, _ in self.split(self.normalize(f" {MARK} ".join(plain))):
            if token == mark:
                groups.append([])
            else:
                groups[-1].append(token)
        several = iter(groups)
        found = []
        for i, text in enumerate(texts):
            if i in odd:
                parts = self.special.split(text)
                found.append((len(parts) - 1, [t for part in parts for t, _ in self.split(self.normalize(part))]))
            else:
                found.append((0, next(several)))
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        fresh = list({t for _, tokens in found for t in tokens if t not in self.known})
        if fresh:
            self.known.update(zip(fresh, self.merge(fresh).tolist()))
        return [extra + sum(self.known[t] for t in tokens) for extra, tokens in found]

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start, end, row = words(data, offsets, space_separated())
        key = PrefixHash(byte_table(lower=False)[data]).range(start, end)
        slot = (key >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self.key[slot] != key)
        distinct, first, place = np.unique(key[missing], return_index=True, return_inverse=True)
        counts = self.count[slot]
        if len(distinct):
            raw, first = data.tobytes(), missing[first]
            new = np.array(self.pieces([raw[a:b].decode() for a, b in zip(start[first].tolist(), end[first].tolist())]))
            counts[missing] = new[place]
            self.key[slot[first]], self.count[slot[first]] = distinct, new
        return np.bincount(row, counts, len(offsets) - 1).astype(np.int64)


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row; ``tokenizer`` is the path of the vocabulary file."""

    def count(batches):
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer)
        for rows, data, offsets in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(_counters[tokenizer].count_texts(data, offsets))],
                ["doc_id", "n_bytes", "n_tokens"])

    plain = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return plain.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_report(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = count_tokens(read_table(spark, folder, "documents"), path)
    return found.withColumn("over_limit", F.col("n_tokens") > LIMIT)
