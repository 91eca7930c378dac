"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the suffixes of its own texts, word by word (leaving out those
whose first words begin no benchmark window), and looks every
benchmark suffix up by binary search. That gives the places where a window of
benchmark words occurs verbatim; neighbouring places on the same diagonal join
to the longest matches. Nothing is shuffled. The benchmark is broadcast in
blocks of about ``BLOCK_CHARS`` characters, one pass over the texts for each; what
a pass found is written before the next, so a task holds one block at a time.

Words are runs of ASCII letters and digits and of all other non-ASCII
characters, with A-Z read as a-z. A benchmark item of fewer words than the
window is one window by itself. Texts or items without words, or null, match
nothing. Repeated rows are judged one by one. Items without an id count as ''.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.llm.arrays import BASE, PrefixHash, byte_table, text_blocks, words
from backstitch.llm.storage import stored
from backstitch.tables import read_table

WINDOW = 10
BLOCK_CHARS = 4 << 20
SHARD_BYTES = 4 << 20
SEPARATOR = np.uint64(2**64 - 1)


def word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of every word."""
    start, end, row = words(data, offsets, word_bytes())
    return PrefixHash(byte_table(lower=True)[data]).range(start, end), row


def suffix_array(values: np.ndarray, wanted: Windows) -> np.ndarray:
    """Positions of ``values`` in the order of the suffixes that begin there.

    Left out are suffixes that surely begin with no window: those whose first
    words (as many as every window has, three at most) are not in a hash table of
    the windows' first words. Suffixes are compared on as many words as a window has.
    """
    window = wanted.words.shape[1]
    padded = np.append(values, np.zeros(window, np.uint64))
    known = min(3, int(wanted.length.min()))
    table = np.zeros(1 << 20, bool)

    def slot(columns: list[np.ndarray]) -> np.ndarray:
        total = columns[0]
        for column in columns[1:]:
            total = total * np.uint64(BASE) + column
        return (total >> np.uint64(44)).astype(np.int64)

    table[slot([wanted.words[:, k] for k in range(known)])] = True
    at = np.flatnonzero(table[slot([padded[k:len(values) + k] for k in range(known)])])
    return at[np.lexsort([padded[at + k] for k in reversed(range(window))])]


class Windows:
    """The windows of a block of benchmark items, as rows of hashed words padded with 0."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = [text.encode() for _, text in items]
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=offsets[1:])
        found, row = hashed_words(np.frombuffer(b"".join(texts), np.uint8), offsets)
        sizes = np.bincount(row, minlength=len(texts))
        first = np.cumsum(sizes) - sizes
        self.names = [name for name, _ in items]
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(texts)), counts)
        self.offset = np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.length = np.minimum(sizes, window)[self.item]
        padded = np.append(found, np.zeros(window, np.uint64))
        self.words = padded[(first[self.item] + self.offset)[:, None] + np.arange(window)]
        self.words[np.arange(window) >= self.length[:, None]] = 0


def find_windows(values: np.ndarray, order: np.ndarray, wanted: Windows) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of ``order`` whose suffixes begin with it."""
    window = wanted.words.shape[1]
    padded = np.append(values, np.zeros(window, np.uint64))

    def bound(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(wanted.item), np.int64)
        high = np.full(len(wanted.item), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            at, below = order[middle], np.zeros(len(open_), bool)
            equal = np.arange(len(open_))
            for k in range(window):
                equal = equal[k < wanted.length[open_[equal]]] if k else equal
                have, want = padded[at[equal] + k], wanted.words[open_[equal], k]
                below[equal[have < want]] = True
                if after_equal:
                    ends = (have == want) & (wanted.length[open_[equal]] == k + 1)
                    below[equal[ends]] = True
                equal = equal[have == want]
                if not equal.size:
                    break
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
        return low

    return bound(False), bound(True)


def match_rows(data: np.ndarray, offsets: np.ndarray, wanted: Windows) -> tuple[np.ndarray, list, list]:
    """Per text: words, matches as (first word, words, item), and the names of the items with a window in it."""
    n = len(offsets) - 1
    found, row = hashed_words(data, offsets)
    sizes = np.bincount(row, minlength=n)
    matches: list[list] = [[] for _ in range(n)]
    names: list[list] = [[] for _ in range(n)]
    if not len(found) or not len(wanted.item):
        return sizes, matches, names
    # A separator after each text keeps suffixes from matching across texts.
    values = np.full(len(found) + n, SEPARATOR)
    values[np.arange(len(found)) + row] = found
    order = suffix_array(values, wanted)
    low, high = find_windows(values, order, wanted)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    at = order[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    # Windows that continue each other in text and item form one longer match.
    item, shift = wanted.item[which], at - wanted.offset[which]
    by = np.lexsort((at, shift, item))
    item, shift, at, length = item[by], shift[by], at[by], wanted.length[which][by]
    if not len(at):
        return sizes, matches, names
    begins = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)])
    ends = np.r_[begins[1:], len(at)] - 1
    texts = np.searchsorted(np.cumsum(sizes + 1), at[begins], "right")
    first = np.cumsum(sizes + 1) - sizes - 1
    for text, start, size, source in zip(texts.tolist(), (at[begins] - first[texts]).tolist(),
                                         (at[ends] - at[begins] + length[ends]).tolist(), item[begins].tolist()):
        matches[text].append({"start": start, "length": size})
        names[text].append(wanted.names[source])
    return sizes, matches, names


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``block_chars`` characters, each small enough to broadcast."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                             F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if not total:  # the words of the documents are counted all the same
        yield []
    blocks = -(-total // block_chars)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        if rows := part.collect():
            yield [tuple(row) for row in rows]


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` plus ``n_words``, ``matches`` (first word and length of each verbatim match) and ``items``.

    These three replace columns of the same names.
    """
    names = [c for c in docs.columns if c not in ("n_words", "matches", "items")]
    found = docs.select(*[docs[f"`{c}`"] for c in names]).select(
        "*", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:long,length:long>>").alias("matches"), F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for block, items in enumerate(benchmark_blocks(benchmark, item_id, item_text, block_chars)):
        if block:
            found = stored(found)
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            wanted = Windows(shared.value, window)
            for rows, data, offsets in text_blocks(batches, text, SHARD_BYTES):
                sizes, matches, hits = match_rows(data, offsets, wanted)
                kept = [rows.column(c) for c in names]
                earlier = rows.column("matches").to_pylist(), rows.column("items").to_pylist()
                yield pa.RecordBatch.from_arrays([
                    *kept, pa.array(sizes, pa.int64()),
                    pa.array([a + b for a, b in zip(earlier[0], matches)],
                             pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                    pa.array([a + b for a, b in zip(earlier[1], hits)], pa.list_(pa.string()))], [*names, "n_words", "matches", "items"])

        found = found.mapInArrow(search, schema)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The texts that hold no window of the benchmark, with their own columns."""
    # One struct carries the input's columns, so none can clash with the search's.
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[text].alias("text"))
    return find_matches(packed, benchmark, "text", **options).where(F.size("matches") == 0).select("row.*")


def contamination_report(spark, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_matches(docs, read_table(spark, folder, "benchmark"))
    hit = F.transform("matches", lambda m: F.sequence(m.start, m.start + m.length - 1))
    items = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(F.flatten(hit))).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.length)), F.lit(0)).alias("longest_match"))
