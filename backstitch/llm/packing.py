"""Packing of token ids into training sequences by first-fit decreasing.

Documents are dealt at random into groups of about ``GROUP_ROWS``, or fewer where
these would hold more than ``GROUP_BYTES`` of text, and each group is packed by
itself, so the work spreads evenly whatever the sources or lengths. Whole sequences are cut off long documents first. The remainders go,
longest first, into the first sequence with room, which a tournament tree of
free capacities finds in logarithmic time. At the end the emptiest sequences
are cut up to fill the gaps of the others, and what is left becomes sequences
whose lengths are powers of two, which need no padding.

Null and empty texts are one end token. Repeated rows are packed one by one.
An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.llm.arrays import text_blocks
from backstitch.llm.byte_tokens import ByteTokenizer
from backstitch.tables import read_table

SEQUENCE = 1024
END = 0
GROUP_ROWS = 1024
GROUP_BYTES = 16 << 20
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class Bins:
    """Bins of one size, with a tournament tree that finds the first bin with enough room."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(most - 1, 0).bit_length()
        self.tree = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put ``size`` into the first bin that has room for it, and name the bin."""
        tree, node = self.tree, 1
        while node < self.leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bin_ = node - self.leaves
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return bin_


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` by bin; each size is at most ``capacity``."""
    bins = Bins(len(sizes), capacity)
    filled: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_ = bins.place(sizes[i])
        if bin_ == len(filled):
            filled.append([])
        filled[bin_].append(i)
    return filled


def pack(lengths: list[int], capacity: int = SEQUENCE) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) of every piece; ``capacity`` is a power of two."""
    whole = 0
    rest = []
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield doc, start, capacity, whole, 0
            whole += 1
        if length % capacity:
            rest.append((doc, length - length % capacity, length % capacity))
    bins = [[rest[i] for i in members] for members in first_fit_decreasing([r[2] for r in rest], capacity)]
    bins.sort(key=lambda pieces: sum(p[2] for p in pieces))
    room = [capacity - sum(p[2] for p in pieces) for pieces in bins]
    giver, taker = 0, len(bins) - 1
    while giver < taker:
        if not room[taker]:
            taker -= 1
        elif not bins[giver]:
            giver += 1
        else:
            doc, start, length = bins[giver].pop()
            part = min(length, room[taker])
            bins[taker].append((doc, start, part))
            room[taker] -= part
            room[giver] += part
            if part < length:
                bins[giver].append((doc, start + part, length - part))
    for pieces in bins:
        left = sum(p[2] for p in pieces)
        while left:
            size = 1 << (left.bit_length() - 1)
            left, offset = left - size, 0
            while offset < size:
                doc, start, length = pieces.pop()
                part = min(length, size - offset)
                yield doc, start, part, whole, offset
                offset += part
                if part < length:
                    pieces.append((doc, start + part, length - part))
            whole += 1


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE, group_rows: int = GROUP_ROWS,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per piece of a document in a sequence; ``tokenizer`` is the path of a byte-level BPE file."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(docs[text])), F.lit(0))).first()
    groups = max(1, -(-rows // group_rows), -(-size // group_bytes))
    dealt = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)))

    def pack_group(table: pa.Table) -> pa.Table:
        encoder = _encoder(tokenizer)
        ids, lengths = [], []
        for _, data, offsets in text_blocks(table.select(["text"]).to_batches(), "text"):
            found, counts = encoder.encode(data, offsets)
            ends = np.cumsum(counts)
            ids.append(np.insert(found, ends, END).astype("<u4"))
            lengths += (counts + 1).tolist()
        every = np.concatenate(ids)
        first = np.cumsum(lengths) - lengths
        names, base = table.column("doc_id").to_pylist(), table.column("group")[0].as_py() << 32
        rows = [(names[doc], start, length, zlib.crc32(every[first[doc] + start:first[doc] + start + length]),
                 lengths[doc], base + sequence, offset) for doc, start, length, sequence, offset in pack(lengths, capacity)]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*rows)],
                        [field.split()[0] for field in SCHEMA.split(", ")])

    return dealt.groupBy("group").applyInArrow(pack_group, SCHEMA)


_encoders: dict[str, ByteTokenizer] = {}


def _encoder(path: str) -> ByteTokenizer:
    if path not in _encoders:
        _encoders[path] = ByteTokenizer(path)
    return _encoders[path]


def packed_sequences(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
