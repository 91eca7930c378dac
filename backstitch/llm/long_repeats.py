"""Removal of long passages that occur more than once, by a hash-compared suffix sort.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere
else (in the same text or another) is removed; what counts as repeated is
judged on the input, and no string crosses texts.

Sorting every suffix of a corpus is not needed to find these. Of each window of
``LENGTH`` bytes the ``ANCHOR``-byte string with the smallest hash is its anchor;
equal windows have equal anchors, and neighbouring windows mostly share one. So

1. anchors that occur once rule out their windows;
2. a stretch of windows with one anchor is repeated as a whole if the bytes it
   spans occur twice;
3. what is left, mostly the borders of repeated passages, is settled by sorting
   suffixes. Prefix polynomial hashes and binary search give the common length
   of two suffixes in logarithmic time, a merge sort orders all of a task's
   suffixes, and neighbours that agree on ``LENGTH`` bytes are compared byte by
   byte before they count.

Anchors in very many different stretches are dealt to several tasks at random.
Suffixes that a task finds only once are then counted over all tasks by hash, so
no task holds all texts with a common passage.

Null and empty texts stay as they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.llm.arrays import PrefixHash, byte_table, mix, text_blocks
from backstitch.llm.storage import stored
from backstitch.tables import read_table

LENGTH = 200
ANCHOR = 64
# Different stretches of one anchor that a task sorts together: about 3 MB of text.
SHARE_ROWS = 8192
# A stretch's start, windows and distance to its anchor (both at most LENGTH - ANCHOR + 1) travel as one number.
PLACE = ("shiftright(place, 16) as start", "shiftright(place, 8) & 255 as windows", "place & 255 as distance")


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each stretch of windows with one anchor: text, start, windows, anchor, its distance, hash of all bytes spanned."""
    n = len(data)
    if n < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    sums = PrefixHash(byte_table(lower=False)[data])
    at = np.arange(n - ANCHOR + 1)
    values = mix(sums.raw(at, at + ANCHOR))
    # The low bits hold the position, so of equal strings in a window the first is the anchor.
    low = np.uint64((1 << n.bit_length()) - 1)
    anchor = (smallest((values & ~low) | at.astype(np.uint64), LENGTH - ANCHOR + 1) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= offsets[1:][row]
    fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]
    borders = np.append(np.flatnonzero(fresh), len(anchor))
    start, after = borders[:-1][whole[borders[:-1]]], borders[1:][whole[borders[:-1]]]
    end = np.minimum(after, offsets[1:][row[start]] - LENGTH + 1)
    return (row[start], start - offsets[row[start]], end - start, values[anchor[start]].view(np.int64),
            anchor[start] - start, sums.range(start, end + LENGTH - 1).view(np.int64))


def find_stretches(batches):
    for rows, data, offsets in text_blocks(batches):
        row, start, windows, anchor, distance, span = stretches(data, offsets)
        columns = (start << 16) | (windows << 8) | distance, anchor, span
        yield pa.RecordBatch.from_arrays([rows.column("row").take(pa.array(row)), *map(pa.array, columns)],
                                         ["row", "place", "anchor", "span"])


class SuffixSort:
    """Order of suffixes of ``data`` by their first ``LENGTH`` bytes, within groups."""

    def __init__(self, data: np.ndarray):
        self.data = np.append(data, np.zeros(1, np.uint8))
        self.sums = PrefixHash(byte_table(lower=False)[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes, up to ``LENGTH``, that the suffixes at ``a`` and ``b`` share, by binary search on hashes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        whole = self.sums.raw(a, a + LENGTH) == self.sums.raw(b, b + LENGTH)
        low[whole] = LENGTH
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) >> 1
            x, y = a[open_], b[open_]
            same = self.sums.raw(x, x + middle) == self.sums.raw(y, y + middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: bool) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``."""
        size = self.common(a, b)
        end = size == LENGTH
        return np.where(end, or_equal, self.data[np.where(end, 0, a + size)] < self.data[np.where(end, 0, b + size)])

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """``at`` with every group's suffixes in order; groups are contiguous. Runs double in length each round."""
        begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(begins, append=len(at))
        begin, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        place = np.arange(len(at)) - begin
        run = 1
        while run < sizes.max(initial=0):
            active = np.flatnonzero(size > run)
            own = place[active] // run
            other = own ^ 1
            first = np.minimum(other * run, size[active])
            low, high = first.copy(), np.minimum(first + run, size[active])
            left = own % 2 == 0
            # Equal suffixes keep their order: those of the left run come first.
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                i = active[open_]
                theirs, mine = at[begin[i] + middle], at[i]
                less = np.where(left[open_], self.before(theirs, mine, False), self.before(theirs, mine, True))
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
            target = begin[active] + (own // 2) * 2 * run + (place[active] - own * run) + (low - first)
            moved = at.copy()
            moved[target] = at[active]
            at, run = moved, run * 2
        return at

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes agree on ``LENGTH`` bytes: by hash, then byte by byte."""
        same = self.common(a, b) == LENGTH
        for i in np.array_split(np.flatnonzero(same), len(a) // 4096 + 1):
            span = np.arange(LENGTH)
            same[i] = (self.data[a[i, None] + span] == self.data[b[i, None] + span]).all(axis=1)
        return same


def sort_stretches(batches):
    """Per stretch: which windows repeat within the task, and the hashes of those to be counted elsewhere."""
    held: list[pa.RecordBatch] = []

    def settle(table: pa.Table):
        spans = table.column("bytes").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(spans.buffers()[1], np.int64)[spans.offset:spans.offset + len(spans) + 1]
        data = np.frombuffer(spans.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        windows, anchor = table.column("windows").to_numpy(), table.column("anchor").to_numpy()
        stretch = np.repeat(np.arange(len(windows)), windows)
        at = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows) + offsets[stretch]
        # Equal windows have their anchor at the same distance, so only those are compared.
        away = table.column("distance").to_numpy()[stretch] - (at - offsets[stretch])
        share = table.column("share").to_numpy()[stretch]
        order = np.lexsort((away, share, anchor[stretch]))
        key = mix(anchor[stretch].view(np.uint64) + mix(away.astype(np.uint64) + mix(share.astype(np.uint64) + np.uint64(1))))
        sorter = SuffixSort(data)
        ranked = sorter.sort(at[order], key[order])
        repeated = np.zeros(len(data) + 1, bool)
        same = sorter.equal(ranked[1:], ranked[:-1]) if len(ranked) > 1 else np.zeros(0, bool)
        repeated[ranked[1:][same]] = True
        repeated[ranked[:-1][same]] = True
        # Other tasks need to know each different string once.
        fresh = np.zeros(len(data) + 1, bool)
        fresh[ranked[np.r_[True, ~same]]] = True
        spread = fresh[at] & (table.column("shares").to_numpy()[stretch] > 1)

        def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
            ends = np.r_[0, np.cumsum(np.bincount(stretch[chosen], minlength=len(windows)))]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[chosen]))

        place = at - offsets[stretch]
        # Windows of a stretch come in order, so repeated ones side by side are one run.
        found, next_to = repeated[at], stretch[1:] == stretch[:-1]
        first, last = found.copy(), found.copy()
        first[1:] &= ~(found[:-1] & next_to)
        last[:-1] &= ~(found[1:] & next_to)
        yield pa.RecordBatch.from_arrays([
            table.column("row").combine_chunks(), table.column("start").combine_chunks(), lists(place, first), lists(place, last),
            lists(place, spread), lists(sorter.sums.range(at, at + LENGTH).view(np.int64), spread)],
            ["row", "start", "first", "last", "places", "hashes"])

    size = 0
    for rows in batches:
        # Rows come sorted by anchor and share; a group is never cut.
        groups = rows.column("anchor").to_numpy() + rows.column("share").to_numpy()
        cuts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        if size > (1 << 20) and len(cuts):
            held.append(rows.slice(0, cuts[0]))
            yield from settle(pa.Table.from_batches(held))
            held, size, rows = [], 0, rows.slice(cuts[0])
        held.append(rows)
        size += rows.nbytes
    if held and sum(r.num_rows for r in held):
        yield from settle(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(row, start, end) of repeated strings in ``texts(row, text)``; spans may overlap."""
    # Read twice below: finding them costs more than storing them.
    found = stored(texts.mapInArrow(find_stretches, "row long, place long, anchor long, span long"))
    common = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    found = stored(found.join(common, "anchor"))
    kinds = found.groupBy("anchor", "span").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "place")).alias("first"))
    copied = found.join(kinds.where("copies > 1").select("anchor", "span"), ["anchor", "span"], "left_semi")
    copied = copied.selectExpr("row", *PLACE).select("row", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    # One stretch of each kind is enough to settle where others repeat part of it.
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    open_ = kinds.join(several, "anchor").select(
        "anchor", "first.*", F.ceil(F.col("kinds") / SHARE_ROWS).alias("shares")).selectExpr("row", "anchor", "shares", *PLACE)
    open_ = open_.withColumn("share", F.pmod(F.xxhash64("row", "start"), "shares"))
    wanted = open_.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "distance", "share", "shares")).alias("stretches"))

    def cut(batches):
        for rows in batches:
            parts = []
            for row, text, found_ in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "stretches"))):
                body = text.encode()
                for s in found_:
                    part = body[s["start"]:s["start"] + s["windows"] + LENGTH - 1]
                    parts.append({**s, "row": row, "bytes": part})
            yield from pa.Table.from_pylist(parts, PARTS).to_batches()

    parts = texts.join(wanted, "row").mapInArrow(
        cut, "row long, start long, windows long, anchor long, share long, shares long, distance long, bytes binary")
    settled = stored(parts.repartition("anchor", "share").sortWithinPartitions("anchor", "share").mapInArrow(
        sort_stretches, "row long, start long, first array<long>, last array<long>, places array<long>, hashes array<long>"))
    here = settled.select("row", F.col("start").alias("from"), F.inline(F.arrays_zip("first", "last"))).select(
        "row", (F.col("from") + F.col("first")).alias("start"), (F.col("from") + F.col("last") + LENGTH).alias("end"))
    spread = settled.select("row", "start", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("hashes").alias("hash"))))
    twice = spread.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    there = spread.join(twice, "hash", "left_semi").select("row", (F.col("start") + F.col("place")).alias("start"))
    return copied.union(here).union(there.select("row", "start", (F.col("start") + LENGTH).alias("end")))


PARTS = pa.schema([(c, pa.int64()) for c in ("row", "start", "windows", "anchor", "share", "shares", "distance")]
                  + [("bytes", pa.binary())])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept) per row: the byte spans removed, merged and in order, and the bytes left.

    Ids must be unique and not null.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("row"), F.coalesce(docs[text], F.lit("")).alias("text"))
    spans = repeated_spans(texts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches):
        for rows, data, offsets in text_blocks(batches):
            found = rows.column("spans")
            row = np.repeat(np.arange(len(found)), pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False))
            found = found.flatten()
            start, end = (found.field(i).to_numpy() + offsets[row] for i in (0, 1))
            order = np.lexsort((start, row))
            start, end, row = start[order], np.maximum.accumulate(end[order]), row[order]
            # A span begins where no earlier one of its text reaches.
            new = np.r_[True, (start[1:] > end[:-1]) | (row[1:] != row[:-1])][:len(row)]
            start, end, row = start[new], end[np.r_[new[1:], True][:len(new)]], row[new]
            depth = np.zeros(len(data) + 1, np.int8)
            depth[start] += 1
            depth[end] -= 1
            left = np.cumsum(depth[:-1], dtype=np.int8) == 0
            ends = np.r_[0, np.cumsum(left)][offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)),
                                                                        pa.py_buffer(data[left])])
            spans = pa.StructArray.from_arrays([pa.array(start - offsets[row]), pa.array(end - offsets[row])], ["start", "end"])
            removed = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32), spans)
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(np.diff(offsets)), removed, kept.cast(pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "row", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeat_report(spark, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a checksum of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
