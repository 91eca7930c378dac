"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles. One hash of each shingle picks
both a bin and a value; a bin keeps its smallest value, and empty bins borrow
from others by a fixed random walk that is the same for all documents (optimal
densification). Bins are read in bands of ``BAND_ROWS``; documents that agree on
a band share its bucket. A bucket gives a star: an edge from each member to the
member that shares most buckets with others, so the edges of a bucket grow with
its size and not with its square. Buckets of at most ``SMALL`` members also give
their other pairs. Edges count only if the full sets are similar enough, and
linked documents form components.

Copies of a text that is itself absent may resemble each other but not the one
in the middle. So where a larger bucket still holds several components, each
member outside the largest one is compared with all members, in blocks of about
``BLOCK``. In the end any two similar documents that share a bucket are linked.

Documents with equal sets are one node from the start, so thousands of copies
cost no more than one. Texts without words (null, empty) have an empty set and
are linked with nothing. Fewer than five words are one shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.llm.arrays import PrefixHash, byte_table, mix, space_separated, text_blocks, words
from backstitch.llm.components import connected_components
from backstitch.tables import read_table

SHINGLE = 5
BINS = 128
BAND_ROWS = 4
SMALL = 8
BLOCK = 256
# Shingles looked at together when the sets of a block are compared.
COLUMNS = 4096
# Upper bits of a shingle's key number its text within a block; the rest is its hash.
HASH_BITS = 52


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of each text's distinct shingles, in this order."""
    start, end, row = words(data, offsets, space_separated())
    found = PrefixHash(byte_table(lower=True)[data]).range(start, end)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    last = np.cumsum(counts)[row]
    at = np.arange(len(found))
    first = (at + size <= last) | ((at == last - counts[row]) & (counts[row] < size))
    at, last = at[first], last[first]
    hashes = PrefixHash(found).range(at, np.minimum(at + size, last)) >> np.uint64(64 - HASH_BITS)
    keys = np.sort((row[at].astype(np.uint64) << np.uint64(HASH_BITS)) | hashes)
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1)


def signatures(row: np.ndarray, shingles: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """One value per text and bin; texts without shingles keep zeros."""
    width = np.uint64(HASH_BITS - bins.bit_length() + 1)
    bin_ = (shingles >> width).astype(np.int64)
    place = row * bins + bin_
    # Shingles are sorted, so the first of a bin is its smallest.
    least = np.r_[True, place[1:] != place[:-1]] if len(place) else np.empty(0, bool)
    values = np.zeros(n * bins, np.uint64)
    values[place[least]] = shingles[least] + np.uint64(1)
    filled = values != 0
    open_ = np.flatnonzero(~filled & np.repeat(np.bincount(row, minlength=n) > 0, bins))
    attempt = 0
    while len(open_):
        attempt += 1
        source = mix((open_ % bins * 65536 + attempt).astype(np.uint64)) % np.uint64(bins)
        source = open_ - open_ % bins + source.astype(np.int64)
        found = filled[source]
        values[open_[found]] = values[source[found]]
        open_ = open_[~found]
    return values.reshape(n, bins)


def _blocks(batches, limit: int):
    """Blocks with few enough texts for their numbers to fit above the hash."""
    for rows, data, offsets in text_blocks(batches):
        for first in range(0, rows.num_rows, limit):
            part = offsets[first:first + limit + 1]
            yield rows.slice(first, limit), data[part[0]:part[-1]], part - part[0]


def sketch(batches, banded: bool):
    """Per text: id, size and key of its shingle set, and its band hashes if ``banded``."""
    for rows, data, offsets in _blocks(batches, 1 << (64 - HASH_BITS)):
        n = rows.num_rows
        row, shingles = shingle_sets(data, offsets)
        sizes = np.bincount(row, minlength=n)
        ends = np.cumsum(sizes)
        key = PrefixHash(mix(shingles + np.uint64(1))).range(ends - sizes, ends).view(np.int64)
        columns = [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(key)]
        names = ["doc_id", "n_shingles", "set_key"]
        if banded:
            bands = signatures(row, shingles, n).reshape(-1, BAND_ROWS)
            per_text = BINS // BAND_ROWS
            salt = np.tile(np.arange(per_text, dtype=np.uint64), n)
            total = salt
            for k in range(BAND_ROWS):
                total = mix(total * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
            columns.append(pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * per_text, pa.int32()),
                                                    pa.array(total.view(np.int64))))
            names.append("bands")
        yield pa.RecordBatch.from_arrays(columns, names)


def full_sets(batches):
    """Per text: id and its shingle hashes."""
    for rows, data, offsets in _blocks(batches, 1 << (64 - HASH_BITS)):
        row, shingles = shingle_sets(data, offsets)
        ends = np.r_[0, np.cumsum(np.bincount(row, minlength=rows.num_rows))]
        sets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "shingles"])


def shared_buckets(bands: DataFrame) -> DataFrame:
    """``bands(id, band)`` of buckets with several members, and how many these have."""
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return bands.join(shared, "band").checkpoint()


def candidate_edges(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of ids to compare first, from ``shared_buckets``."""
    # The text that most others resemble shares the most and fullest buckets.
    weight = members.groupBy("id").agg(F.sum(F.log2("members")).alias("weight"))
    hubs = members.join(weight, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub"))
    stars = members.join(hubs, "band").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    small = members.where(F.col("members").between(3, SMALL))
    pairs = small.alias("x").join(small.alias("y"), "band").where("x.id < y.id").select("x.id", "y.id").toDF("a", "b")
    return stars.where("a < b").union(pairs).distinct()


def similar_edges(sets: DataFrame, edges: DataFrame, percent: int) -> DataFrame:
    """The edges whose full sets share at least ``percent`` of their union."""
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (edges.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
            .where(F.col("both") * 100 >= F.col("either") * percent).select("a", "b"))


def similar_pairs(sets: pa.ListArray, percent: int) -> np.ndarray:
    """For every two of the sets, whether they share at least ``percent`` of their union."""
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    # A shingle of one set only is in no intersection.
    shared = found > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(shared.sum()), COLUMNS):
        start, end = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[start:end], column[start:end] - first] = 1
        both += part @ part.T
    return both * 100 >= (sizes[:, None] + sizes - both) * percent


def link_block(rows: pa.Table, percent: int) -> pa.Table:
    """Edges (a, b) that join those components of ``rows(component, shingles)`` that have similar members."""
    rows = rows.combine_chunks()
    similar = similar_pairs(rows.column("shingles").combine_chunks(), percent)
    names, component = np.unique(rows.column("component").to_numpy(), return_inverse=True)
    x, y = np.nonzero(similar & (component[:, None] > component))
    x, y = component[x], component[y]
    least = np.arange(len(names))
    while True:
        before = least.copy()
        np.minimum.at(least, x, before[y])
        np.minimum.at(least, y, before[x])
        if (least == before).all():
            break
    moved = np.flatnonzero(least != np.arange(len(names)))
    return pa.table({"a": pa.array(names[moved], pa.int64()), "b": pa.array(names[least[moved]], pa.int64())})


def missing_edges(members: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between components of ``linked(node, component)`` with similar members in a bucket of over ``SMALL``."""
    placed = (members.where(F.col("members") > SMALL).join(linked.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    open_ = (placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"),
                                  F.sum("n").alias("n")).where("n > n_main"))
    # Members outside the main component fill the first blocks; each of these meets every other block.
    open_ = open_.select("band", "main", F.ceil((F.col("n") - F.col("n_main")) / BLOCK).alias("outside"),
                         F.ceil(F.col("n_main") / BLOCK).alias("inside"))
    hashed, is_main = F.xxhash64("id"), F.col("component") == F.col("main")
    block = F.when(is_main, F.col("outside") + F.pmod(hashed, "inside")).otherwise(F.pmod(hashed, "outside"))
    last = F.col("outside") + F.when(is_main, 0).otherwise(F.col("inside")) - 1
    others = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda k: k != F.col("block"))
    meetings = (placed.join(open_, "band").withColumn("block", block).withColumn("other", F.explode(others))
                .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "component"))
    return (meetings.join(sets.withColumnRenamed("doc_id", "id"), "id").groupBy("band", "i", "j")
            .applyInArrow(lambda rows: link_block(rows, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; a component is named by its smallest id.

    Documents are linked when their sets share at least ``percent`` % of their union.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    schema = "doc_id long, n_shingles long, set_key long"
    sets = (docs.mapInArrow(partial(sketch, banded=True), schema + ", bands array<long>").where("n_shingles > 0")
            .groupBy("set_key", "n_shingles").agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("id")))
    members = shared_buckets(sets.select("id", F.explode("bands").alias("band")))
    named = members.select(F.col("id").alias("doc_id")).distinct()
    full = docs.join(named, "doc_id", "left_semi").mapInArrow(full_sets, "doc_id long, shingles array<long>").checkpoint()
    linked = connected_components(similar_edges(full, candidate_edges(members), percent))
    linked = connected_components(linked.toDF("a", "b").union(missing_edges(members, linked, full, percent)))
    rows = docs.mapInArrow(partial(sketch, banded=False), schema).checkpoint()
    classes = rows.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"))
    classes = classes.join(linked, "node", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return rows.join(classes, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id. Rows without an id stay."""
    found = near_duplicates(docs, percent, doc_id, text)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs[doc_id] == dropped["_dropped_id"], "left_anti")


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Which documents repeat one another almost word for word, and which one of each group to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
