"""Near-duplicate embeddings by randomised-rotation binary codes.

A vector's code holds the signs of its coordinates after a random rotation. Next
to it stands a correction factor, the inner product of the vector with the
direction that its code stands for. The inner product of another vector with
that direction, divided by the factor, estimates the two vectors' cosine without
bias, and the factor also bounds the estimate's error. Only pairs whose bound
reaches the threshold are compared exactly, in double precision.

Candidates come from tables of buckets: the signs of a few more rotated
coordinates name a vector's bucket. The number of signs follows the number of
vectors, so buckets keep their size, and the number of tables is such that a pair
exactly at the threshold is missed with a chance of at most ``MISSED``. A pair
that shares several buckets counts in the first. Large buckets are cut into
chunks, and each pair of chunks is a task of its own. Buckets return counts and a
spanning star of each linked group, never pairs.

Equal vectors are one node from the start and count as links of each other.
Vectors that are null, empty or zero, or hold null or non-finite entries, link
with nothing; vectors of different lengths don't link either. Each row stands for
itself, also where ids repeat; a null id is never the smallest of a component. An
empty table gives no rows.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstitch.llm.components import connected_components
from backstitch.llm.storage import stored
from backstitch.tables import read_table

THRESHOLD = 0.9
CODE_BITS = 64
# Chance that no table holds a pair exactly at the threshold.
MISSED = 0.001
# Vectors that an average bucket holds, and the most that one task compares with as many others.
BUCKET_ROWS = 8192
CHUNK_ROWS = 16384
# Standard errors by which an estimate may be too low.
ERRORS = 5.0
TILE = 1024


@lru_cache(maxsize=8)
def directions(size: int, count: int) -> np.ndarray:
    """``count`` random directions of ``size`` dimensions, in groups that are orthogonal; always the same."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(math.ceil(count / size))]
    return np.concatenate(turns)[:count]


def bucket_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """(signs that name a bucket, tables) for so many vectors."""
    signs = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """The rows of a column of lists of equal length, scaled to length 1."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def coded(nodes: DataFrame, threshold: float, count: int) -> DataFrame:
    """``nodes`` (node, copies, size, vector) with their code, correction factor and a bucket name per table."""
    signs, tables = bucket_plan(count, threshold)

    def encode(batches):
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()).tolist():
                rows = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                turned = unit_vectors(rows.column("vector")) @ directions(size, CODE_BITS + signs * tables).T
                code = turned[:, :CODE_BITS]
                pointer = np.where(code > 0, 1.0, -1.0) @ directions(size, CODE_BITS)
                names = (turned[:, CODE_BITS:].reshape(len(turned), tables, signs) > 0) @ (1 << np.arange(signs, dtype=np.int64))
                packed = np.packbits(code > 0, axis=1)
                factor, length = np.abs(code).sum(1), np.linalg.norm(pointer, axis=1)
                yield pa.RecordBatch.from_arrays([
                    *(rows.column(c) for c in ("node", "copies", "size", "vector")),
                    pa.array([row.tobytes() for row in packed], pa.binary()), pa.array(factor), pa.array(length),
                    pa.ListArray.from_arrays(np.arange(0, names.size + 1, tables, dtype=np.int32), names.ravel().astype(np.int64))],
                    names=["node", "copies", "size", "vector", "code", "factor", "length", "buckets"])

    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.mapInArrow(encode, f"node long, copies long, size int, vector {kind}, code binary, factor double, "
                                    "length double, buckets array<long>")


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each ``a[i]`` and ``b[i]``; ``root`` names every group by its lowest row."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def compare_chunks(table: pa.Table, table_no: int, low: int, high: int, threshold: float) -> pa.Table:
    """Compare chunk ``low`` of a bucket with chunk ``high``, or with itself if they are the same.

    Returns per linked row the links that no earlier table had, and the first row of its linked group.
    """
    vectors = unit_vectors(table["vector"].combine_chunks())
    size, count = vectors.shape[1], len(vectors)
    chunk, copies = table["chunk"].to_numpy(), table["copies"].to_numpy()
    names = table["buckets"].combine_chunks().flatten().to_numpy().reshape(count, -1)
    order = np.argsort(chunk, kind="stable")
    vectors, chunk, copies, names = vectors[order], chunk[order], copies[order], names[order]
    code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(count, -1)[order]
    signs = np.unpackbits(code, axis=1).astype(np.float32) * 2 - 1
    factor, length = table["factor"].to_numpy()[order], table["length"].to_numpy()[order]
    turned = (vectors @ directions(size, CODE_BITS).T).astype(np.float32)
    # A code's own part across its vector, seen from a vector at the threshold: the estimate's standard error times the factor.
    error = np.sqrt(np.maximum(length**2 - factor**2, 0) * (1 - threshold**2) / max(size - 1, 1))
    least = (threshold * factor - ERRORS * error).astype(np.float32)
    links, root = np.zeros(count, np.int64), np.arange(count)
    border = int(np.searchsorted(chunk, high)) if low != high else count
    for top in range(0, border, TILE):
        rows = np.arange(top, min(top + TILE, border))
        for left in range(top if low == high else border, count, TILE):
            cols = np.arange(left, min(left + TILE, count))
            # Estimates times factor, against the threshold less their error.
            near = turned[rows] @ signs[cols].T >= least[cols]
            if low == high and left == top:
                near &= np.tri(len(rows), len(cols), -1, bool).T
            r, c = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(r):
                continue
            near = near[np.ix_(r, c)] & (vectors[rows[r]] @ vectors[cols[c]].T >= threshold)
            r, c = rows[r], cols[c]
            i, j = np.nonzero(near)
            _merge(root, r[i], c[j])
            for earlier in range(table_no):
                near &= names[r, earlier][:, None] != names[c, earlier]
            links[r] += near @ copies[c]
            links[c] += copies[r] @ near
    node = table["node"].to_numpy()[order]
    found = (links > 0) | (root != np.arange(count))
    return pa.table({"node": node[found], "links": links[found], "first": node[root[found]]})


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``df``: its id, n_links, component_id and kept.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``,
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the row with that id.
    """
    entry = "CAST(c AS DOUBLE)"
    usable = F.expr(f"vector IS NOT NULL AND forall(vector, c -> c IS NOT NULL AND abs({entry}) < double('infinity')) "
                    f"AND exists(vector, c -> {entry} != 0)")
    rows = df.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
    nodes = stored(rows.where(usable).groupBy("vector").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                   .select(F.monotonically_increasing_id().alias("node"), "least", "copies",
                           F.size("vector").alias("size"), "vector"))
    codes = stored(coded(nodes.drop("least"), threshold, nodes.count()))
    found = stored(_compared(codes, threshold))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    of_node = (nodes.drop("size").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = of_node.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = of_node.join(least, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where(usable).join(of_node, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"),
                                                                F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _compared(codes: DataFrame, threshold: float) -> DataFrame:
    """(node, links, first) of every bucket of every table."""
    placed = codes.select("*", F.posexplode("buckets").alias("table_no", "bucket"))
    key = ["size", "table_no", "bucket"]
    large = (codes.select("size", F.posexplode("buckets").alias("table_no", "bucket")).groupBy(*key).count()
             .where(F.col("count") > CHUNK_ROWS).select(*key, F.ceil(F.col("count") / CHUNK_ROWS).alias("chunks")))
    if large.isEmpty():
        placed = placed.withColumn("chunks", F.lit(1).cast("long"))
    else:
        placed = placed.join(large, key, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
    # A row goes to its own chunk's comparison with each chunk of the bucket.
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    placed = placed.withColumn("chunk", chunk).withColumn("other", F.explode(F.expr("sequence(0L, chunks - 1)"))).select(
        *key, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        "chunk", "node", "copies", "vector", "code", "factor", "length", "buckets")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, table_no, _, low, high = (k.as_py() for k in key)
        return compare_chunks(table, table_no, low, high, threshold)

    return placed.groupBy(*key, "low", "high").applyInArrow(compare, "node long, links long, first long")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return link_vectors(read_table(spark, folder, "embeddings"))
