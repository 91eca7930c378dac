"""Checksums, fingerprints and ordered concatenations of whole tables.

* ``ordered_checksum``: MD5 of row texts joined by ',' in key order. MD5 reads
  its input strictly in sequence, so the final hashing is one task by nature.
  Everything else stays parallel: rows are range-partitioned on the key and
  each partition sorts its rows and joins their texts into chunks of bounded
  size; only the chunks are gathered and fed to MD5 in key order, so no value
  or batch in that last task grows with the table.
* ``table_digest``: an order-free fingerprint computed with partial
  aggregation (a sum of per-row hash prefixes), the form to use at scale.
* ``ordered_concat``: the same chunking for reports that must return one
  delimited text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.functions.text import row_text
from backstitch.session import shuffle_partitions

CHUNK_SCHEMA = "_first long, _chunk string"

# Upper bound, in characters, of one chunk of joined texts. Chunks, not
# partitions, are what the final step handles, so its memory stays bounded
# however large a partition grows.
CHUNK_CHARS = 1 << 16


def _chunks(pieces: DataFrame, sep: str, partitions: int | None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Texts joined in key order, cut into chunks of at most about ``chunk_chars`` characters.

    Each chunk carries the key of its first text, so sorting chunks by that
    key restores the global order.
    """
    parts = partitions or shuffle_partitions(pieces.sparkSession)

    def join_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts: list[int] = []
        chunks: list[str] = []
        current: list[str] = []
        size = 0
        first = None
        for batch in batches:
            for key, text in zip(batch["_o"].tolist(), batch["_t"].tolist()):
                if first is None:
                    first = int(key)
                current.append(text)
                size += len(text) + len(sep)
                if size >= chunk_chars:
                    firsts.append(first)
                    chunks.append(sep.join(current))
                    current, size, first = [], 0, None
            if len(chunks) >= 64:
                yield pd.DataFrame({"_first": firsts, "_chunk": chunks})
                firsts, chunks = [], []
        if current:
            firsts.append(first)
            chunks.append(sep.join(current))
        if chunks:
            yield pd.DataFrame({"_first": firsts, "_chunk": chunks})

    return (
        pieces.repartitionByRange(parts, "_o")
        .sortWithinPartitions("_o")
        .mapInPandas(join_partition, CHUNK_SCHEMA)
    )


def _pieces(df: DataFrame, text: Column, order: str) -> DataFrame:
    return df.select(F.col(order).cast("long").alias("_o"), text.alias("_t")).where(
        F.col("_t").isNotNull()
    )


def ordered_checksum(
    df: DataFrame, text: Column, order: str, sep: str = ",", partitions: int | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row, ``checksum``: lowercase hex MD5 of the non-null ``text`` values in ``order``.

    Values are joined by ``sep`` and encoded as UTF-8; the checksum is null
    when no value is non-null. ``order`` must be an integral, unique key.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = hashlib.md5()
        seen = False
        sep_bytes = sep.encode("utf-8")
        for batch in batches:
            for chunk in batch["_chunk"].tolist():
                if seen:
                    digest.update(sep_bytes)
                digest.update(chunk.encode("utf-8"))
                seen = True
        yield pd.DataFrame({"checksum": [digest.hexdigest() if seen else None]})

    folded = (
        _chunks(_pieces(df, text, order), sep, partitions, chunk_chars)
        .repartition(1)
        .sortWithinPartitions("_first")
        .mapInPandas(fold, "checksum string")
    )
    return folded.agg(F.max("checksum").alias("checksum"))


def ordered_checksums_by(
    df: DataFrame, text: Column, order: str, by: Column, sep: str = ",", partitions: int | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """``group`` and ``checksum`` per value of ``by``: the ordered checksum of each group separately.

    With ``by`` an id range (for example ``floor(entity_id / 1000000)``) every
    group is hashed by its own task, so the check scales out; two tables agree
    when all their group checksums do.
    """

    def fold(batch: pd.DataFrame) -> pd.DataFrame:
        digest = hashlib.md5()
        ordered = batch.sort_values("_first")
        digest.update(sep.join(ordered["_chunk"].tolist()).encode("utf-8"))
        return pd.DataFrame({"group": [batch["_group"].iloc[0]], "checksum": [digest.hexdigest()]})

    keyed = df.select(by.cast("long").alias("_group"), F.col(order).cast("long").alias("_o"),
                      text.alias("_t")).where(F.col("_t").isNotNull())
    parts = partitions or shuffle_partitions(df.sparkSession)

    def join_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("_group", sort=False):
                out = []
                for start in range(0, len(rows), 4096):
                    piece = rows.iloc[start:start + 4096]
                    out.append((int(group), int(piece["_o"].iloc[0]), sep.join(piece["_t"].tolist())))
                yield pd.DataFrame(out, columns=["_group", "_first", "_chunk"])

    chunks = (
        keyed.repartitionByRange(parts, "_group", "_o")
        .sortWithinPartitions("_group", "_o")
        .mapInPandas(join_partition, "_group long, _first long, _chunk string")
    )
    return chunks.groupBy("_group").applyInPandas(fold, "group long, checksum string")


def ordered_concat(
    df: DataFrame, text: Column, order: str, sep: str = ",", partitions: int | None = None,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row, ``text``: the non-null values joined by ``sep`` in ``order``; null if none.

    Sorting and joining happen per range partition; the final step only joins
    the chunks (the result is one value, so it is as large as the input).
    """
    chunks = _chunks(_pieces(df, text, order), sep, partitions, chunk_chars)
    return chunks.agg(
        F.expr(f"listagg(_chunk, '{sep}') WITHIN GROUP (ORDER BY _first)").alias("text")
    )


def table_digest(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` and ``digest``, an order-free fingerprint of the table.

    ``digest`` is the decimal text of the sum, over rows, of the integer read
    from the first 15 hex digits of the MD5 of the row's length-prefixed text
    (see ``row_text``). Equal multisets of rows give equal digests.
    """
    cols = list(cols or df.columns)
    prefix = F.conv(F.substring(F.md5(row_text(df, cols)), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(prefix), F.lit(0).cast("decimal(38,0)")).cast("string").alias("digest"),
    )
