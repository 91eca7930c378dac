"""Text scores by context-tree weighting over bytes.

Each byte is eight binary decisions. For every context of up to ``DEPTH``
preceding bytes a node counts how each decision went, and gives a
Krichevsky-Trofimov estimate. A node's weight between its own estimate and that
of longer contexts follows from how well each explains the training texts, so
the prediction mixes all depths. Every context has its own nodes.

The model is a table of the corpus's distinct six-byte strings with their
log-probabilities, and grows with the corpus. Strings are sorted by their
context, nearest byte first, so one stretch of rows holds all that is needed for
contexts of three bytes or more. The nodes of shorter contexts, at most 2**25
numbers for any corpus, are weighed once and sent to all tasks.

Texts look up their strings in a table of ``SLOTS`` places, each with the most
frequent string that falls there; all other strings are joined. In the same way
the ``FREQUENT`` most common words, whose exact counts the unigram base score
needs, are sent to all tasks and other words are joined.

Texts are scored with A-Z read as a-z. Null and empty texts are just their end.
Rows that repeat, or share an id, are scored one by one. Texts whose id has
checksum 0 modulo 10 are held out of the training.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.llm.arrays import BASE, PrefixHash, byte_table, mix, space_separated, text_blocks, words
from backstitch.llm.storage import stored
from backstitch.tables import read_table

DEPTH = 5
# Contexts up to this many bytes are weighed for the whole corpus at once.
SHARED_DEPTH = 2
SLOTS = 1 << 22
FREQUENT = 1 << 18
END_WORD = 1
BLOCK_ROWS = 1 << 19


def context_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the ``DEPTH`` bytes before each byte, nearest first, and the byte, as one number; its text); texts end with a byte 0."""
    n = len(offsets) - 1
    lower = (byte_table(lower=True) - np.uint64(1))[data]
    row = np.repeat(np.arange(n), np.diff(offsets))
    padded = np.zeros(len(data) + DEPTH * (n + 1), np.uint64)
    place = np.arange(len(data)) + DEPTH * (row + 1)
    padded[place] = lower
    scored = np.concatenate([place, offsets[1:] + DEPTH * np.arange(1, n + 1)])
    key = np.zeros(len(padded), np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        key[DEPTH:] = (key[DEPTH:] << np.uint64(8)) | padded[DEPTH - back:len(padded) - back]
    return key[scored], np.concatenate([row, np.arange(n)])


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every token: the words, then one end per text."""
    start, end, row = words(data, offsets, space_separated())
    found = PrefixHash(byte_table(lower=True)[data]).range(start, end).view(np.int64)
    n = len(offsets) - 1
    return np.concatenate([found, np.full(n, END_WORD)]), np.concatenate([row, np.arange(n)])


def log_factor(n: np.ndarray) -> np.ndarray:
    """log of 1/2 * 3/2 * ... * (n - 1/2), by Stirling's series beyond small ``n``."""
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(32) + 0.5))])
    x = np.maximum(n, 32) + 0.5
    series = x * np.log(x) - x - np.log(x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 0.5 * np.log(2)
    return np.where(n < 32, small[np.minimum(n, 32).astype(int)], series)


def log_factorial(n: np.ndarray) -> np.ndarray:
    small = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 33)))])
    x = np.maximum(n, 32) + 1
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 32, small[np.minimum(n, 32).astype(int)], series)


def mixture(key: np.ndarray, n: np.ndarray, depth: int, stop: int, below: list[np.ndarray] | None = None):
    """Weigh the nodes of contexts of ``depth`` to ``stop`` bytes above sorted strings that occur ``n`` times.

    Yields for each bit of the last byte: per string, how a longer context's
    probability p of a 1 turns into ``offset + keep * p``, the probability
    ``alone`` if no longer context is known, and whether any is known here; and
    the first string and the log weight of each node of the shortest contexts.
    ``below`` holds, per bit, the log weights of longer contexts for each node.
    """
    last = key & np.uint64(255)
    for bit in range(8):
        side = (last >> np.uint64(7 - bit)) & np.uint64(1)
        offset, keep = np.zeros(len(key)), np.ones(len(key))
        alone, known = np.full(len(key), 0.5), np.zeros(len(key), bool)
        first = weight = None
        for level in range(depth, stop - 1, -1):
            context = key >> np.uint64(8 * (depth - level + 1))
            _, start, place = np.unique(context << np.uint64(bit) | last >> np.uint64(8 - bit), return_index=True, return_inverse=True)
            total, ones = np.bincount(place, n), np.bincount(place, n * side)
            own = log_factor(total - ones) + log_factor(ones) - log_factorial(total)
            if level < depth:
                longer = np.bincount(place[first], weight, len(start))
            else:
                longer = own if below is None else below[bit]
            both = np.logaddexp(own, longer)
            share = np.ones(len(start)) if level == DEPTH else np.exp(own - both)
            first, weight = start, both - np.log(2)
            # A context that never occurred says nothing, so the longest that did decides alone.
            share = np.where(total > 0, share, 0)[place]
            chance = ((ones + 0.5) / (total + 1))[place]
            offset, keep = offset + share * (chance - offset), keep * (1 - share)
            alone += np.where(known, share, total[place] > 0) * (chance - alone)
            known |= total[place] > 0
        yield offset, keep, alone, known, first, weight


# Probabilities from long contexts are kept in one byte each: log-odds from -12 to 12 (0: no such context).
CHANCE = 1 / (1 + np.exp(-(np.arange(256) - 1) * 24 / 254 + 12))


def sorted_blocks(batches, size: int):
    """Rows sorted by key in blocks that never part strings with the same three bytes before the last one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < size:
            continue
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        group = rows.column("key").to_numpy() >> 24
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield rows.slice(0, cut)
        waiting = [rows.slice(cut)]
    if sum(b.num_rows for b in waiting):
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def node_ids(key: np.ndarray, bit: int) -> np.ndarray:
    """The node of the last ``SHARED_DEPTH`` context bytes that decides the given bit; ``key`` ends with those and the byte."""
    return (key >> np.uint64(8)) << np.uint64(8) | np.uint64(1 << bit) | (key & np.uint64(255)) >> np.uint64(8 - bit)


def shorten(key: np.ndarray) -> np.ndarray:
    return key >> np.uint64(8 * (DEPTH + 1 - SHARED_DEPTH)) << np.uint64(8) | key & np.uint64(255)


def weigh_long(batches, block_rows: int = BLOCK_ROWS):
    """From sorted (key, n, seen): strings with their long contexts' probabilities (kind 0), and sums for short contexts:
    log weights per node (kind 1) and counts per string (kind 2)."""
    for rows in sorted_blocks(batches, block_rows):
        key, n = rows.column("key").to_numpy().astype(np.uint64), rows.column("n").to_numpy().astype(float)
        short, code = shorten(key), np.zeros(len(key), np.uint64)
        parts = []
        for bit, (_, _, alone, known, first, weight) in enumerate(mixture(key, n, DEPTH, SHARED_DEPTH + 1)):
            odds = np.clip(np.rint((np.log(alone / (1 - alone)) + 12) * 254 / 24), 0, 254).astype(np.uint64) + np.uint64(1)
            code |= np.where(known, odds, np.uint64(0)) << np.uint64(8 * bit)
            node, place = np.unique(node_ids(short[first], bit), return_inverse=True)
            parts.append((1, node, np.bincount(place, weight)))
        string, place = np.unique(short, return_inverse=True)
        parts.append((2, string, np.bincount(place, n)))
        yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(key), np.int32)), pa.array(key.view(np.int64)), rows.column("seen"),
                                          pa.array(code.view(np.int64)), pa.nulls(len(key), pa.float64())], WEIGHED)
        for kind, ids, value in parts:
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), kind, np.int32)), pa.array(ids.view(np.int64)), none, none,
                                              pa.array(value)], WEIGHED)


WEIGHED = ["kind", "key", "seen", "code", "value"]


def weigh_short(sums: pa.Table) -> tuple[np.ndarray, ...]:
    """(node, offset, keep, alone) of all short contexts, sorted by node."""
    kind = sums.column("kind").to_numpy()
    key, value = sums.column("key").to_numpy().astype(np.uint64), sums.column("value").to_numpy()
    order = np.lexsort((key, kind))
    kind, key, value = kind[order], key[order], value[order]
    nodes, weights, strings, n = key[kind == 1], value[kind == 1], key[kind == 2], value[kind == 2]
    top = np.frexp((nodes & np.uint64(255)).astype(float))[1] - 1  # the bit that a node decides
    found = []
    for bit, (offset, keep, alone, *_) in enumerate(mixture(strings, n, SHARED_DEPTH, 0, [weights[top == bit] for bit in range(8)])):
        node, first = np.unique(node_ids(strings, bit), return_index=True)
        found.append((node, offset[first], keep[first], alone[first]))
    node, *values = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(node)
    return node[order], *(column[order].astype(np.float32) for column in values)


def log_probability(key: np.ndarray, code: np.ndarray, short: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 of the mixture's probability of each string's last byte after the others."""
    node, offset, keep, alone = short
    total = np.zeros(len(key))
    for bit in range(8):
        at = np.searchsorted(node, node_ids(shorten(key), bit))
        long = (code >> np.uint64(8 * bit)) & np.uint64(255)
        chance = np.where(long > 0, offset[at] + keep[at] * CHANCE[long], alone[at])
        total += np.log10(np.where((key >> np.uint64(7 - bit)) & np.uint64(1), chance, 1 - chance))
    return total


def slot_of(key: np.ndarray, slots: int) -> np.ndarray:
    return (mix(key * np.uint64(BASE)) % np.uint64(slots)).astype(np.int64)


def count_corpus(batches):
    """(kind, key, n, seen) of a task's words (kind 0) and byte strings (kind 1), summed per block; n leaves out held-out texts."""
    for rows, data, offsets in text_blocks(batches, max_bytes=4 << 20):
        held_out = rows.column("held_out").to_numpy(zero_copy_only=False)
        for kind, keys in ((0, word_keys), (1, context_strings)):
            found, row = keys(data, offsets)
            out = held_out[row]
            for part, train in ((found[~out], 1), (found[out], 0)):
                key, n = np.unique(part.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(n * train),
                                                  pa.array(n)], ["kind", "key", "n", "seen"])


def string_scores(counts: DataFrame, slots: int, block_rows: int) -> DataFrame:
    """(key, slot, seen, score) of all byte strings, from (key, n, seen)."""
    spark = counts.sparkSession
    weighed = stored(counts.select("key", "n", "seen").repartition(F.shiftright("key", 24)).sortWithinPartitions("key")
                     .mapInArrow(lambda batches: weigh_long(batches, block_rows), "kind int, key long, seen long, code long, value double"))
    sums = weighed.where("kind > 0").groupBy("kind", "key").agg(F.sum("value").alias("value"))
    short = spark.sparkContext.broadcast(weigh_short(sums.toArrow()))

    def score(batches):
        for rows in batches:
            key, code = (rows.column(c).to_numpy().astype(np.uint64) for c in ("key", "code"))
            yield pa.RecordBatch.from_arrays([
                rows.column("key"), pa.array(slot_of(key, slots)), rows.column("seen"),
                pa.array(log_probability(key, code, short.value).astype(np.float32))], ["key", "slot", "seen", "score"])

    return stored(weighed.where("kind = 0").select("key", "code", "seen").mapInArrow(score, "key long, slot long, seen long, score float"))


def by_text(values: np.ndarray, row: np.ndarray, n: int) -> pa.ListArray:
    """The values of each of ``n`` texts."""
    ends = np.r_[0, np.cumsum(np.bincount(row, minlength=n))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[np.argsort(row, kind="stable")]))


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS, frequent_words: int = FREQUENT,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row, in log10 units.

    The last three arguments bound the tables sent to tasks and the rows weighed at once; they don't change the scores.
    """
    spark = docs.sparkSession
    plain = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                        (F.crc32(F.coalesce(docs[doc_id].cast("string"), F.lit(""))) % 10 == 0).alias("held_out"))
    counts = stored(plain.select("text", "held_out").mapInArrow(count_corpus, "kind int, key long, n long, seen long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    vocabulary = counts.where("kind = 0 and n > 0").select(F.col("key").alias("word"), F.col("n").alias("c"))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    frequent = vocabulary.orderBy(F.desc("c"), "word").limit(frequent_words).toArrow().sort_by("word")
    strings = string_scores(counts.where("kind = 1"), slots, block_rows)
    best = strings.groupBy("slot").agg(F.max(F.struct("seen", "key", "score")).alias("best")).select("best.key", "best.score").toArrow()
    shared = spark.sparkContext.broadcast((
        best.column("key").to_numpy(), best.column("score").to_numpy(),
        frequent.column("word").to_numpy(), frequent.column("c").to_numpy()))

    def score(batches):
        common_strings, common_scores, known, known_counts = shared.value
        at = slot_of(common_strings.astype(np.uint64), slots)
        held, value = np.full(slots, 2**64 - 1, np.uint64), np.zeros(slots, np.float32)
        held[at], value[at] = common_strings, common_scores
        for rows, data, offsets in text_blocks(batches):
            n = rows.num_rows
            key, key_row = context_strings(data, offsets)
            at = slot_of(key, slots)
            hit = held[at] == key
            scores = np.bincount(key_row, np.where(hit, value[at], 0), n)
            word, row = word_keys(data, offsets)
            at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
            common = known[at] == word if len(known) else np.zeros(len(word), bool)
            logs = np.bincount(row[common], np.log10(known_counts[at[common]] + 0.1), n)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("held_out"), pa.array(np.bincount(row, minlength=n)),
                pa.array(np.bincount(row[common], minlength=n)), pa.array(logs), pa.array(scores),
                by_text(word[~common], row[~common], n), by_text(key[~hit].view(np.int64), key_row[~hit], n)],
                ["doc_id", "held_out", "n_tokens", "n_common", "logs", "common_score", "words", "strings"])

    kind = plain.schema["doc_id"].dataType.simpleString()
    scored = plain.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_common long, logs double, "
                                     "common_score double, words array<long>, strings array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("words").alias("word")).join(vocabulary, "word", "left").groupBy("row").agg(
        F.count("c").alias("n_rare"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + F.lit(0.1))).alias("rare_logs"))
    rare_strings = scored.select("row", F.explode("strings").alias("key")).join(strings.select("key", "score"), "key").groupBy("row").agg(
        F.sum("score").alias("rare_score"))
    per_token = F.log10(F.lit(total + 0.1 * (distinct + 1)))
    return scored.drop("words", "strings").join(rare, "row", "left").join(rare_strings, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def score_report(spark, folder: str) -> DataFrame:
    """How likely every document is to a model of the corpus, beside a word-frequency score."""
    return score_texts(read_table(spark, folder, "documents"))
