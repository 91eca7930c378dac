"""Which tokens of two tokenizers cover the same text: a byte-level vocabulary (A) and a piece vocabulary (B).

Both read the text with a space in front. The spans that the libraries return are
coarse cuts: they count characters for A, and put all bytes of a character that B
has no piece for on its last token. Inside such characters the tokens' own bytes
say where each one ends. Where tokens of A and B end together, a group ends, and
every overlap of two tokens is a link. Links are counted over the whole corpus,
which tells usual counterparts from chance ones.

Words repeat, so a text is cut at single spaces between other characters, where
both tokenizers always begin a token, and a worker aligns each different word
once.

Null and empty texts have no tokens, nor do texts that one of the tokenizers does
not give back byte by byte. Ids may be null or repeat: each row is a text of its
own, and repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backstitch.llm.arrays import PrefixHash, byte_table, text_blocks
from backstitch.llm.byte_tokens import byte_alphabet
from backstitch.llm.storage import stored
from backstitch.operators.skew import join_dimension
from backstitch.tables import read_table

# Different words that a worker remembers before it starts anew, and that it aligns at a time.
KNOWN_WORDS = 1 << 19
NEW_WORDS = 1 << 12

# First bytes of characters that are never white space, which ends and begins a few two- and three-byte characters too.
SOLID = np.ones(256, bool)
SOLID[:0x21] = SOLID[0x80:0xC3] = SOLID[0xE1:0xE4] = False


class Vocabulary:
    """The bytes of each token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[ragged(self.start[ids], size)]


def ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All of ``start[i] .. start[i] + size[i] - 1``, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def token_ends(begin: np.ndarray, end: np.ndarray, size: np.ndarray, word: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where tokens end, from their spans and, inside characters, from their numbers of bytes.

    ``word`` is each token's word and ``start`` where each word starts. Tokens before a word's first usable span,
    such as a lone space that the tokenizer has put there, are counted from that start.
    """
    whole = end > begin
    whole[:-1] &= begin[1:] >= end[:-1]
    last = np.maximum.accumulate(np.where(whole, np.arange(len(end)), -1))
    first = np.searchsorted(word, word)
    so_far = np.cumsum(size)
    known = last >= first
    return so_far + np.where(known, end[last] - so_far[last], start[word] - so_far[first] + size[first])


class Aligner:
    """Aligned words of a byte-level vocabulary at ``tokens_path`` and a piece vocabulary at ``pieces_path``."""

    def __init__(self, tokens_path: str, pieces_path: str):
        self.tokens = Tokenizer.from_file(tokens_path)
        self.tokens.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        alphabet = byte_alphabet()
        names = [self.tokens.id_to_token(i) or "" for i in range(self.tokens.get_vocab_size())]
        self.a = Vocabulary([bytes(alphabet[c] for c in t) if all(c in alphabet for c in t) else t.encode() for t in names])
        ids = range(self.pieces.get_piece_size())
        self.b = Vocabulary([bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                             else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids])
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.groups: list[str] = []
        # Per word: tokens of A and of B, groups, links; -1 tokens of A where a tokenizer changes the word.
        self.counts = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Align ``words``, each with the space before it, and remember them in this order."""
        texts = [w.decode() for w in words]
        sizes = np.array([len(w) for w in words])
        start = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8)
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first_char = np.searchsorted(chars, start)

        found = self.tokens.encode_batch(texts, add_special_tokens=False)
        count_a = np.array([len(f.ids) for f in found])
        ids_a = np.fromiter(chain.from_iterable(f.ids for f in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(f.offsets for f in found)), np.int64).reshape(-1, 2)
        spans = chars[spans + np.repeat(first_char, count_a)[:, None]]
        word_a = np.repeat(np.arange(len(words)), count_a)
        end_a = token_ends(spans[:, 0], spans[:, 1], self.a.size[ids_a], word_a, start)

        # This tokenizer puts the first space there itself.
        found = self.pieces.encode([w[1:] for w in words], return_type="offset_mapping", num_threads=1)
        count_b = np.array([len(f["ids"]) for f in found])
        ids_b = np.fromiter(chain.from_iterable(f["ids"] for f in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(f["offsets"] for f in found)), np.int64).reshape(-1, 2)
        spans += np.repeat(start + 1, count_b)[:, None]
        word_b = np.repeat(np.arange(len(words)), count_b)
        end_b = token_ends(spans[:, 0], spans[:, 1], self.b.size[ids_b], word_b, start)

        same = self._gives_back(self.a, ids_a, word_a, data, sizes) & self._gives_back(self.b, ids_b, word_b, data, sizes)
        keep_a, keep_b = same[word_a], same[word_b]
        ids_a, end_a, ids_b, end_b = ids_a[keep_a], end_a[keep_a], ids_b[keep_b], end_b[keep_b]
        cuts = np.union1d(end_a, end_b)
        word = np.searchsorted(start, cuts - 1, "right") - 1
        links = ids_a[np.searchsorted(end_a, cuts)] * len(self.b.size) + ids_b[np.searchsorted(end_b, cuts)]
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        group_word = np.searchsorted(start, shared - 1, "right") - 1
        counts = np.stack([np.where(same, count_a, -1), np.where(same, count_b, 0),
                           np.bincount(group_word, minlength=len(words)), np.bincount(word, minlength=len(words))], 1)
        self.counts = np.concatenate([self.counts, counts])
        self.links = np.concatenate([self.links, links])
        self._name_groups(ids_a, np.searchsorted(end_a, shared, "right"), ids_b, np.searchsorted(end_b, shared, "right"),
                          counts[:, 2])

    @staticmethod
    def _gives_back(vocabulary: Vocabulary, ids: np.ndarray, word: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per word: do its tokens' bytes make up the word?"""
        same = np.bincount(word, vocabulary.size[ids], len(sizes)).astype(np.int64) == sizes
        of = np.repeat(np.arange(len(sizes)), sizes)
        kept = same[of]
        wrong = vocabulary.decode(ids[same[word]]) != data[kept]
        same[of[kept][wrong]] = False
        return same

    def _name_groups(self, ids_a, until_a, ids_b, until_b, per_word) -> None:
        a, b = list(map(str, ids_a.tolist())), list(map(str, ids_b.tolist()))
        names, i, j = [], 0, 0
        for k, m in zip(until_a.tolist(), until_b.tolist()):
            names.append(f"{a[i] if k == i + 1 else ','.join(a[i:k])}|{b[j] if m == j + 1 else ','.join(b[j:m])}")
            i, j = k, m
        at = 0
        for n in per_word.tolist():
            self.groups.append(names[at] if n == 1 else ";".join(names[at:at + n]))
            at += n

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the word, number of the text) for all words of the texts in ``data``."""
        n = len(data)
        at = np.flatnonzero(data == 0x20)
        at = at[(at > 0) & (at < n - 1)]
        before = data[at - 1]
        for back in (2, 3, 4):
            before = np.where((before & 0xC0) == 0x80, data[np.maximum(at - back, 0)], before)
        start = np.union1d(at[SOLID[before] & SOLID[data[at + 1]]], offsets[:-1][np.diff(offsets) > 0])
        end = np.append(start[1:], n)
        keys = PrefixHash(byte_table(lower=False)[data]).range(start, end)
        keys, first, word = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        keys = keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        raw = data.tobytes() if new else b""
        for some in (new[i:i + NEW_WORDS] for i in range(0, len(new), NEW_WORDS)):
            for i in some:
                self.known[keys[i]] = len(self.known)
            self.learn([raw[start[first[i]]:end[first[i]]] for i in some])
        numbers = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        return numbers[word], np.searchsorted(offsets, start, "right") - 1


@lru_cache(maxsize=1)
def aligner(tokens_path: str, pieces_path: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(tokens_path, pieces_path)


def aligned_texts(df: DataFrame, tokens_path: str, pieces_path: str, text: str, digest: bool) -> DataFrame:
    """Per row: row, id, n_a, n_b, n_groups, n_links, groups, and its different links with how often each occurs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokens_path, pieces_path)
        pairs = len(both.a.size) * len(both.b.size)
        for rows, data, offsets in text_blocks(batches):
            n = rows.num_rows
            word, of = both.words(data, offsets) if len(data) else (np.empty(0, np.int64), np.empty(0, np.int64))
            broken = np.zeros(n, bool)
            broken[of[both.counts[word, 0] < 0]] = True
            word, of = word[~broken[of]], of[~broken[of]]
            counts = both.counts[word]
            sums = [np.bincount(of, counts[:, i], n).astype(np.int64) for i in range(4)]
            until = np.searchsorted(of, np.arange(n), "right")
            names = list(map(both.groups.__getitem__, word.tolist()))
            groups = [";".join(names[a:b]) for a, b in zip([0, *until[:-1].tolist()], until.tolist())]
            if digest:
                groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
            begin = np.cumsum(both.counts[:, 3]) - both.counts[:, 3]
            links = both.links[ragged(begin[word], counts[:, 3])] + np.repeat(of, counts[:, 3]) * pairs
            links, times = np.unique(links, return_counts=True)
            borders = np.searchsorted(links, np.arange(n + 1) * pairs).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("id"), *map(pa.array, sums), pa.array(groups, pa.string()),
                 pa.ListArray.from_arrays(borders, links % pairs), pa.ListArray.from_arrays(borders, times.astype(np.int64))],
                names=["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    return df.select("row", "id", F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).alias("text")).mapInArrow(
        align, f"row long, id {df.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
               "groups string, links array<long>, times array<long>")


def align_tokenizers(df: DataFrame, tokens_path: str, pieces_path: str, id_col: str = "doc_id", text: str = "text",
                     digest: bool = False) -> DataFrame:
    """How the tokens of two vocabularies cover each text of ``df``.

    Returns the id, n_a and n_b (tokens), n_groups, n_links, n_best (links that
    are their B token's most frequent ones in the corpus), count_sum (how often
    the text's links occur in the corpus, added up) and groups: the ids of each
    group as ``a1,a2|b1``, joined by ';', or the SHA-256 of that if ``digest``.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text).alias("text"))
    texts = stored(aligned_texts(rows, tokens_path, pieces_path, "text", digest))
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    links = texts.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select(
        "row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    counts = links.groupBy("link").agg(F.sum("times").alias("count")).withColumn("piece", F.col("link") % pieces)
    counts = stored(counts)
    best = counts.groupBy("piece").agg(F.max("count").alias("most"))
    rated = stored(counts.join(best, "piece").select(
        F.col("link").alias("known"), "count", (F.col("count") == F.col("most")).alias("best")))
    sums = join_dimension(links, "link", rated, "known", "inner", skewed=True).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return texts.drop("links", "times").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups")


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two public vocabularies over all ``documents``, groups as SHA-256."""
    models = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(read_table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"),
                             os.path.join(models, "piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
