"""Quality rules as a cascade that rejects most for the least work first.

Text statistics are built from Spark's own functions, so no row leaves the JVM.
``order_rules`` times each rule and counts what it rejects on a small sample,
and sorts the rules by rejections per second. ``cascade`` applies them in that
order as one short-circuit condition: a text that one rule has rejected is not
tested by the later ones. The order changes the work, never which texts stay.

Null and empty texts have no words; every statistic is 0 and they are rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.tables import read_table

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
SAMPLE_ROWS = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda bare: F.when(F.length(bare) > 0, F.split(bare, GAP))
               .otherwise(F.array().cast("array<string>")))


def word_chars(words: Column) -> Column:
    """Code points inside words."""
    return F.length(F.array_join(words, "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def n_repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hash. Positions are only sorted for texts in
    which a hash occurs twice, so the usual text costs one pass.
    """

    def hashes() -> Column:
        each = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(each, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ranked: Column) -> Column:
        same = F.filter(ranked, lambda w, i: F.coalesce(w.h == F.get(ranked, i - 1).h, F.lit(False))
                        | F.coalesce(w.h == F.get(ranked, i + 1).h, F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(same, lambda w: F.array(w.p, w.p + 1, w.p + 2)))))

    def count(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(ranked, covered))

    return let(hashes(), count).cast("long")


class TextStatistics:
    """The statistics that rules test, each an expression that costs nothing until it is evaluated."""

    def __init__(self, text: Column, words: Column):
        self.n_words = F.size(words).cast("long")
        self.word_chars = word_chars(words)
        self.n_symbols = n_symbols(text)
        self.n_dup_lines = n_dup_lines(text)
        self.n_repeat_words = n_repeat_words(words)


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Reject a text when ``rejects(statistics)`` is true; ``statistics`` has the columns of ``STATISTICS``."""

    name: str
    rejects: Callable[[TextStatistics], Column]


RULES = (
    Rule("few_words", lambda s: s.n_words < 50),
    Rule("repeated_windows", lambda s: s.n_repeat_words * 100 > s.n_words * 50),
    Rule("symbols", lambda s: s.n_symbols * 100 > s.n_words * 30),
    Rule("word_length", lambda s: (s.word_chars < s.n_words * 2) | (s.word_chars > s.n_words * 20)),
    Rule("repeated_lines", lambda s: s.n_dup_lines * 10 > s.n_words),
)


def rejected(statistics, rules: list[Rule] | tuple[Rule, ...] = RULES) -> Column:
    """Whether any rule rejects; rules after the first that does are not evaluated."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(statistics), F.lit(True)).otherwise(verdict)
    return verdict


def text_rejected(text: Column, rules: list[Rule] | tuple[Rule, ...] = RULES) -> Column:
    """``rejected`` for a text column, which is split into words once."""
    return let(split_words(text), lambda words: rejected(TextStatistics(text, words), rules))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on about ``sample_rows`` texts, best first."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(docs[text].alias("text")).sample(fraction=min(1.0, sample_rows / total), seed=11)
    sample = sample.coalesce(docs.sparkSession.sparkContext.defaultParallelism).checkpoint()
    sample.count()  # so that no rule's time holds the start of the readers
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        hits = sample.where(text_rejected(F.col("text"), [rule])).count()
        worth[rule.name] = hits / (time.perf_counter() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def cascade(docs: DataFrame, rules: list[Rule] | tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The texts that no rule rejects, all columns unchanged."""
    return docs.where(~text_rejected(docs[text], rules))


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the columns of ``STATISTICS`` for every text."""

    def measure(words: Column) -> Column:
        found = TextStatistics(docs[text], words)
        return F.struct(*[getattr(found, name).alias(name) for name in STATISTICS])

    return docs.select(docs[doc_id].alias("doc_id"), F.inline(F.transform(F.array(split_words(docs[text])), measure)))


def quality_report(spark, folder: str) -> DataFrame:
    """Which documents are good enough to train on, and the statistics behind the verdict."""
    docs = read_table(spark, folder, "documents")
    found = text_statistics(docs)
    base_failed = (found.n_words < 50) | (found.n_repeat_words * 100 > found.n_words * 50)
    return found.select("*", base_failed.alias("base_failed"),
                        (~base_failed & ~rejected(found, order_rules(docs))).alias("kept"))
