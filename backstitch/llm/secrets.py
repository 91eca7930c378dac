"""Credentials in texts, including those whose parts only mean something together.

Assignments such as ``token = "..."``, access key ids and long hexadecimal
strings count by themselves. Weak parts (account names, random-looking strings,
endpoints) are ordinary text alone; an interval join links parts of one text
that lie within ``SCOPE`` code points of each other, and a weak part counts only
if a complementary part is in its scope: a random string needs an account or an
endpoint, an account needs a random string, and an endpoint needs both.

Everything is built from Spark's own functions. Positions are in code points,
ends exclusive. Null and empty texts have no spans. Rows with equal id and text
get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstitch.llm.quality import let
from backstitch.tables import read_table

SCOPE = 200
MASK = "[secret]"

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Weak parts; each alternative is told apart again by ENDPOINT and ACCOUNT.
ENDPOINT = r"[a-z]{2,10}://"
ACCOUNT = r"""(?:[Uu]ser|[Ll]ogin|[Aa]ccount|[Cc]lient_?[Ii]d|[Kk]ey_?[Ii]d)["']?\x20*[:=]"""
PART = ENDPOINT + r"""[^\s"'<>]+|""" + ACCOUNT + r"""\x20*["']?[A-Za-z0-9@+/_.-]+|[A-Za-z0-9+/_=-]{32,}"""

KINDS = ("assign", "access", "hex")
SPAN = "struct<start:int,end:int,kind:string>"
SPANS = f"array<{SPAN}>"
# Matches that are gathered before they are joined to those of the rest of a text.
BLOCK = 256


def running(n: Column, step: Callable[[Column, Column], tuple[Column, Column]], item: str) -> Column:
    """Array of ``n`` items, one or more: ``step(at, i)`` gives the next ``at``, which begins at 0, and item ``i``.

    Items are gathered ``BLOCK`` at a time and joined once, as adding to one long
    array copies it for every item.
    """
    begin = F.lit(0).alias("at")

    def gather(at: Column, first: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            after, made = step(done.at, i)
            return F.struct(after.alias("at"), F.concat(done.out, F.array(made)).alias("out")).cast(f"struct<at:int,out:array<{item}>>")

        start = F.struct(at.alias("at"), F.array().alias("out")).cast(f"struct<at:int,out:array<{item}>>")
        return F.aggregate(F.sequence(first, F.least(first + BLOCK, n) - 1), start, add)

    def join(done: Column, first: Column) -> Column:
        return let(gather(done.at, first), lambda block: F.struct(
            block.at.alias("at"), F.concat(done.out, F.array(block.out)).alias("out")).cast(f"struct<at:int,out:array<array<{item}>>>"))

    none = F.struct(begin, F.array().alias("out")).cast(f"struct<at:int,out:array<array<{item}>>>")
    return F.aggregate(F.sequence(F.lit(0), n - 1, F.lit(BLOCK)), none, join, lambda done: F.flatten(done.out))


def spans(text: Column, pattern: str, kind: Column | None = None, least_group: tuple[int, int] | None = None) -> Column:
    """Array of (start, end, kind) of the pattern's matches; ``kind`` may be made from the match by a function.

    ``least_group`` (group, length) drops matches whose group is shorter. The
    text between matches gives the positions.
    """

    def located(found: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def step(at: Column, i: Column) -> tuple[Column, Column]:
                start = at + F.length(F.get(gaps, i))
                end = start + F.length(F.get(found, i))
                name = kind(F.get(found, i)) if callable(kind) else F.lit(kind)
                return end, F.struct(start.alias("start"), end.alias("end"), name.alias("kind"))

            return running(F.size(found), step, SPAN)

        every = let(F.split(text, pattern, -1), walk)
        if least_group:
            group, length = least_group
            every = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda groups: F.filter(
                every, lambda _, i: F.length(F.get(groups, i)) >= length))
        return F.when(F.size(found) > 0, every).otherwise(F.array().cast(SPANS))

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0)), located)


def _part_kind(found: Column) -> Column:
    return (F.when(found.rlike("^" + ENDPOINT), F.lit("endpoint")).when(found.rlike("^" + ACCOUNT), F.lit("account"))
            .when(found.rlike("[0-9]") & found.rlike("[A-Za-z]"), F.lit("string")).otherwise(F.lit("")))


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The rows of ``parts(key, start, end, kind)`` that have their complementary parts within ``scope``.

    Texts are cut into cells of ``scope`` code points. A part looks into the
    cells its scope touches, so no text's parts are compared pair by pair
    across its whole length.
    """
    cell = F.floor(F.col("start") / scope)
    near = parts.withColumn("cell", F.explode(F.sequence(cell - 1, F.floor(F.col("end") / scope) + 1)))
    other = parts.withColumn("cell", F.explode(F.sequence(cell, F.floor(F.col("end") / scope)))) \
        .groupBy("key", "cell", F.col("kind").alias("other")) \
        .agg(F.collect_set(F.struct("start", "end")).alias("there"))
    reach = F.exists("there", lambda o: (o.start <= F.col("end") + scope) & (o.end >= F.col("start") - scope))
    met = (near.join(other, ["key", "cell"]).where(F.col("kind") != F.col("other")).where(reach)
           .groupBy("key", "start", "end", "kind").agg(F.collect_set("other").alias("others")))
    return met.where("""case kind when 'string' then size(others) > 0 when 'account' then array_contains(others, 'string')
                        else size(others) = 2 end""").drop("others")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_key, base, linked) per row: spans that count alone, and linked weak parts."""
    body = docs[text]
    base = F.concat(spans(body, ASSIGN, "assign", (2, 6)), spans(body, ACCESS, "access"), spans(body, HEX, "hex"))
    found = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[doc_id], body).alias("key"), base.alias("base"),
                        F.filter(spans(body, PART, _part_kind), lambda p: p.kind != "").alias("parts")).checkpoint()
    parts = found.where(F.size("parts") > 1).select("key", F.inline("parts")).distinct()
    linked = linked_parts(parts).groupBy("key").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))
    return found.join(linked, "key", "left").select(
        "doc_id", F.col("key").alias("text_key"), "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked"))


def masked_text(text: Column, found: Column) -> Column:
    """``text`` with every span of ``found``, sorted by start, replaced by ``MASK``; a span that begins inside another adds none."""

    def gap(at: Column, i: Column) -> tuple[Column, Column]:
        span = F.get(found, i)
        return F.greatest(at, span.end), F.when(span.start >= at, F.struct(at.alias("start"), span.start.alias("end")))

    def write(gaps: Column) -> Column:
        # Each block's stretch of text is cut out once, so no gap is looked up from the start of the text.
        def stretch(first: Column) -> Column:
            block = F.slice(gaps, first + 1, F.lit(BLOCK))
            begin, end = F.get(gaps, first).start, F.element_at(block, -1).end
            return let(F.substring(text, begin + 1, end - begin), lambda part: F.array_join(F.transform(block, lambda g: F.concat(
                F.substring(part, g.start - begin + 1, g.end - g.start), F.lit(MASK))), ""))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(gaps) - 1, F.lit(BLOCK)), stretch), "")

    covered = F.array_max(F.transform(found, lambda s: s.end))
    kept = F.filter(running(F.size(found), gap, "struct<start:int,end:int>"), lambda g: g.isNotNull())
    return F.concat(let(kept, write), F.substring(text, covered + 1, F.length(text)))


def mask_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; other texts are unchanged."""
    found = find_secrets(docs, doc_id, text).select("text_key", F.array_sort(F.concat("base", "linked")).alias("spans"))
    found = found.where(F.size("spans") > 0).dropDuplicates(["text_key"])
    # One struct carries the input's columns, so none can clash with those of the search.
    rows = docs.select(F.xxhash64(docs[doc_id], docs[text]).alias("text_key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    body = F.col("row")[text]
    masked = F.when(F.col("spans").isNull(), body).otherwise(masked_text(body, F.col("spans")))
    return rows.join(found, "text_key", "left").select(*[(masked if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def digest(spans_: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark, folder: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = find_secrets(read_table(spark, folder, "documents"))
    rank = F.create_map(*[F.lit(x) for pair in zip((*KINDS, "account", "string", "endpoint"), range(6)) for x in pair])

    def ordered(column: Column) -> Column:
        by = F.array_sort(F.transform(column, lambda s: F.struct(s.start, rank[s.kind].alias("rank"), s.end, s.kind)))
        return digest(by)

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(ordered(F.col("base")), 256).alias("base_sha256"),
                        ordered(F.concat("base", "linked")).alias("spans"))
