"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backstitch.llm import (
    decontaminate, long_repeats, near_duplicates, packing, personal_data, quality, secrets, text_scores, token_counts,
    web_pages,
)
from backstitch.llm.arrays import text_blocks

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(("an", "be", "cor", "du", "él", "fi")) for _ in range(pick.randint(1, 4))) for _ in range(n))


LONG = prose(0, 400)
# Made-up texts: nothing, white space, copies, a near copy, shared passages, runs of one character, other scripts.
TEXTS = [None, "", "  \n\t ", "one", LONG, LONG, LONG.replace("an ", "AN ", 1), LONG + " more", prose(1, 300),
         prose(2, 60) + LONG[300:900] + prose(3, 60), "x" * 450, "ñ🎈 中文 " * 80, "a b c " * 60, "#$% | <> " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("share_rows", [1, 256])
def test_long_repeats_are_removed_exactly(docs, nothing, monkeypatch, share_rows):
    monkeypatch.setattr(long_repeats, "SHARE_ROWS", share_rows)
    size = long_repeats.LENGTH
    bodies = [(t or "").encode() for t in TEXTS]
    seen: dict[bytes, int] = {}
    for body in bodies:
        for at in range(len(body) - size + 1):
            seen[body[at:at + size]] = seen.get(body[at:at + size], 0) + 1
    got = by_id(long_repeats.remove_repeats(docs))
    for i, body in enumerate(bodies):
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - size + 1):
            if seen[body[at:at + size]] > 1:
                gone[at:at + size] = True
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(body, gone) if not g)
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == gone.sum()
    assert long_repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_equal_all_pairs(docs, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("AN", "an"))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    component = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = by_id(near_duplicates.near_duplicates(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == [
        (len(s), c) for s, c in zip(sets, component)]
    kept = near_duplicates.keep_one_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component)) and kept.columns == docs.columns
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("block", [16, 256])
def test_near_copies_of_an_absent_text_are_linked(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    pick = random.Random(7)
    original = [f"w{i}" for i in range(200)]
    # Made-up copies, each with three words of its own; the text they come from is not among them.
    copies = []
    for i in range(300):
        words = list(original)
        for at in pick.sample(range(200), 3):
            words[at] = f"own{i}x{at}"
        copies.append(words)
    sets = [{tuple(c[i:i + 5]) for i in range(196)} for c in copies]
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if component[a] != component[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    rows = [(i, " ".join(c)) for i, c in enumerate(copies)]
    got = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    assert [got[i]["component_id"] for i in range(len(sets))] == component


def test_scores_prefer_texts_like_the_corpus(spark, docs, nothing):
    strange = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 10 == 0)
    texts = {i: prose(i, 80) for i in range(200)} | {strange: "zq wv kx " * 30}
    got = by_id(text_scores.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    per_byte = {i: r["score"] / len(texts[i].encode()) for i, r in got.items() if r["held_out"]}
    ordinary = [score for i, score in per_byte.items() if i != strange]
    assert len(ordinary) > 5 and all(r["held_out"] == (zlib.crc32(str(i).encode()) % 10 == 0) for i, r in got.items())
    assert min(ordinary) > 2 * per_byte[strange]
    odd = by_id(text_scores.score_texts(docs))
    assert odd[0]["n_tokens"] == odd[1]["n_tokens"] == 1 and all(r["score"] < 0 for r in odd.values())
    assert text_scores.score_texts(nothing).count() == 0


@pytest.mark.parametrize("group_bytes", [500, 1 << 24])
def test_packing_holds_every_token_once(docs, nothing, group_bytes):
    library = Tokenizer.from_file(vocabulary(BYTE_BPE))
    pieces = packing.pack_documents(docs, vocabulary(BYTE_BPE), group_bytes=group_bytes).orderBy("doc_id", "start").collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = [p for p in pieces if p["doc_id"] == i]
        assert [p["start"] for p in mine] == [sum(q["length"] for q in mine[:k]) for k in range(len(mine))]
        assert sum(p["length"] for p in mine) == len(ids)
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in mine)
    assert packing.pack_documents(nothing, vocabulary(BYTE_BPE)).count() == 0


def test_packed_sequences_have_no_gaps():
    pick = random.Random(5)
    for _ in range(30):
        lengths = [pick.randint(1, 200) for _ in range(pick.randint(1, 60))]
        sequences: dict[int, list] = {}
        for doc, start, length, sequence, offset in packing.pack(lengths, 64):
            sequences.setdefault(sequence, []).append((offset, length))
        sizes = []
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
            sizes.append(sum(n for _, n in parts))
        assert sum(sizes) == sum(lengths) and all(n <= 64 and n & (n - 1) == 0 for n in sizes)


def test_personal_data(spark, nothing):
    # Invented people, numbers and addresses.
    texts = ["mail a.b@c.example or 10.0.0.300, 10.0.0.30 now", "card 4539 1488 0343 6467, +1 (555) 010-2030",
             "Dear customer, phone 030-123-4567", None, ""]
    got = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = [[(s["kind"], texts[i][s["start"]:s["end"]]) for s in got[i]["base"]] for i in range(len(texts))]
    assert found == [[("email", "a.b@c.example"), ("ip", "10.0.0.30")],
                     [("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-2030")], [], [], []]
    assert personal_data.find_personal_data(nothing).count() == 0


def test_web_pages_keep_the_article_and_drop_the_template(spark):
    around = "<div class=x>Always the same words</div><div id=body><p>Story {0}&amp;<b>b</b><p>end</div><aside>more</aside>"
    pages = [(i, "http://h.example/a", around.format(i)) for i in range(6)]
    pages += [(6, None, None), (7, "http://o.example/", "<nav>m</nav><article><h1>T</h1> x<br>y<form>f</form></article>z")]
    got = web_pages.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i}&b end" for i in range(6)} | {6: "", 7: "T x y"}


def test_secrets_link_parts_only_when_they_meet(spark, nothing):
    # Invented credentials.
    key = "a9B" * 12
    texts = ["TOKEN = 'abcdef' secret=token:abcdefgh", f"user: bob at db://h.example/x with {key}", f"just {key}", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(secrets.find_secrets(df))
    assert [tuple(s) for s in got[0]["base"]] == [(0, 15, "assign")]
    assert {s["kind"] for s in got[1]["linked"]} == {"account", "endpoint", "string"}
    assert not got[2]["linked"] and not got[3]["base"]
    masked = by_id(secrets.mask_secrets(df))
    assert masked[2]["text"] == texts[2] and key not in masked[1]["text"] and masked[3]["text"] is None
    assert secrets.find_secrets(nothing).count() == 0


def test_quality_rules_in_any_order_keep_the_same(docs, nothing):
    kept = sorted(r["doc_id"] for r in quality.cascade(docs, quality.order_rules(docs)).collect())
    assert kept == sorted(r["doc_id"] for r in quality.cascade(docs, quality.RULES[::-1]).collect())
    assert {4, 5, 8} <= set(kept) and not {0, 1, 2, 3, 10, 12, 13} & set(kept)
    assert quality.cascade(nothing, quality.order_rules(nothing)).count() == 0
    found = by_id(quality.text_statistics(docs))
    assert found[12]["n_repeat_words"] == 180 and found[0]["n_words"] == 0


def test_token_counts_equal_the_library(docs, nothing):
    library = Tokenizer.from_file(vocabulary(WORD_BPE))
    texts = [*TEXTS, "aaaa aaa <|endoftext|>x<|startoftext|>", "it's 'There' 12 3", "é \0 \0a"]
    counter = token_counts.TokenCounter(vocabulary(WORD_BPE))
    _, data, offsets = next(text_blocks(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert counter.count_texts(data, offsets).tolist() == expected
    got = by_id(token_counts.count_tokens(docs, vocabulary(WORD_BPE)))
    assert [got[i]["n_tokens"] for i in range(len(TEXTS))] == expected[:len(TEXTS)]
    assert token_counts.count_tokens(nothing, vocabulary(WORD_BPE)).count() == 0


@pytest.mark.parametrize("block_chars", [10, 1 << 20])
def test_decontamination_finds_verbatim_windows(spark, docs, nothing, block_chars):
    items = [(1, prose(8, 5) + " " + " ".join(LONG.split()[20:34])), (2, "one"), (3, None), (4, prose(9, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontaminate.find_matches(docs, benchmark, block_chars=block_chars))
    assert got[3]["items"] == ["2"] and got[8]["items"] == [] and set(got[4]["items"]) == {"1"}
    assert [(m["start"], m["length"]) for m in got[4]["matches"]] == [(20, 14)]
    clean = decontaminate.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and not {3, 4, 5} & {r["doc_id"] for r in clean.collect()}
    assert clean.where(F.col("doc_id") == 8).first()["n_words"] == "other"
    assert decontaminate.decontaminate(nothing, benchmark).count() == 0


@pytest.mark.parametrize("items", [[], [(1, None), (2, "")]])
def test_words_are_counted_without_benchmark_text(spark, docs, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontaminate.find_matches(docs, benchmark))
    usual = by_id(decontaminate.find_matches(docs, spark.createDataFrame([(1, "one")], "item_id long, text string")))
    assert got[4]["n_words"] == 400 and all(r["n_words"] == usual[i]["n_words"] for i, r in got.items())
    assert all(r["matches"] == r["items"] == [] for r in got.values())
