"""Every column of the document reports whose rules are exact, against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from backstitch.llm import decontaminate, personal_data, quality, secrets, text_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented people, numbers and credentials, with near misses, to be mixed at random.
SNIPPETS = [
    "a.b+c@mail.example.org", "@no", "x@y", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "4539 1488 0343 6467", "4539-1488-0343-6468",
    "+49 (30) 1234-567", "+1", "+1 2 3", "password = 'hunter2000'", "TOKEN:abc", "api_key=secret=token=abcdefgh", "AKIA" + "Q7" * 8,
    "AKIA" + "Q" * 15, "0123456789abcdef" * 2, "abcdef" * 3, "user: bob", "https://h.example/x", "a9B" * 12, "ñ🎈", "中文字", "#tag $5 <b>",
    "\n", "\n\n", "\t", "same line here\nsame line here\n", "a b c a b c", "the", "Of", "and", "one two three four five six seven eight nine ten eleven",
]


def mixed(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(SNIPPETS) + pick.choice((" ", " ", ", ", "", "\n")) for _ in range(n))


TEXTS = [None, "", " \n ", *[mixed(i, 3 + i) for i in range(60)], mixed(7, 10), mixed(7, 10), mixed(99, 6000)]
ITEMS = [("b", mixed(20, 15)), ("a", "one two three four five six seven eight nine ten eleven"), ("c", "AND"), ("d", None), ("e", "!"),
         ("a", "never in any of the texts at all")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def report(found) -> list[dict]:
    rows = sorted((r.asDict() for r in found.collect()), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == list(range(len(TEXTS)))
    return rows


def check(rows: list[dict], expected) -> None:
    for row, text in zip(rows, TEXTS):
        wanted = expected(text or "", row["doc_id"])
        assert {name: row[name] for name in wanted} == wanted, row["doc_id"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_personal_data_columns(spark, folder):
    def luhn(text):
        digits = [int(c) for c in text if c.isdigit()][::-1]
        return 16 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: max(map(int, t.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= sum(c.isdigit() for c in t) <= 15)}

    def expected(text, _):
        found = {kind: [(kind, *m.span()) for m in re.finditer(rule, text) if good(m[0])] for kind, (rule, good) in rules.items()}
        return {f"n_{kind}": len(spans) for kind, spans in found.items()} | {"base_sha256": sha(joined(sum(found.values(), [])))}

    check(report(personal_data.personal_data_report(spark, folder)), expected)


def test_secret_columns(spark, folder):
    rules = {"assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}

    def expected(text, _):
        spans = [(kind, *m.span()) for kind, (rule, good) in rules.items() for m in re.finditer(rule, text) if good(m)]
        counts = Counter(kind for kind, _, _ in spans)
        spans.sort(key=lambda s: (s[1], list(rules).index(s[0])))
        return {f"n_{kind}": counts[kind] for kind in rules} | {"base_sha256": sha(joined(spans))}

    rows = report(secrets.secret_report(spark, folder))
    check(rows, expected)
    assert sum(r["spans"].count("string:") for r in rows) > 0


@pytest.mark.parametrize("block", [1, 3, 256])
def test_masking_equals_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(secrets, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in enumerate(TEXTS[:40])], "doc_id long, text string, spans long, row string")
    found = {r["doc_id"]: sorted(tuple(s) for s in r["base"] + r["linked"]) for r in secrets.find_secrets(docs).collect()}
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    for row in masked.collect():
        text, at, out = TEXTS[row["doc_id"]], 0, ""
        for start, end, _ in found[row["doc_id"]]:
            if start >= at:
                out += text[at:start] + secrets.MASK
            at = max(at, end)
        assert row["text"] == (text and out + text[at:]) and (row["spans"], row["row"]) == (5, "kept")


def test_quality_columns(spark, folder):
    def expected(text, _):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated,
                "base_failed": len(words) < 50 or 100 * repeated > 50 * len(words)}

    rows = report(quality.quality_report(spark, folder))
    check(rows, expected)
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_contamination_columns(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(name, words(text)) for name, text in ITEMS]

    def expected(text, _):
        have, hit, names = words(text), set(), set()
        for name, item in items:
            size = min(len(item), 10)
            wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(have) - size + 1):
                if tuple(have[at:at + size]) in wanted:
                    hit.update(range(at, at + size))
                    names.add(name)
        return {"n_words": len(have), "n_hit": len(hit), "n_items": len(names), "items_sha256": sha(",".join(sorted(names))),
                "contaminated": bool(hit)}

    check(report(decontaminate.contamination_report(spark, folder)), expected)


def test_score_columns(spark, folder):
    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(TEXTS))]
    counts = Counter(t for text, out in zip(TEXTS, held_out) if not out for t in tokens(text))
    total = sum(counts.values())

    def expected(text, i):
        have = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in have)
        return {"held_out": held_out[i], "n_tokens": len(have), "n_known": sum(t in counts for t in have), "train_tokens": total,
                "base_score": pytest.approx(base)}

    check(report(text_scores.score_report(spark, folder)), expected)
