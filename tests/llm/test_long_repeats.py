"""Removed bytes against a plain count of all strings of the corpus."""

from __future__ import annotations

import random
from collections import Counter

from backstitch.llm import long_repeats


def cut_by_hand(texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    size = long_repeats.LENGTH
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + size] for b in bodies for i in range(len(b) - size + 1))
    results = []
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - size + 1):
            if seen[body[i:i + size]] > 1:
                gone[i:i + size] = b"\x01" * size
        borders = [i for i in range(len(body) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(body) else 0)]
        results.append((len(body), list(zip(borders[::2], borders[1::2])), bytes(b for b, g in zip(body, gone) if not g)))
    return results


def test_shared_passages_runs_and_overlaps(spark):
    letters = random.Random(4)
    word = lambda: "".join(letters.choices("abcdefgé ", k=letters.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(60) for _ in range(5)]
    texts = [None, "", "short", "x" * 700, prose(30) + "ab" * 300]
    for i in range(40):
        parts = [prose(letters.randint(0, 30)) for _ in range(4)]
        texts.append(" ".join(p + letters.choice([*shared, "", shared[0][50:], shared[1][:250] + shared[2][90:]]) for p in parts))
    texts += texts[7:10]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in long_repeats.remove_repeats(df).collect()}
    assert [got[i] for i in range(len(texts))] == cut_by_hand(texts)
