"""Text scores against a plain word count and an exact context tree with a dictionary of nodes."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import exp, lgamma, log, log10

import pytest

from backstitch.llm import text_scores

DEPTH = text_scores.DEPTH


def symbols(text):
    """(the bytes before, nearest first; the byte) for each byte of a text and its end."""
    data = bytes(DEPTH) + (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))) + b"\0"
    return [(data[i - DEPTH:i][::-1], data[i]) for i in range(DEPTH, len(data))]


def exact_scores(train, texts):
    counts = Counter()
    for text in train:
        for context, byte in symbols(text):
            for depth in range(DEPTH + 1):
                for bit in range(8):
                    counts[context[:depth], bit, byte >> (8 - bit), byte >> (7 - bit) & 1] += 1
    nodes = {node[:3] for node in counts}
    children = {}
    for context, bit, prefix in nodes:
        if context:
            children.setdefault((context[:-1], bit, prefix), []).append((context, bit, prefix))
    own, weight = {}, {}
    for node in sorted(nodes, key=lambda node: -len(node[0])):
        a, b = counts[*node, 0], counts[*node, 1]
        own[node] = lgamma(a + 0.5) + lgamma(b + 0.5) - 2 * lgamma(0.5) - lgamma(a + b + 1)
        longer = sum(weight[child] for child in children.get(node, ()))
        weight[node] = own[node] if len(node[0]) == DEPTH else log((exp(own[node] - longer) + 1) / 2) + longer

    def chance(context, bit, prefix):
        p = None
        for depth in range(DEPTH, -1, -1):
            node = (context[:depth], bit, prefix)
            if node in nodes:
                here = (counts[*node, 1] + 0.5) / (counts[*node, 0] + counts[*node, 1] + 1)
                p = here if p is None else p + exp(own[node] - weight[node]) / 2 * (here - p)
        return 0.5 if p is None else p

    return [sum(log10(p if byte >> (7 - bit) & 1 else 1 - p) for context, byte in symbols(text) for bit in range(8)
                for p in [chance(context, bit, byte >> (8 - bit))]) for text in texts]


@pytest.mark.parametrize("sizes", [{}, {"slots": 16, "frequent_words": 3, "block_rows": 50}])
def test_scores_equal_an_exact_tree(spark, sizes):
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["the", "The", "cat", "naïve", "sat", "on", "mat", "\0", "qu" * 3]) for _ in range(pick.randrange(1, 15)))
             for _ in range(40)] + ["", None, "  \n", "new words only", "word " * 3000]
    rows = [*enumerate(texts), (None, "the cat"), (3, texts[3])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, score int").repartition(3)
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in rows]
    words = [[*(t or "").lower().split(), "<end>"] for _, t in rows]
    count = Counter(w for tokens, out in zip(words, held) if not out for w in tokens)
    total = sum(count.values())
    exact = exact_scores([t for (_, t), out in zip(rows, held) if not out], [t for _, t in rows])
    want = [(i, out, len(tokens), sum(w in count for w in tokens), total,
             sum(log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens), score)
            for (i, _), out, tokens, score in zip(rows, held, words, exact)]
    assert 0 < sum(held) < len(rows)

    def order(row):
        return row[0] is None, row[0] or 0

    got = sorted((tuple(r) for r in text_scores.score_texts(docs, **sizes).collect()), key=order)
    assert len(got) == len(want)
    for found, expected in zip(got, sorted(want, key=order)):
        assert found[:5] == expected[:5]
        assert found[5] == pytest.approx(expected[5], rel=1e-9)
        # Long contexts' log-odds are kept in steps of 0.09, which a text of thousands of sure guesses adds up.
        assert found[6] == pytest.approx(expected[6], rel=0.05)


def test_no_texts(spark):
    assert text_scores.score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
