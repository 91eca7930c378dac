"""Token alignment against a token-by-token walk over whole texts."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from backstitch.llm import token_alignment
from backstitch.llm.byte_tokens import byte_alphabet

TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces  ", "line\n  indented\n\n\tx \n y",
    "café — naïve 日本語のテキスト ☃🜚🜚 ok", "thin space and　wide é à b", "it's <|endoftext|> and </s> <0x41> \x00 end",
    "a ▁ changes the text", "word " * 300 + "x" * 3000, "﻿mark é combining", "don't  stop", "  a \u0085 b",
]


def walk(texts, tokens_path, pieces_path):
    tokens = Tokenizer.from_file(tokens_path)
    tokens.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    alphabet = byte_alphabet()
    all_links, results = Counter(), []
    for text in texts:
        groups, links, n_a, n_b = [], [], 0, 0
        if text:
            found = tokens.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
            b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                  else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                n_a, n_b = len(a), len(b)
                of_a = [k for k, (_, t) in enumerate(a) for _ in t]
                of_b = [k for k, (_, t) in enumerate(b) for _ in t]
                links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(of_a, of_b))]
                i = j = 0
                for at in range(1, len(of_a) + 1):
                    if at == len(of_a) or of_a[at] != of_a[at - 1] and of_b[at] != of_b[at - 1]:
                        k, m = of_a[at - 1] + 1, of_b[at - 1] + 1
                        groups.append(",".join(str(x) for x, _ in a[i:k]) + "|" + ",".join(str(x) for x, _ in b[j:m]))
                        i, j = k, m
        all_links.update(links)
        results.append((n_a, n_b, groups, links))
    most = Counter()
    for (_, piece), n in all_links.items():
        most[piece] = max(most[piece], n)
    return [(n_a, n_b, len(groups), len(links), sum(all_links[x] == most[x[1]] for x in links),
             sum(all_links[x] for x in links), ";".join(groups)) for n_a, n_b, groups, links in results]


def test_alignment_equals_a_walk_over_the_text(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokenizers(df, *paths).collect()}
    want = walk(TEXTS, *paths)
    assert [got[i] for i in range(len(TEXTS))] == want
    assert want[11][0] == 0 and want[10][0] > 0
    assert token_alignment.align_tokenizers(df.limit(0), *paths).count() == 0


def test_first_words_align_like_all_others():
    """Every word comes first once, also those where one tokenizer makes the space before it a token."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.Aligner(*paths)
    for texts in (["4t"], ["\u3000x"], ["▁", "4t"], ["é'", "▁ 4", "☃", "6"]):
        aligner.forget()
        aligner.learn([b" " + t.encode() for t in texts])
        want = walk(texts, *paths)
        assert aligner.groups == [w[6] for w in want]
        assert aligner.counts[:, 3].tolist() == [w[3] for w in want]
