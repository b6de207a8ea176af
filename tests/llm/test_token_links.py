"""Linked tokens against a plain walk over both libraries' tokens. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewatch.llm import token_links
from tablewatch.llm.packing import _byte_letters

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "a  b", " a", "a ", "a  ", "\ta\n b  ", "\n\n \n", "▁a", "a ▁", "<s> <0x41> </s> <|endoftext|> x",
    "中文 字 テキスト", "éx " * 2500, "x" * 4000, "12345 67.8 -- !!", "don't we'll", "᠎ a",
]


def _ends(tokens: list[bytes]) -> list[int]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return ends[1:]


def _plain(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = _byte_letters()
    rows, all_links = [], []
    for text in texts:
        links, row = [], [0, 0, 0, 0, ""]
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            b = second.encode(text)
            a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
            names = [(i, second.id_to_piece(i)) for i in b]
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
            whole = b" " + text.encode()
            if b"".join(a_bytes) == whole == b"".join(b_bytes):
                a_ends, b_ends = _ends(a_bytes), _ends(b_bytes)
                i = j = 0
                groups, group = [], (["", ""], [-1, -1])
                while i < len(a_ends):
                    links.append((b[j], a.ids[i]))
                    for side, (at, ids) in enumerate(((i, a.ids), (j, b))):
                        if group[1][side] != at:
                            group[0][side] += f",{ids[at]}"
                            group[1][side] = at
                    x, y = a_ends[i], b_ends[j]
                    i, j = i + (x <= y), j + (y <= x)
                    if x == y:
                        groups.append("|".join(part[1:] for part in group[0]))
                        group = (["", ""], [-1, -1])
                digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
                row = [len(a_ends), len(b_ends), len(groups), len(links), digest]
        rows.append(row)
        all_links.append(links)
    counts = Counter(link for links in all_links for link in links)
    most = Counter()
    for (b, _), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (*row[:4], sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), row[4])
        for row, links in zip(rows, all_links)
    ]


@pytest.mark.parametrize("block", [300, token_links.BLOCK])
def test_links_equal_a_plain_walk(spark, monkeypatch, block):
    monkeypatch.setattr(token_links, "BLOCK", block)
    rng = random.Random(3)
    syllables = ["ing", "the", " ", " ", "ä", "tion", "\n", "X", "0", ", "]
    texts = ODD + ["".join(rng.choices(syllables, k=rng.randint(1, 400))) for _ in range(40)]
    texts += texts[-3:]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found = {row[0]: tuple(row[1:]) for row in token_links.link_tokens(docs, BYTE_LEVEL, PIECES).collect()}
    assert found == dict(enumerate(_plain(texts)))


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_a for r in token_links.link_tokens(docs, BYTE_LEVEL, PIECES).collect()) == [0, 2]
    assert token_links.link_tokens(docs.limit(0), BYTE_LEVEL, PIECES).collect() == []
