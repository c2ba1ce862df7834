"""Aligned tokens against whole texts encoded by the libraries and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from motionlens.llm import alignment


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _texts():
    draw = random.Random(8)
    letters = "abcdeé ,.\n'1"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 200))) for _ in range(60)]
    odd = ["", None, " ", "a  b", " lead", "trail ", "x\n y", "\ta", "<|endoftext|> <s> it's </s>", "▁", "日本語 テキスト 😀",
           "ﬁ ½", "a b ​ c", "naïve Straße", "a b" * 500]
    return texts + odd + texts[:3]


def _plain(texts, definition, model):
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    printable = [k for k in range(256) if 33 <= k < 127 or 161 <= k < 173 or k >= 174]
    spelled = {**{chr(k): k for k in printable},
               **{chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in printable)}}
    rows, totals = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        sides = [[(k, bytes(spelled[c] for c in a.id_to_token(k))) for k in a.encode(whole.decode(), add_special_tokens=False).ids],
                 [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode())
                  for k in b.encode(text or "")]]
        if not text or any(b"".join(part for _, part in side) != whole for side in sides):
            sides = [[], []]
        owners = [[(k, n) for n, (k, part) in enumerate(side) for _ in part] for side in sides]
        links = [(x[0], y[0]) for x, y in dict.fromkeys(zip(*owners))]
        ends = [set(np.cumsum([len(part) for _, part in side]).tolist()) for side in sides]
        groups, at = [], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            held = []
            for k, side in enumerate(sides):
                now, size = at[k], sum(len(part) for _, part in side[:at[k]])
                while size < end:
                    size += len(side[now][1])
                    now += 1
                held.append(",".join(str(number) for number, _ in side[at[k]:now]))
                at[k] = now
            groups.append("|".join(held))
        totals.update(links)
        rows.append((sides, groups, links))
    best = {}
    for (_, y), n in totals.items():
        best[y] = max(n, best.get(y, 0))
    return [(len(sides[0]), len(sides[1]), len(groups), len(links), sum(totals[k] == best[k[1]] for k in links),
             sum(totals[k] for k in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for sides, groups, links in rows]


@pytest.mark.parametrize("shared", [1 << 20, 40, 0])
def test_links_equal_a_comparison_byte_by_byte(spark, monkeypatch, vocabularies, shared):
    monkeypatch.setattr(alignment, "SHARED_PAIRS", shared)
    texts = _texts()
    rows = [(None if k == 4 else k % 70, text, k) for k, text in enumerate(texts)]
    found = alignment.link_counts(spark.createDataFrame(rows, "doc_id long, text string, row long"), *vocabularies)
    expected = [(number, *row) for (number, _, _), row in zip(rows, _plain(texts, *vocabularies))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_groups_cover_both_sides(spark, vocabularies):
    texts = [t for t in _texts() if t]
    table = spark.createDataFrame([(t, "kept") for t in texts], "text string, a_ids string")
    rows = alignment.align_tokens(table.withColumnRenamed("a_ids", "b_cuts"), *vocabularies).collect()
    pair = alignment.tokenizer_pair(*vocabularies)
    for row in rows:
        cuts = [0, *row.a_cuts], [0, *row.b_cuts]
        assert len(row.a_cuts) == len(row.b_cuts) and cuts[0][-1] == len(row.a_ids) and cuts[1][-1] == len(row.b_ids)
        for k in range(len(row.a_cuts)):
            a = b"".join(pair.bytes_a[t] for t in row.a_ids[cuts[0][k]:cuts[0][k + 1]])
            assert a and a == b"".join(pair.bytes_b[t] for t in row.b_ids[cuts[1][k]:cuts[1][k + 1]])


def test_parts_are_encoded_again_when_the_cache_is_full(monkeypatch, vocabularies):
    texts = [t or "" for t in _texts()]
    usual = alignment.TokenizerPair(*vocabularies).align(texts)
    monkeypatch.setattr(alignment, "KEPT_PARTS", 10)
    small = alignment.TokenizerPair(*vocabularies)
    for _ in range(2):
        assert (small.align(texts).ids_b == usual.ids_b).all()
    assert len(small) <= 10


def test_no_documents(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_counts(none, *vocabularies).count() == 0
