"""Tokenizer alignment, compared with tokens laid side by side one at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadside.llm.alignment import align_tokenizers, tokenizer_pair
from roadside.llm.packing import BYTE_SYMBOLS

# Made up: special tokens as text, white space of all kinds, other scripts, a piece's own space sign.
ODD_TEXTS = [
    None, "", " ", "\n", "  a", "a  b ", "</s><|endoftext|> x", "▁ hm", "a ▁b", "日本 語 x", "a\nb \n c",
    "\x1c a\x1c b", "don't stop 's", "x" * 5000, " " * 5000, "é ​ z ﻿q", "0x41 <0x41> A", "again and again",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def tokens_of(files, text: str | None) -> list[list[tuple[int, bytes]]]:
    """(id, bytes) of the tokens on both sides, by the tokenizers' own libraries."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    if not text:
        return [[], []]
    letters = {chr(symbol): byte for byte, symbol in BYTE_SYMBOLS.items()}
    a = [(n, bytes(letters.get(c, ord(c) & 255) for c in first.id_to_token(n)))
         for n in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(n, bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n)
          else second.id_to_piece(n).replace("▁", " ").encode()) for n in second.encode(text)]
    whole = f" {text}".encode()
    return [a, b] if all(b"".join(t for _, t in side) == whole for side in (a, b)) else [[], []]


def by_brute_force(files, texts: list[str | None]) -> list[tuple]:
    rows, documents = [], Counter()
    for text in texts:
        sides = []
        for tokens in tokens_of(files, text):
            place, spans = 0, []
            for number, token in tokens:
                spans.append((number, place, place + len(token)))
                place += len(token)
            sides.append(spans)
        a, b = sides
        links = [(x, y) for x, start, end in a for y, first, last in b if start < last and first < end]
        ends = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(n) for n, _, last in side if start < last <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), links, digest))
        documents.update(set(links))
    highest = Counter()
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(documents[p] == highest[p[0]] for p in links),
         sum(documents[p] for p in links), digest)
        for n_a, n_b, n_groups, links, digest in rows
    ]


@pytest.mark.parametrize("held_pairs", [1 << 19, 20])
def test_alignment_equals_brute_force(spark, files, held_pairs):
    rng = random.Random(3)
    parts = ["un", "ver", "tion", "keit", "éa", "ing", ".\n", " ", " ", ", ", "42", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(60)]
    texts = [text for text in ODD_TEXTS if len(text or "") < 100] + texts + texts[:3]
    rows = [(at, text, "x") for at, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `row` string").repartition(3)
    result = {row[0]: tuple(row[1:]) for row in align_tokenizers(documents, *files, held_pairs).collect()}
    assert [result[at] for at in range(len(texts))] == by_brute_force(files, texts)


def test_long_and_odd_texts_have_the_tokenizers_own_tokens(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        pair = tokenizer_pair(a.read(), b.read())
    for text, words in zip(ODD_TEXTS, pair.align(ODD_TEXTS)):
        a, b = tokens_of(files, text)
        assert (sum(word.n_a for word in words), sum(word.n_b for word in words)) == (len(a), len(b)), repr(text)[:50]


def test_no_documents_and_repeated_ids(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(empty, *files).count() == 0
    repeated = spark.createDataFrame([(None, "a b")] * 3 + [(1, "a b")], "doc_id long, text string")
    assert sorted(row.count_sum for row in align_tokenizers(repeated, *files).collect()) == [8] * 4
