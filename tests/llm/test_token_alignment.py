"""Token alignment against a plain version that walks both token lists side by side."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from kpiloom.llm.token_alignment import align_texts, byte_characters
from tokenizers import Tokenizer

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts: words, marks of other formats, odd white space, other scripts, the mark that pieces write for a space.
TEXTS = [
    "The cat sat on the mat.", "the cat sat on the mat, the cat sat", "<|endoftext|> <0x41> plain", "  two  spaces \n\n\ttab ",
    "Größe naïve 東京 🙂 é", "a piece's ▁ mark", "x", " ", "", None, "na" * 3000, "word " * 5000, "the cat sat on the mat.",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


def plain(texts, byte_level_path, pieces_path):
    """Per text its ids' numbers, links and groups, found token by token."""
    one = Tokenizer.from_file(byte_level_path)
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    characters = byte_characters()
    found = []
    for text in texts:
        found.append(None)
        if not text:
            continue
        a, b = one.encode(f" {text}", add_special_tokens=False).ids, other.encode(text)
        bytes_a = [bytes(characters[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            continue
        i = j = end_a = end_b = 0
        links, groups, group = [], [], ([], [])
        while i < len(a):
            links.append((a[i], b[j]))
            next_a, next_b = end_a + len(bytes_a[i]), end_b + len(bytes_b[j])
            if next_a <= next_b:
                group[0].append(str(a[i]))
                end_a, i = next_a, i + 1
            if next_b <= next_a:
                group[1].append(str(b[j]))
                end_b, j = next_b, j + 1
            if end_a == end_b:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        found[-1] = (len(a), len(b), links, groups)
    return found


@pytest.mark.parametrize("common_pairs", [0, 5, 1 << 20])
def test_equals_plain_version_whatever_counts_are_kept_at_hand(spark, paths, common_pairs):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    got = sorted(tuple(r) for r in align_texts(docs, *paths, common_pairs=common_pairs).collect())
    found = plain(TEXTS, *paths)
    counts = Counter(link for f in found if f for link in f[2])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for i, f in enumerate(found):
        if f is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, links, groups = f
        usual = sum(counts[x] == most[x[1]] for x in links)
        want.append((i, a, b, len(groups), len(links), usual, sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    assert got == want
    assert got[5][1] == 0 and got[2][1] > 0  # a text that is not given back has no tokens; marks inside texts are plain text


def test_empty_table(spark, paths):
    assert align_texts(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []
