"""Groups of near copies whose original is missing: right groups, without comparing all with all.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from kpiloom.llm import shingle_join


def near_copies(words: int, changes: int, copies: int) -> list[list[str]]:
    rng = random.Random(words)
    word = lambda: "".join(rng.choices("abdeilnorstu", k=6))
    base = [word() for _ in range(words)]
    texts = [list(base) for _ in range(copies)]
    for text in texts:
        for place in rng.sample(range(words), changes):
            text[place] = word()
    return texts


def plain_groups(texts: list[list[str]]) -> list[int]:
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    lowest = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if 5 * common >= 4 * (len(sets[a]) + len(sets[b]) - common) and lowest[a] != lowest[b]:
            low, high = sorted((lowest[a], lowest[b]))
            lowest = [low if x == high else x for x in lowest]
    return lowest


@pytest.mark.parametrize(("words", "changes"), [(40, 1), (100, 4)])
def test_compared_pairs_grow_with_the_number_of_copies(spark, monkeypatch, words, changes):
    compared = {}
    settle = shingle_join.settle

    def counted(session, df, name):
        stored = settle(session, df, name)
        if name.endswith("pairs"):
            compared[copies] = compared.get(copies, 0) + stored.count()
        return stored

    monkeypatch.setattr(shingle_join, "settle", counted)
    for copies in (200, 400):
        texts = near_copies(words, changes, copies)
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        found = {r.doc_id: r.component_id for r in shingle_join.join_texts(docs).collect()}
        assert [found[i] for i in range(copies)] == plain_groups(texts)
    assert compared[400] < 3 * compared[200] and compared[400] < 400 * 399 / 2 / 10
