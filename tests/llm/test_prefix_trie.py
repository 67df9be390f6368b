"""The trie of conversations against a plain version that lists every beginning.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from kpiloom.llm.prefix_trie import Slots, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def conversations() -> dict[int, list[tuple[str | None, str | None]]]:
    rng = random.Random(5)
    say = lambda: ("user" if rng.random() < 0.6 else "assistant", rng.choice(["yes", "no", "ünsure", ""]))
    found = {i: [say() for _ in range(rng.randint(1, 6))] for i in range(5, 120)}
    found |= {i: [("user", "hello"), ("assistant", "hi")] for i in range(200, 260)}
    found |= {300: [(None, "x")], 301: [("", "x")], 302: [("user", None)], 303: [("user", "long " * 50_000)], 304: [("user", "hello")] * 300}
    return found


def plain(turns: dict[int, list]) -> set[tuple]:
    members = defaultdict(list)
    filled = {c: [(r or "", t or "") for r, t in own] for c, own in turns.items()}
    for conv, own in filled.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(held) if len(filled[c]) == len(node)).encode()).hexdigest())
        for node, held in members.items()
    }


@pytest.mark.parametrize(("crown", "bucket"), [(100_000, 500_000), (20, 50)])
def test_equals_plain_version_however_the_trie_is_cut(spark, crown, bucket):
    turns = conversations()
    rows = [(c, i, r, t, "x") for c, own in turns.items() for i, (r, t) in enumerate(own)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    alone = spark.createDataFrame([(1,), (1,), (7,)], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(frame, alone, crown=crown, bucket=bucket).collect()]
    want = plain({**turns, 1: []})
    assert len(got) == len(want) and set(got) == want


def test_rows_without_turn_number_come_first_and_empty_tables_give_nothing(spark):
    rows = [(1, 0, "user", "b", None), (1, None, "user", "a", None), (2, 5, "user", "a", None), (None, 0, "user", "a", None)]
    got = {tuple(r)[:5] for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 1, 0)}
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_distinct_and_verified():
    digests = np.random.Generator(np.random.PCG64(1)).integers(0, 2**63, (5000, 2), np.uint64)
    slots = Slots(digests[:4000])
    assert sorted(slots.find(digests[:4000]).tolist()) == list(range(4000))
    assert (slots.find(digests[4000:]) == -1).all()
