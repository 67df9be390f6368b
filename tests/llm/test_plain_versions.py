"""Scores and secrets compared with plain versions, and the pipeline from documents to mix.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import corpus_pipeline
import pytest
from kpiloom.llm import secret_scan, word_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(3, 8))) for _ in range(n))


def test_base_scores_match_a_plain_count(spark):
    texts = ["the cat and the dog", "The CAT\tsat", "É é the", None, "", " \n ", "new words here", "the the the cat", "the cat and the dog"]
    docs = spark.createDataFrame([(i, i >= 6, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    lower = {i: i + 32 for i in range(65, 91)}
    tokens = [[*[w.translate(lower) for w in WORD.findall(t or "")], None] for t in texts]
    counts = Counter(w for some in tokens[:6] for w in some)
    total = sum(counts.values())
    rows = word_model.score(docs, *word_model.learn(docs.filter("NOT held_out").select("text"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))


def test_known_secrets_match_a_plain_search(spark):
    rng = random.Random(8)
    bits = ["password", "PassWd", "api_key", "apikey", "token", '"', "'", " ", ":", "=", "AKIA", "AKIAAKIA", "é", "\n", "0f" * 12, "ABC123XYZ", "abc.def", "Z9" * 8, "a1" * 11]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["token=token=abcdef", "secret: 'short' secret=longer", f"x{'0a' * 12}g{'1' * 30}", "", None]

    def plain(text):
        found = []
        forms = (
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20),
            ("hex", "[0-9a-f]+", 0, 24),
        )
        for rank, (kind, pattern, group, least) in enumerate(forms):
            found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        return sorted(found)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", secret_scan.secret_spans(docs.text, {})["known"].alias("s")).collect()
    assert {r.doc_id: [tuple(s) for s in r.s] for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_pipeline_drops_bad_copied_and_leaking_documents_and_secrets(spark, tmp_path):
    item = prose(1, 40)
    near = prose(2, 100).split()
    texts = {i: prose(100 + i, 80) for i in range(10, 40)}
    texts |= {1: "too short", 2: " ".join(near), 3: " ".join([*near[:50], "changed", *near[51:]]), 4: f"{prose(3, 60)} {item} {prose(4, 60)}", 5: None}
    texts[6] = f"{prose(5, 60)} password=hunter2hunter2 {prose(6, 60)}"
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        left = spark.read.parquet(f"{tmp_path}/{number}")
        assert left.columns == docs.columns, name
    kept = {r.doc_id: r.text for r in left.collect()}
    assert set(kept) == {2, 6, *range(10, 40)}
    assert "hunter2" not in kept[6] and all(kept[i] == texts[i] for i in kept if i != 6)
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert mixed and mixed <= set(kept)


def test_contexts_grow_where_longer_ones_tell_more(spark):
    """A word that depends on the one three places before it, with others in between that tell less."""
    rng = random.Random(5)

    def text():
        parts = []
        for _ in range(60):
            key = rng.choice("abcd")
            parts.append(f"{key} {'up' if key in 'ab' else 'down'} then {key * 3}")
        return " ".join(parts)

    docs = spark.createDataFrame([(i, i >= 80, text()) for i in range(100)], "doc_id long, held_out boolean, text string")
    tree, rest = word_model.learn(docs.filter("NOT held_out").select("text"))
    assert tree.longest >= 4
    scores = [r.score for r in word_model.score(docs, tree, rest).filter("held_out").collect()]
    # The first of four words has two bits. The last has none after three words, and one bit after two.
    two_words, three_words = -60 * 3 * math.log10(2), -60 * 2 * math.log10(2)
    assert len(scores) == 20
    assert all(two_words + 10 < s < three_words for s in scores)


def test_sequence_counts_match_a_plain_count(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 40))) for _ in range(80)] + [None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    everything = word_model.np.full(1 << word_model.CELL_BITS, 2**64 - 1, word_model.np.uint64)
    for length in (1, 2, 3):
        plain, states = Counter(), Counter()
        for t in texts:
            tokens = [*(t or "").split(), None]
            for i in range(len(tokens) - length):
                plain[tuple(tokens[i : i + length + 1])] += 1
                states[tuple(tokens[i : i + length])] += 1
        expected = sorted(n for s, n in plain.items() if n >= word_model.LEAST_COUNT and states[s[:-1]] >= word_model.LEAST_STATE)
        found = word_model.sequence_counts(rows, length, everything, everything, word_model.np.zeros(0, word_model.np.uint64), 3).collect()
        assert sorted(r.n for r in found if r.tail is not None) == expected
        totals = {r.state: r.total for r in found}
        kept = {s[:-1] for s, n in plain.items() if n >= word_model.LEAST_COUNT and states[s[:-1]] >= word_model.LEAST_STATE}
        assert sorted(totals.values()) == sorted(states[s] for s in kept)
        hot = word_model.np.sort(word_model.np.array(list(totals)).view(word_model.np.uint64))
        split = word_model.sequence_counts(rows, length, everything, everything, hot, 3)
        assert {tuple(r) for r in word_model.with_totals(split).select(*found[0].asDict()).collect()} == {tuple(r) for r in found}
