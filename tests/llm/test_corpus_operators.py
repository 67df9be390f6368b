"""The corpus operators against plain versions of themselves, over small rows with odd cases.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from kpiloom.llm import benchmark_leaks, html_text, license_scan, mixing, passage_dedup, quality_rules, secret_scan, shingle_join, url_templates, word_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string, copies string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeilnorstü", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    half = [*base[:60], *prose(2, 60)]
    texts = [" ".join(base), " ".join(near), " ".join(half), " ".join(base).upper(), None, "", " \n\t ", "one two", "One  two", "one two three", " ".join(prose(3, 3000)), "na na na " * 30]
    out = [(i + 1, t, "ab"[i % 2], "x", None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, "no id", None, None, None), (20, "line of words\n" * 5 + " ".join(prose(4, 40)), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements_match_a_plain_count(docs, rows):
    found = {(r._row.doc_id, r._row.text): r for r in quality_rules.ledger(docs).collect()}
    for key, text, *_ in rows:
        r, text_words = found[key, text], WORD.findall(text or "")
        windows = [tuple(text_words[i : i + 8]) for i in range(len(text_words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(text_words), sum(map(len, text_words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))


def test_good_documents_keep_their_columns(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 11}


def test_ablation_counts_rules_that_reject_alone(docs):
    entries = quality_rules.ledger(docs)
    bits = [r.failed_bits for r in entries.collect()]
    for r in quality_rules.ablations(entries, "full-1").collect():
        bit = next(1 << rule.bit for rule in quality_rules.RULES if rule.name == r.rule)
        assert (r.n_failed, r.n_failed_only_this) == (sum(b & bit > 0 for b in bits), bits.count(bit))


def test_secrets_of_known_form_and_random_tokens(spark):
    token = hashlib.sha256(b"made up").hexdigest()[:40].upper()
    text = f"é password = 'abc.def' AKIA{'A1' * 9} token: ab {'0f' * 12} id {token} x"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "the tokens are words")], "doc_id long, text string")
    found = {r.doc_id: r.s for r in docs.select("doc_id", secret_scan.secret_spans(docs.text, {}).alias("s")).collect()}
    assert [s.kind for s in found[1].all] == ["assign", "access", "hex", "random"]
    assert text[found[1].all[3].start : found[1].all[3].end] == token
    assert found[2].all == found[3].all == []
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert clean == {1: "é [SECRET]' [SECRET] token: ab [SECRET] id [SECRET] x", 2: None, 3: "the tokens are words"}


def test_random_tokens_with_prefixes_dashes_and_one_case(spark):
    # All keys here are made up for the test.
    rng = random.Random(11)
    lower, mixed = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    signature = f"{key(mixed, 15)}A1b-{key(mixed, 12)}_{key(mixed, 12)}"
    keys = {"ghp_": key(mixed, 36), "sk_live_": key(mixed, 24), "xoxb-": key(mixed, 24), "": key(lower, 40), " ": key(lower, 40).upper(), "sig ": signature}
    texts = [f"see {prefix}{body} there" for prefix, body in keys.items()] + ["My-Summer-Vacation-2019-Photos and best-running-shoes-of-2019"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.s.all] for r in docs.select("doc_id", secret_scan.secret_spans(docs.text, {}).alias("s")).collect()}
    assert found == dict(enumerate([*[[body] for body in keys.values()], []]))


def test_names_made_of_words_are_no_secrets(spark):
    # Names and keys are made up for the test.
    rng = random.Random(5)
    parts = "Parking Report Module Handler Customer Invoice Service Factory Payment Gateway Session Manager Document Parser Network Monitor".split()
    names = ["".join(rng.sample(parts, 4)) + str(rng.randint(10, 99)) for _ in range(2000)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(letters, k=rng.randint(24, 40))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(names + keys)], "doc_id long, text string")
    found = docs.select("doc_id", secret_scan.secret_spans(docs.text, secret_scan.dismissal_bars(docs))["all"].alias("s")).filter("size(s) > 0")
    taken = [r.doc_id < len(names) for r in found.collect()]
    assert taken.count(True) < 0.05 * len(names)
    assert taken.count(False) > 0.95 * len(keys)


def test_url_rules_and_learned_templates(spark):
    urls = ["http://A.net/x", "https://m.example.net/en/1?q", "http://example.com/de/", "http://b.org/fr/2#x", "notnet/", None, "http://a.net"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r._row.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages).collect()}
    assert found[0] == ("a.net", "/x", "net/", "block")
    assert found[1] == ("m.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2][2:] == ("example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None) and found[6][1:3] == ("", None)


def test_templates_with_blocked_labels_block_the_rest(spark):
    rules = (url_templates.UrlRule("block", "x.com/ads/1"), url_templates.UrlRule("allow", "x.com/news/1"))
    urls = [f"http://x.com/{part}/{i}" for part in ("ads", "news") for i in (*range(10, 20), *range(200, 210))]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r._row.url: r.verdict for r in url_templates.judge_urls(pages, rules=rules).collect()}
    assert all(verdict == ("block" if "/ads/" in url else "allow") for url, verdict in found.items())


def test_unlabelled_sections_are_not_judged_by_a_blocked_one(spark):
    rules = (url_templates.UrlRule("block", "x.com/de/"),)
    urls = [f"http://x.com/{part}/{i}" for part, n in (("de", 4), ("fr", 4), ("en", 400)) for i in range(n)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r._row.url: r.verdict for r in url_templates.judge_urls(pages, rules=rules).collect()}
    assert all(verdict == ("block" if "/de/" in url else "allow") for url, verdict in found.items())


def test_main_text_leaves_out_what_surrounds_the_article():
    article = "<h1>Title &amp;  more</h1><p>A <b>long</b> paragraph of text that goes on and on for quite a while, as they do.<br>Short.</p>"
    page = f"<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article>{article}<aside>Side</aside></article><div id=comments>Nice</div><footer>Foot</footer>"
    expected = "Title & more A long paragraph of text that goes on and on for quite a while, as they do. Short."
    assert html_text.main_text(page) == html_text.main_text(page.replace("article>", "div>")) == expected
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_short_parts_of_an_article_stay():
    long = "A long paragraph of text that goes on and on for quite a while, as such paragraphs do in articles."
    parts = f"<header><h1>Title</h1></header><p><a href=x>First of all</a></p><p>{long}</p><aside>Side</aside><section>Short.</section><p>{long}</p><aside>Side</aside><p>It ended well.</p>"
    text = f"First of all {long} Short. {long} It ended well."
    assert html_text.main_text(f"<body><p>Top</p><article>{parts}</article><article>Teaser</article></body>") == f"Title {text}"
    assert html_text.main_text(f"<body><div>{long}<aside>Side</aside><p>Short.</p><aside>Side</aside>{long}</div></body>") == f"{long} Short. {long}"


def test_names_and_forms_do_not_hide_an_article():
    long = "A long paragraph of text that goes on and on for quite a while, as such paragraphs do in articles."
    body = f"<h1>Title</h1><p>{long}</p><p>It ended well.</p>"
    text = f"Title {long} It ended well."
    wrappers = ("form action=x", "div class='content has-sidebar'", "div class='dept social-sciences'", "div class=sidebar-layout")
    for wrapper in wrappers:
        page = f"<body><nav>Menu</nav><{wrapper}>{body}</{wrapper.split()[0]}><form>Name <input></form><footer>Foot</footer>"
        assert html_text.main_text(page) == text
    work = f"<section id=related-work><h2>Related work</h2><p>{long}</p></section><p class=market-share>It has 5 %.</p>"
    links = "<div class=related-posts><a href=x>Another article</a> <a href=y>One more</a></div>"
    said = f"<div class=comments><article><h1>Re</h1><p>{long}</p></article></div>"
    assert html_text.main_text(f"<article>{body}{work}{links}{said}</article>{said}") == f"{text} Related work {long} It has 5 %."
    assert html_text.main_text(f"<body><h1>Title</h1><p>In short.</p><aside>Side</aside><p>{long}</p>") == f"Title In short. {long}"


def test_near_copies_match_a_plain_join(docs, rows):
    def shingles(text):
        w = [x.translate({i: i + 32 for i in range(65, 91)}) for x in WORD.findall(text or "")]
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(key, shingles(text)) for key, text, *_ in rows]
    lowest = {key: key for key, _ in sets}
    for _ in rows:
        for a, x in sets:
            for b, y in sets:
                if a and b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = min(lowest[a], lowest[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_texts(docs).collect()}
    assert found == {key: (len(s), lowest[key]) for key, s in sets}
    kept = [r.doc_id for r in shingle_join.keep_one_each(docs).collect()]
    assert sorted(k for k in kept if k) == sorted({v for v in lowest.values() if v})


def test_removed_passages_match_a_plain_search(docs, rows):
    texts = [(key, (text or "").encode()) for key, text, *_ in rows]
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in passage_dedup.cut_texts(docs).collect()}
    for key, text in texts:
        gone = set()
        for p in range(len(text) - 49):
            if key and any(other and other < key and text[p : p + 50] in body for other, body in texts):
                gone |= set(range(p, p + 50))
        assert found[key] == (len(gone), bytes(c for i, c in enumerate(text) if i not in gone))


def test_benchmark_items_are_found_with_small_changes(spark):
    item = prose(9, 40)
    changed = [*item[:2], "other", *item[3:]]
    texts = [[*prose(5, 30), *item, *prose(6, 30)], changed, item[:20], prose(7, 80), []]
    docs = spark.createDataFrame([*[(i, " ".join(t)) for i, t in enumerate(texts)], (9, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_word for r in benchmark_leaks.leaks(docs, items).collect()}
    assert found == {(0, 1): 30, (1, 1): 0}
    assert {r.doc_id for r in benchmark_leaks.keep_clean(docs, items).collect()} == {2, 3, 4, 9}


def test_every_item_just_above_the_least_similarity_is_found(spark):
    items = [prose(100 + i, 29) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*w[:14], "changed", *w[15:]])) for i, w in enumerate(items)], "doc_id long, text string")
    known = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks.leaks(docs, known).collect()}
    assert found == {(i, i): pytest.approx(0.8) for i in range(60)}


def test_mix_fills_each_share(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), s) for s, n in (("a", 40), ("b", 300), ("c", 300), (None, 30)) for i in range(n)], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r._row.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 7
        assert max(r.copies for r in own) <= 2


def test_license_notices_and_their_spans(spark):
    text = "é x. Licensed under the Apache License, Version 2.0. y Released under the MIT License"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "under the license")], "doc_id long, text string")
    found = sorted((r.start, r.license, text[r.start : r.end]) for r in license_scan.scan(docs).collect())
    assert [x[1:] for x in found] == [("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("MIT", "Released under the MIT License")]


def test_full_licenses_and_versions_are_told_apart(spark):
    full = {t.license: " ".join(t.text.split()) for t in license_scan.known_templates()[: len(license_scan.FULL_TEXTS)]}
    said = {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
        "LGPL-3.0": "Released under the GNU Lesser General Public License v3",
        "AGPL-3.0": "Distributed under the GNU Affero General Public License, version 3",
        "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International",
        "MIT": "SPDX-License-Identifier: MIT",
        "Apache-2.0": "SPDX-License-Identifier: Apache-2.0",
    }
    cases = [*full.items(), *said.items(), (None, "This work is licensed under the GNU General Public License, version 7")]
    docs = spark.createDataFrame([(i, f"Some words before. {text} And after.") for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license, r.coverage, r.start) for r in license_scan.scan(docs).collect())
    assert found == [(i, name, 1.0, 19 + re.search(r"\w", text).start()) for i, (name, text) in enumerate(cases) if name]


def test_word_model_beats_single_words_on_unseen_text(spark):
    rng = random.Random(3)
    chain = {w: rng.sample(range(30), 3) for w in range(30)}

    def text():
        words = [rng.randrange(30)]
        while len(words) < 80:
            words.append(rng.choice(chain[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    docs = spark.createDataFrame([(i, i % 5 == 0, text()) for i in range(200)] + [(999, True, None)], "doc_id long, held_out boolean, text string")
    tree, counts = word_model.learn(docs.filter("not held_out").select("text"))
    rows = word_model.score(docs, tree, counts).collect()
    unseen = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert len(rows) == 201 and len(unseen) == 40
    assert all(r.score > r.base_score + 10 for r in unseen)


def test_word_model_keeps_rare_pairs_of_a_large_corpus(spark, monkeypatch):
    texts = spark.range(100).selectExpr("concat(repeat('some filler ', 20000), if(id < 30, 'left right', '')) AS text")
    docs = spark.createDataFrame([(1, True, "left right"), (2, True, "right left new")], "doc_id long, held_out boolean, text string")
    scores = lambda: {r.doc_id: (r.n_known, r.base_score, r.score) for r in word_model.score(docs, *word_model.learn(texts)).collect()}
    found = scores()
    assert found[1][2] > found[1][1] + 4
    monkeypatch.setattr(word_model, "TASK_SHARE", 0.01)
    joined = scores()
    assert all(joined[key] == pytest.approx(found[key]) for key in (1, 2))


def test_empty_tables_give_empty_results(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.ledger(no_docs).count() == 0
    assert shingle_join.join_texts(no_docs).count() == 0
    assert passage_dedup.cut_texts(no_docs).count() == 0
    assert benchmark_leaks.leaks(no_docs, items).count() == 0
    assert mixing.mix(no_docs).count() == 0
    assert secret_scan.redact(no_docs).count() == 0
    assert license_scan.scan(no_docs).count() == 0
    tree, counts = word_model.learn(no_docs.select("text"))
    assert word_model.score(no_docs.selectExpr("doc_id", "true as held_out", "text"), tree, counts).count() == 0
