"""Secrets in texts: known forms, and long tokens that look random.

Known forms are assignments to names such as ``password``, cloud access keys and
long hexadecimal runs. Any other long token of letters and digits counts as a key
when a battery of tests finds no order in it. Tokens are tried with ``-`` and ``_``, as
in URL-safe base 64 but without leading words such as ``ghp_``, and also part by part.
The encoding (hexadecimal, base 32, 36, 62 or 64) is inferred from the characters, each character becomes its value in that
alphabet, and four tests ask whether they are random: chi-squared uniformity, runs above and
below the middle, correlation of neighbours, and runs of small letters, capitals and
other characters, which are long in names made of words. Tokens that are *not*
random are dismissed. Per length class, the Benjamini-Hochberg rule holds the share of
truly random tokens among those dismissed to ``FALSE_DISMISSALS``; classes by length
keep the many short tokens, where tests are weak, from setting the bar for long ones.

Positions count code points, ends are exclusive. NULL and empty texts have no spans.
Repeated rows get equal results, empty tables empty ones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.text import bind, packed, table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the secret, least length of that group.
KNOWN = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
TOKEN = r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{20,}={0,2}(?![A-Za-z0-9+/])"
#: With a dash or underscore inside; leading lower-case words are left out.
URL_TOKEN = r"(?:(?<![A-Za-z0-9_-])|(?<=[a-z][_-]))(?![a-z]+[_-])(?=[A-Za-z0-9]*[_-])[A-Za-z0-9_-]{20,}={0,2}(?![A-Za-z0-9_-])"
#: Random URL-safe tokens have a part with all three kinds of character; words joined by dashes do not.
MIXED_PART = "(?:^|[_-])(?=[A-Za-z]*[0-9])(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])[A-Za-z0-9]{8,}"
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
BASE64 = BASE62 + "+/"
#: Small letters, capitals and other characters, as the runs of kinds see them.
KINDS = (BASE62, "B" * 26 + "a" * 26 + "0" * 10)
IS_HEX = "^([0-9a-f]+|[0-9A-F]+)$"
IS_BASE32 = "^[A-Z2-7]+$"
IS_BASE36 = "^([0-9a-z]+|[0-9A-Z]+)$"
IS_BASE62 = "^[0-9A-Za-z]+$"
CELLS = 8
FALSE_DISMISSALS = 0.05
#: Shortest token of each length class.
LENGTH_CLASSES = (20, 32, 64)
MARK = "[SECRET]"
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Leftmost matches that do not overlap, where ``group`` has ``least`` characters or more."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["value"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    walk = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walk).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the known forms by start, then kind."""
    each = [spans(text, pattern, kind, rank, group, least) for rank, (kind, pattern, group, least) in enumerate(KNOWN)]
    return F.array_sort(F.concat(*each))


def normal_tail(z: Column) -> Column:
    """P(|N(0,1)| > |z|) within 1e-7, by the usual polynomial in 1 / (1 + 0.2316419 z)."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    terms = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    series = reduce(lambda total, c: (total + F.lit(c)) * t, reversed(terms), F.lit(0.0))
    return F.least(F.lit(1.0), 2 * series * F.exp(-x * x / 2) / math.sqrt(2 * math.pi))


def runs_of_kinds(body: Column, alphabet: Column) -> Column:
    """How far the number of runs of one kind of character lies from that of random tokens, in standard errors."""
    chance = F.lit(None)
    for letters in (HEX, BASE32, BASE36, BASE62, BASE64):
        kinds = ["lower" if c.islower() else "upper" if c.isupper() else "other" for c in letters]
        shares = [kinds.count(k) / len(kinds) for k in set(kinds)]
        once, twice = (sum(p * (1 - p) ** k for p in shares) for k in (1, 2))
        chance = F.when(alphabet == letters, F.struct(F.lit(once).alias("once"), F.lit(twice).alias("twice"))).otherwise(chance)
    steps = F.length(body) - 1
    changes = F.length(F.regexp_replace(F.translate(F.translate(body, "+/-_", "0000"), *KINDS), r"(.)\1+", "$1")) - 1

    def score(c: Column) -> Column:
        q = c["once"]
        return (changes - steps * q) / F.sqrt(steps * q * (1 - q) + 2 * (steps - 1) * (c["twice"] - q * q))

    return bind(chance, score)


def random_p_value(token: Column) -> Column:
    """Smallest p-value of the four tests times four, under the hypothesis that the token is random."""

    def tests(v: Column, kinds: Column) -> Column:
        n = F.size(v)
        total = lambda of: F.aggregate(of, F.lit(0.0), lambda a, x: a + x)
        cells = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda c: F.size(F.filter(v, lambda x: F.floor(x * CELLS) == c)))
        chi = total(F.transform(cells, lambda c: F.pow(c - n / CELLS, F.lit(2.0)) * CELLS / n))
        free = CELLS - 1
        uniform = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
        uniform = F.greatest(uniform, F.lit(0.0))
        high = F.size(F.filter(v, lambda x: x >= 0.5))
        low = n - high
        runs = 1 + total(F.transform(v, lambda x, i: F.when((F.get(v, i + 1) >= 0.5) != (x >= 0.5), 1.0).otherwise(0.0)))
        mean_runs = 1 + 2 * high * low / n
        spread = F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(0.25))
        centred = F.transform(v, lambda x: (x - 0.5) * math.sqrt(12))
        serial = bind(centred, lambda c: total(F.transform(c, lambda x, i: x * F.coalesce(F.get(c, i + 1), F.lit(0.0))))) / F.sqrt(n)
        tails = [normal_tail(uniform), normal_tail((runs - mean_runs) / F.sqrt(spread)), normal_tail(serial), normal_tail(kinds)]
        return F.least(F.lit(1.0), len(tails) * F.least(*tails))

    body = F.rtrim(token, F.lit("="))
    kinds = ((IS_HEX, HEX, F.lower(body)), (IS_BASE32, BASE32, body), (IS_BASE36, BASE36, F.lower(body)), (IS_BASE62, BASE62, body))
    alphabet, shown = F.lit(BASE64), F.translate(body, "-_", "+/")
    for pattern, letters, text in reversed(kinds):
        alphabet = F.when(body.rlike(pattern), F.lit(letters)).otherwise(alphabet)
        shown = F.when(body.rlike(pattern), text).otherwise(shown)
    place = lambda a: F.transform(F.split(shown, ""), lambda c: (F.instr(a, c) - 0.5) / F.length(a))
    return bind(alphabet, lambda a: bind(place(a), lambda v: tests(v, runs_of_kinds(body, a))))


def tokens(text: Column) -> Column:
    """Long tokens: their spans, length class and p-value on a fixed grid.

    The grid rounds p-values up, to 20 steps for each power of ten, so that corpus-wide
    counts of them stay a small table of fixed size.
    """

    def judged(span: Column) -> Column:
        token = F.substr(text, span["start"] + 1, span["end"] - span["start"])
        size = span["end"] - span["start"]
        group = reduce(lambda c, least: F.when(size >= least, F.lit(least)).otherwise(c), LENGTH_CLASSES, F.lit(None))
        step = F.floor(F.least(F.lit(400.0), -20 * F.log10(F.greatest(random_p_value(token), F.lit(1e-30))))).cast("int")
        return F.struct(span.alias("span"), group.alias("size_class"), step.alias("step"))

    found = lambda pattern: spans(text, pattern, "random", len(KNOWN))
    cut = lambda s: F.substr(text, s["start"] + 1, s["end"] - s["start"])
    return F.transform(F.concat(F.filter(found(URL_TOKEN), lambda s: cut(s).rlike(MIXED_PART)), found(TOKEN)), judged)


def dismissal_bars(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each length class, the grid step from which on a token counts as not random.

    Tokens are counted by class and step over the whole corpus; at most
    ``len(LENGTH_CLASSES)`` rows reach the driver.
    """
    counts = (
        docs.select(F.explode(tokens(F.coalesce(docs[text], F.lit("")))).alias("t"))
        .groupBy("t.size_class", "t.step")
        .agg(F.count("*").alias("n"))
    )
    by_class = Window.partitionBy("size_class")
    share = F.sum("n").over(by_class.orderBy(F.desc("step"))) / F.sum("n").over(by_class)
    low = counts.withColumn("share", share).filter(F.pow(F.lit(10.0), -F.col("step") / 20) <= FALSE_DISMISSALS * F.col("share"))
    return {r["size_class"]: r["bar"] for r in low.groupBy("size_class").agg(F.min("step").alias("bar")).collect()}


def secret_spans(text: Column, bars: dict[int, int]) -> Column:
    """Known spans, and random tokens that touch none of them and are no part of a longer one."""
    text = F.coalesce(text, F.lit(""))
    bar = lambda t: reduce(lambda c, item: F.when(t["size_class"] == item[0], F.lit(item[1])).otherwise(c), bars.items(), F.lit(10**9))

    def both(known: Column) -> Column:
        apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        added = F.transform(F.filter(tokens(text), lambda t: (t["step"] < bar(t)) & apart(t["span"])), lambda t: t["span"])
        holds = lambda o, s: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"])
        longest = bind(added, lambda a: F.filter(a, lambda s: ~F.exists(a, lambda o: holds(o, s))))
        return F.struct(known.alias("known"), F.array_sort(F.concat(known, longest)).alias("all"))

    return bind(known_spans(text), both)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``MARK``; texts without secrets stay as they are."""
    found = docs.select(packed(docs), secret_spans(docs[text], dismissal_bars(docs, text))["all"].alias("_spans"))
    old = F.col("_row")[text]

    def cut(state: Column, s: Column) -> Column:
        before = F.substr(old, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.lit(MARK)).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], F.array(before, mark)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate("_spans", start, cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(old, s["at"] + 1)))
    new = F.when(F.size("_spans") == 0, old).otherwise(clean)
    return found.select(*[new.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns])


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the known kinds, a digest of their spans, and all spans, for every document."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(docs["text"], dismissal_bars(docs)).alias("s"))
    count = lambda kind: F.size(F.filter("s.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in KNOWN],
        F.sha2(listed(F.col("s.known")), 256).alias("base_sha256"),
        listed(F.col("s.all")).alias("spans"),
    )
