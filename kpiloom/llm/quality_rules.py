"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit for each rule that failed. Policies are named sets of rules, so a new
policy, or the question what a rule costs, needs the ledger only, not the texts.

A NULL, empty or blank text has no words: all measurements are 0 and it fails
``few_words``. Repeated rows are judged one by one. An empty table gives an empty
ledger. Other columns of the input, whatever their names, pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.text import WHITE_SPACE, bind, packed, table, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` is an SQL condition over the measurements; ``bit`` never changes once used."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
)
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "full-1": ("few_words", "repeated_words", "many_symbols", "word_length", "repeated_lines"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def repeated_word_count(tokens: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""

    def windows(h: Column) -> Column:
        whole = F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, REPEAT_WINDOW)]))
        return F.slice(whole, F.lit(1), F.greatest(F.size(h) - (REPEAT_WINDOW - 1), F.lit(0)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(pairs: Column) -> Column:
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        found = F.filter(pairs, lambda x, i: same(x, F.get(pairs, i - 1)) | same(x, F.get(pairs, i + 1)))
        return bind(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def count(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(bind(pairs, repeats))

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: bind(windows(h), count))


def measurements(text: Column) -> Column:
    """One struct with all measurements of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")

    def measure(w: Column) -> Column:
        return bind(
            lines,
            lambda of: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
                F.size(of).cast("long").alias("n_lines"),
                (F.size(of) - F.size(F.array_distinct(of))).cast("long").alias("n_dup_lines"),
                repeated_word_count(w).cast("long").alias("n_repeat_words"),
            ),
        )

    return bind(words(text), measure)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``_row`` (the document), the measurements and ``failed_bits``."""
    measured = docs.select(packed(docs), measurements(docs[text]).alias("_m")).select("_row", "_m.*")
    bits = [f"CASE WHEN {rule.fails} THEN {1 << rule.bit}L ELSE 0L END" for rule in RULES]
    return measured.withColumn("failed_bits", F.expr(" | ".join(bits)))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    mask = policy_mask(policy)
    counts = entries.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in RULES if r.name in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_only_this"),
        )
    )


def keep_good(docs: DataFrame, policy: str = "full-1") -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    return ledger(docs).filter(passes(policy)).select("_row.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return ledger(table(spark, data_dir, "documents")).select(
        F.col("_row.doc_id").alias("doc_id"),
        *MEASURES,
        "failed_bits",
        (~passes("base-1")).alias("base_failed"),
        passes("full-1").alias("kept"),
    )
