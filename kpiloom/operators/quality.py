"""Named data-quality rules.

A rule is a name, a SQL predicate over a table's output columns and an action:
``drop`` removes failing rows, ``warn`` keeps them and only counts. A predicate
that evaluates to NULL fails. Drop rules are counted over every row; warn rules
over the rows that every drop rule keeps.

Counts come either from one aggregation (``rule_report``) or, during a write,
from ``Observation`` metrics attached to the same pass that writes the rows
(``apply_rules(..., observation=...)``), so reporting costs no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = DROP

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def not_null(column: str, action: str = DROP) -> Rule:
    """The ``<column>_not_null`` rule."""
    return Rule(f"{column}_not_null", f"{column} IS NOT NULL", action)


def _kept_by_drop_rules(rules: list[Rule]) -> Column:
    drops = [r.holds() for r in rules if r.action == DROP]
    return reduce(lambda a, b: a & b, drops) if drops else F.lit(True)


def _count_columns(rules: list[Rule]) -> list[Column]:
    kept = _kept_by_drop_rules(rules)
    cols = []
    for i, rule in enumerate(rules):
        scope = F.lit(True) if rule.action == DROP else kept
        cols.append(F.count_if(scope & rule.holds()).alias(f"passed_{i}"))
        cols.append(F.count_if(scope & ~rule.holds()).alias(f"failed_{i}"))
    return cols


def apply_rules(df: DataFrame, rules: list[Rule], observation: Observation | None = None) -> DataFrame:
    """Drop rows failing a drop rule; warn rules keep rows. Optionally observe counts."""
    if observation is not None:
        df = df.observe(observation, *_count_columns(rules))
    drops = [r for r in rules if r.action == DROP]
    return df.filter(_kept_by_drop_rules(drops)) if drops else df


def rule_report(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """One row per rule: table_name, rule, action, passed, failed (single aggregation pass)."""
    counts = df.agg(*_count_columns(rules))
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.action).alias("action"),
            F.col(f"passed_{i}").alias("passed"),
            F.col(f"failed_{i}").alias("failed"),
        )
        for i, rule in enumerate(rules)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def observed_report(spark, observation: Observation, rules: list[Rule], table_name: str) -> DataFrame:
    """The rule report from metrics observed during a write (a handful of numbers)."""
    metrics = observation.get
    data = [
        (table_name, rule.name, rule.action, int(metrics[f"passed_{i}"]), int(metrics[f"failed_{i}"]))
        for i, rule in enumerate(rules)
    ]
    return spark.createDataFrame(data, "table_name string, rule string, action string, passed bigint, failed bigint")
