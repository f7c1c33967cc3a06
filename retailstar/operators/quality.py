"""Named row rules: keep rows that pass, count failures, audit keys.

A rule is a named boolean column. A row is kept only when every rule is TRUE;
a NULL result counts as a failure. Failure counts come from one aggregate pass
(``count_if`` per rule) so a refresh reads its input once for the report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def passes(rule: Column) -> Column:
    """TRUE only when the rule is TRUE; NULL is a failure."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & passes(rule)
    return cond


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop every row for which some rule is not TRUE."""
    return df.where(all_pass(rules))


def failure_counts(df: DataFrame, rules: Rules) -> list[Column]:
    """Aggregate columns counting, per rule, the rows for which it is not TRUE."""
    return [F.count_if(~passes(rule)).alias(name) for name, rule in rules.items()]


def unpivot_counts(wide: DataFrame, names: list[str], key: str = "check", value: str = "lines") -> DataFrame:
    """Turn a one-row frame of counts into one ``(key, value)`` row per name, in order."""
    pairs = F.array(
        *[F.struct(F.lit(n).alias(key), F.col(n).cast("bigint").alias(value), F.lit(i).alias("_ord")) for i, n in enumerate(names)]
    )
    return (
        wide.select(F.inline(pairs))
        .orderBy("_ord")
        .drop("_ord")
    )


def key_audit(dimension: str, df: DataFrame, key: str) -> DataFrame:
    """Row count, NULL keys and keys held by more than one row for one table.

    Grouping by the key is a map-side-combined aggregate, so only one row per
    distinct key reaches the shuffle.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(dimension).alias("dimension"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicated_keys"),
    )
